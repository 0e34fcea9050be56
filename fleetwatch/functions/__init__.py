"""Column expressions shared by the operators; all run inside the JVM."""

from fleetwatch.functions.parsing import (
    aircraft_from_path,
    file_name,
    is_accepted_file,
    parse_day,
    parse_value,
    truncate_to_int,
)
from fleetwatch.functions.keys import month_text, split_side, train_side

__all__ = [
    "aircraft_from_path",
    "file_name",
    "is_accepted_file",
    "month_text",
    "parse_day",
    "parse_value",
    "split_side",
    "train_side",
    "truncate_to_int",
]
