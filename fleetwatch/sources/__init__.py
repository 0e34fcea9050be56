"""Readers and writers at the edges of the jobs."""

from fleetwatch.sources.sensors import (
    accepted_lines,
    parse_sensor_lines,
    read_sensor_files,
    read_sensor_lines_for_aircraft,
    require_accepted_files,
)
from fleetwatch.sources.training_io import read_training_csv, write_training_csv
from fleetwatch.sources.warehouse import JdbcSource, read_interruptions, read_utilization

__all__ = [
    "JdbcSource",
    "accepted_lines",
    "parse_sensor_lines",
    "read_interruptions",
    "read_sensor_files",
    "read_sensor_lines_for_aircraft",
    "read_training_csv",
    "read_utilization",
    "require_accepted_files",
    "write_training_csv",
]
