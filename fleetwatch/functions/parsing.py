"""Parsing rules for landed sensor lines and warehouse counts.

All rules are plain Catalyst expressions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is readable when the field starts with YYYY-MM-DD, alone or followed
# by a blank and anything (normally the time of day). The text must end
# there: "\z" rather than "$", which would also accept a trailing newline.
DAY_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?\z"

# A value is readable when it is a plain decimal number with a point
# separator: optional sign, digits, optional fraction, nothing around it.
VALUE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Files the job accepts: the path ends in 'csv', case-sensitive, so '.CSV'
# and '.csv.tmp' are left out.
ACCEPTED_SUFFIX = "csv"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_accepted_file(path: str | Column = "file_path", suffix: str = ACCEPTED_SUFFIX) -> Column:
    """True when a sensor file path ends in ``suffix`` (case-sensitive)."""
    return _col(path).endswith(suffix)


def aircraft_from_path(path: str | Column = "file_path") -> Column:
    """The six characters before the last four of the path, unvalidated.

    For ``.../fdr-00000000000001-QH-TST.csv`` this is ``QH-TST``. A name such
    as ``...-QH-TST_r1.csv`` gives ``TST_r1``, exactly as a positional slice
    would; validation is left to the data-quality reports.
    """
    return F.substring(_col(path), -10, 6)


def file_name(path: str | Column = "file_path") -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parse_day(text: str | Column = "date") -> Column:
    """The calendar day of a sensor line, or null when it cannot be read.

    Valid ``YYYY-MM-DD`` in the first ten characters, alone or followed by a
    blank and more; ``DD/MM/YYYY``, impossible dates and nulls give null.
    The pattern fixes the shape, so a plain cast (much cheaper than a
    format-driven parse) reads the date and rejects impossible ones.
    """
    c = _col(text)
    return F.when(c.rlike(DAY_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def parse_value(text: str | Column = "value") -> Column:
    """The reading as a double, or null unless it is a plain decimal number.

    Decimal commas, junk tokens, blanks and nulls all give null.
    """
    c = _col(text)
    return F.when(c.rlike(VALUE_PATTERN), c.try_cast("double"))


def validate_day_text(text: str) -> dt.date:
    """A day typed as 'YYYY-MM-DD'; anything else raises ValueError before a job starts."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"day must be written YYYY-MM-DD, got {text!r}")
    return dt.date.fromisoformat(text)


def truncate_to_int(c: str | Column) -> Column:
    """Cast a count to int, truncating toward zero (2.9 gives 2); null stays null."""
    return _col(c).cast("int")


# Statements in DuckDB's dialect of the same results, used by the tests to check the
# jobs against an independent engine. Each reads views named after the
# input tables. This one states the parsing rules over ``sensor_readings``.
PARSED_LINES_SQL = r"""
SELECT file_path, landed_at, date AS raw_date, series, value AS raw_value,
       substr(file_path, length(file_path) - 9, 6) AS aircraftid,
       CASE WHEN regexp_full_match(date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?')
            THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS timeid,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(value AS DOUBLE) END AS value
FROM sensor_readings
WHERE suffix(file_path, 'csv')
"""
