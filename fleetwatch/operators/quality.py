"""Data-quality reports on the three feeds.

These find what the jobs silently drop or mis-key: files the name pattern
rejects, lines whose day or value is unreadable, files landed twice or late,
warehouse rows that repeat or carry fractional counts, and interruption
records that miss the label only by case or stray blanks. Each report is one
or two aggregations keyed by file or by aircraft-day, so none gathers a hot
aircraft into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import KEY, LabelRule
from fleetwatch.functions.parsing import (
    PARSED_LINES_SQL,
    DAY_PATTERN,
    VALUE_PATTERN,
    aircraft_from_path,
    file_name,
    is_accepted_file,
    parse_day,
    parse_value,
)
from fleetwatch.operators.labels import is_qualifying
from fleetwatch.sources.sensors import NoSensorFilesError, accepted_lines


def sensor_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: name, implied aircraft, acceptance and line count."""
    return (
        lines.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at"))
        .select(
            "file_path",
            file_name("file_path").alias("file_name"),
            aircraft_from_path("file_path").alias("aircraftid"),
            is_accepted_file("file_path").alias("accepted"),
            "lines",
            "landed_at",
        )
    )


def require_accepted_inventory(inventory: DataFrame) -> None:
    """Fail when the inventory holds no accepted file."""
    if inventory.where(F.col("accepted")).isEmpty():
        raise NoSensorFilesError("no landed sensor file is accepted by the name pattern")


def quarantine_reason(date: str = "date", value: str = "value"):
    """Why a line cannot feed the mean, or null when it can; the first reason applies."""
    d, v = F.col(date), F.col(value)
    day_ok = d.rlike(DAY_PATTERN) & parse_day(d).isNotNull()
    value_ok = v.rlike(VALUE_PATTERN) & parse_value(v).isNotNull()
    return (
        F.when(d.isNull(), F.lit("missing_date"))
        .when(~day_ok, F.lit("bad_date"))
        .when(v.isNull(), F.lit("missing_value"))
        .when(~value_ok, F.lit("bad_value"))
    )


def sensor_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines of accepted files with an unreadable day or value, with the reason.

    The quarantine is a side output: the main scan keeps these lines with
    null fields, so counts over lines stay whole.
    """
    return (
        accepted_lines(lines)
        .select("file_path", "date", "value", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def resent_sensor_files(lines: DataFrame) -> DataFrame:
    """File names landed under two or more paths, and whether the copies are identical.

    ``identical`` compares the copies as multisets of ``(date, series,
    value)`` lines, nulls equal to nulls, exactly: every distinct line must
    occur in every copy the same number of times. The lines are read twice:
    once to find the names, and once for the lines of the files that have them.
    """
    files = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    resent = (
        files.withColumn("file_name", file_name("file_path"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )
    about = ["file_name", "copies", "first_landed_at", "last_landed_at"]
    return (
        lines.withColumn("file_name", file_name("file_path"))
        .join(resent, "file_name")
        .groupBy(*about, "file_path", "date", "series", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*about, "date", "series", "value")
        .agg(F.count(F.lit(1)).alias("paths"), F.min("n").alias("n_min"), F.max("n").alias("n_max"))
        .groupBy(*about)
        .agg(F.bool_and((F.col("paths") == F.col("copies")) & (F.col("n_min") == F.col("n_max"))).alias("identical"))
    )


def late_sensor_files(lines: DataFrame, min_days_late: int = 1) -> DataFrame:
    """Accepted files that landed more than ``min_days_late`` days after the last day they report."""
    per_file = (
        accepted_lines(lines)
        .groupBy("file_path")
        .agg(F.max(parse_day("date")).alias("last_day"), F.max("landed_at").alias("landed_at"))
        .where(F.col("last_day").isNotNull())
    )
    return (
        per_file.select(
            "file_path",
            aircraft_from_path("file_path").alias("aircraftid"),
            "last_day",
            "landed_at",
            F.datediff(F.to_date("landed_at"), F.col("last_day")).alias("days_late"),
        )
        .where(F.col("days_late") > min_days_late)
    )


def utilization_quarantine(utilization: DataFrame) -> DataFrame:
    """Warehouse rows that would feed a wrong or missing feature, with the first reason.

    Rows per aircraft-day come from a partial aggregate joined back on the
    key, so even a key copied a great many times is counted without
    gathering its rows in one task.
    """
    copies = utilization.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies"))
    fractional = (F.col("flightcycles") != F.floor("flightcycles")) | (F.col("delays") != F.floor("delays"))
    reason = (
        F.when(F.col("flighthours").isNull(), F.lit("null_flighthours"))
        .when(F.col("flightcycles").isNull(), F.lit("null_flightcycles"))
        .when(F.col("delays").isNull(), F.lit("null_delays"))
        .when(fractional, F.lit("fractional_count"))
        .when(F.col("_copies") > 1, F.lit("duplicate_key"))
    )
    return (
        utilization.join(copies, list(KEY), "left")
        .select(*KEY, "loaded_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_kpi_keys(utilization: DataFrame) -> DataFrame:
    """Aircraft-days held more than once, with the number of distinct versions."""
    figures = F.struct("flighthours", "flightcycles", "delays", "delayedminutes", "cancellations")
    return (
        utilization.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(figures).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def interruption_near_misses(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Records that miss the label only through case or stray blanks.

    As written, a record qualifies when it passes the label rule and its
    registration equals its own trimmed upper-case form. A near miss fails
    that but passes once registration and subsystem are trimmed and
    upper-cased and the kind is matched ignoring case and blanks.
    """
    reg = F.col("aircraftregistration")
    clean_reg = F.upper(F.trim(reg))
    as_written = is_qualifying(rule) & (reg == clean_reg)
    normalized = (
        clean_reg.isNotNull()
        & (F.upper(F.trim(F.col("subsystem"))) == F.lit(rule.subsystem.upper()))
        & F.lower(F.trim(F.col("kind"))).isin([k.lower() for k in rule.kinds])
    )
    return interruptions.where(
        F.col("starttime").isNotNull() & ~F.coalesce(as_written, F.lit(False)) & F.coalesce(normalized, F.lit(False))
    ).select("interruption_id", "aircraftregistration", "subsystem", "kind", "starttime")


# DuckDB statements of the quality reports.
SENSOR_FILE_INVENTORY_SQL = """
SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
       substr(file_path, length(file_path) - 9, 6) AS aircraftid,
       suffix(file_path, 'csv') AS accepted, count(*) AS lines, max(landed_at) AS landed_at
FROM sensor_readings GROUP BY file_path
"""

SENSOR_LINE_QUARANTINE_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
r AS (
  SELECT file_path, raw_date AS date, raw_value AS value,
         CASE WHEN raw_date IS NULL THEN 'missing_date'
              WHEN timeid IS NULL THEN 'bad_date'
              WHEN raw_value IS NULL THEN 'missing_value'
              WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RESENT_SENSOR_FILES_SQL = """
WITH files AS (
  SELECT file_path, string_split(file_path, '/')[-1] AS file_name, max(landed_at) AS landed_at
  FROM sensor_readings GROUP BY file_path),
resent AS (
  SELECT file_name, count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM files GROUP BY file_name HAVING count(*) >= 2),
per_path AS (
  SELECT string_split(file_path, '/')[-1] AS file_name, file_path, date, series, value, count(*) AS n
  FROM sensor_readings GROUP BY ALL),
per_line AS (
  SELECT file_name, date, series, value, count(*) AS paths, min(n) AS n_min, max(n) AS n_max
  FROM per_path GROUP BY file_name, date, series, value)
SELECT r.file_name, r.copies, r.first_landed_at, r.last_landed_at,
       bool_and(l.paths = r.copies AND l.n_min = l.n_max) AS identical
FROM resent r JOIN per_line l ON l.file_name = r.file_name
GROUP BY r.file_name, r.copies, r.first_landed_at, r.last_landed_at
"""

LATE_SENSOR_FILES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
f AS (SELECT file_path, any_value(aircraftid) AS aircraftid, max(timeid) AS last_day, max(landed_at) AS landed_at
      FROM parsed GROUP BY file_path)
SELECT file_path, aircraftid, last_day, landed_at,
       CAST(date_diff('day', last_day, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM f WHERE last_day IS NOT NULL AND date_diff('day', last_day, CAST(landed_at AS DATE)) > 1
"""

UTILIZATION_QUARANTINE_SQL = """
WITH r AS (
  SELECT aircraftid, timeid, loaded_at,
         CASE WHEN flighthours IS NULL THEN 'null_flighthours'
              WHEN flightcycles IS NULL THEN 'null_flightcycles'
              WHEN delays IS NULL THEN 'null_delays'
              WHEN flightcycles <> floor(flightcycles) OR delays <> floor(delays) THEN 'fractional_count'
              WHEN count(*) OVER (PARTITION BY aircraftid, timeid) > 1 THEN 'duplicate_key' END AS reason
  FROM utilization)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_KPI_KEYS_SQL = """
WITH g AS (
  SELECT aircraftid, timeid, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM utilization GROUP BY aircraftid, timeid HAVING count(*) >= 2),
v AS (
  SELECT aircraftid, timeid, count(*) AS versions FROM (
    SELECT DISTINCT aircraftid, timeid, flighthours, flightcycles, delays, delayedminutes, cancellations
    FROM utilization) GROUP BY aircraftid, timeid)
SELECT g.aircraftid, g.timeid, g.copies, v.versions, g.first_loaded_at, g.last_loaded_at
FROM g JOIN v USING (aircraftid, timeid)
"""

INTERRUPTION_NEAR_MISSES_SQL = """
SELECT interruption_id, aircraftregistration, subsystem, kind, starttime
FROM interruptions
WHERE starttime IS NOT NULL
  AND NOT coalesce(subsystem = '3453' AND kind IN ('Safety', 'Delay', 'AircraftOnGround')
                   AND aircraftregistration = upper(trim(aircraftregistration)), false)
  AND coalesce(upper(trim(aircraftregistration)) IS NOT NULL
               AND upper(trim(subsystem)) = '3453'
               AND lower(trim(kind)) IN ('safety', 'delay', 'aircraftonground'), false)
"""
