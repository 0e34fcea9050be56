"""Flights: an aircraft's readings, cut wherever the recording pauses.

All readings within one hour of the clock lie less than the pause apart, so
they always belong to one flight. Lines are therefore summed per aircraft and
hour first, and only these few rows are put in order and chained. The sums also
combine across files and micro-batches, which lets a stream keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.parsing import PARSED_LINES_SQL
from fleetwatch.sources.sensors import accepted_lines, parse_sensor_lines

# Longest pause within a flight, in minutes; at least an hour.
PAUSE = 60

# A reading's time is exact only when it is written in full.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

HOUR_KEY = ("aircraftid", "hour")


def flight_hours(lines: DataFrame) -> DataFrame:
    """Per aircraft and hour with readings: first and last time, lines, readable values and their sum."""
    time = F.when(F.col("date").rlike(TIME_PATTERN), F.col("date").try_cast("timestamp_ntz"))
    timed = accepted_lines(lines).withColumn("at", time).where(F.col("at").isNotNull())
    parsed = parse_sensor_lines(timed, keep=("at",))
    return parsed.groupBy("aircraftid", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("values"),
        F.sum("value").alias("value_sum"),
    )


def flights_of_hours(hours: DataFrame) -> DataFrame:
    """Chain hours into flights: a pause of more than ``PAUSE`` minutes starts a new one."""
    in_time = Window.partitionBy("aircraftid").orderBy("hour")
    pause = F.col("first_at") - F.lag("last_at").over(in_time)
    numbered = hours.withColumn("_starts", F.coalesce((pause > F.make_dt_interval(mins=F.lit(PAUSE))).cast("int"), F.lit(1))).withColumn(
        "_flight", F.sum("_starts").over(in_time)
    )
    return numbered.groupBy("aircraftid", "_flight").agg(
        F.min("first_at").alias("flight_start"),
        F.max("last_at").alias("flight_end"),
        F.sum("readings").alias("readings"),
        F.when(F.sum("values") > 0, F.sum("value_sum") / F.sum("values")).alias("avg_sensor_val"),
    ).drop("_flight")


def sensor_flights(lines: DataFrame) -> DataFrame:
    """One row per flight: ``flight_start``, ``flight_end``, ``readings`` and the mean of its readable values.

    Lines whose time is missing or not written in full are left out. Repeated lines and
    re-sent files count each time in ``readings`` and the mean, and never move a start or end.
    """
    return flights_of_hours(flight_hours(lines))


# DuckDB statement of the same result, comparing every line with the one before it.
SENSOR_FLIGHTS_SQL = rf"""
WITH timed AS (
  SELECT aircraftid, value, try_strptime(raw_date, '%Y-%m-%d %H:%M:%S') AS moment
  FROM ({PARSED_LINES_SQL})
  WHERE regexp_full_match(raw_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
starts AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY aircraftid ORDER BY moment)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY aircraftid ORDER BY moment ROWS UNBOUNDED PRECEDING) AS flight FROM starts)
SELECT aircraftid, min(moment) AS flight_start, max(moment) AS flight_end, count(*) AS readings, avg(value) AS avg_sensor_val
FROM numbered GROUP BY aircraftid, flight
"""
