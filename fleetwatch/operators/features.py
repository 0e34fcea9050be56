"""Daily sensor means, utilization KPIs and the feature join.

Shuffle plan: the daily mean is one partial + final hash aggregate on the
aircraft-day key, so the map side shrinks the largest input (sensor lines)
to at most one row per aircraft-day per task before anything moves. The
feature join then shuffles both sides on the same key; the aggregate's
output partitioning already satisfies it, so only the utilization side is
exchanged. A hot aircraft holds many lines but only one row per day after
the partial aggregate, so the shuffle stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import KEY
from fleetwatch.functions.parsing import PARSED_LINES_SQL, truncate_to_int
from fleetwatch.sources.sensors import accepted_lines, parse_sensor_lines


def sensor_projection(lines: DataFrame) -> DataFrame:
    """Accepted lines reduced to ``aircraftid, timeid, value`` (series dropped)."""
    return parse_sensor_lines(accepted_lines(lines), keep=()).select(*KEY, "value")


def daily_sensor_sums(lines: DataFrame) -> DataFrame:
    """Per aircraft-day: line count, readable-value count and their sum.

    Sums and counts combine across increments and partitions, so the
    streaming and incremental jobs keep these and derive the mean.
    """
    return daily_sensor_sums_by(lines)


def daily_sensor_sums_by(lines: DataFrame, *extra: str) -> DataFrame:
    """:func:`daily_sensor_sums` grouped additionally by columns of ``lines`` such as an arrival window."""
    parsed = parse_sensor_lines(accepted_lines(lines), keep=extra).select(*extra, *KEY, "value")
    return parsed.groupBy(*extra, *KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("values"),
        F.sum("value").alias("value_sum"),
    ).select(*extra, *KEY, "lines", "values", "value_sum")


def daily_means_of(sums: DataFrame) -> DataFrame:
    """:func:`daily_sensor_avg` from one or more rows of :func:`daily_sensor_sums` per aircraft-day."""
    days = sums.groupBy(*KEY).agg(F.sum("values").alias("values"), F.sum("value_sum").alias("value_sum"))
    return days.select(*KEY, F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")).alias("avg_sensor_val"))


def daily_sensor_avg(lines: DataFrame) -> DataFrame:
    """Mean reading per aircraft and day over all accepted files, series pooled.

    Every line counts as often as it occurs (repeated lines, re-sent files);
    unreadable values are skipped; a day without a readable value has a
    null mean. Lines without a readable day form one null-day group per
    aircraft. A reading after midnight belongs to the next day.
    """
    return sensor_projection(lines).groupBy(*KEY).agg(F.avg("value").alias("avg_sensor_val"))


def kpi_projection(utilization: DataFrame, *extra: str) -> DataFrame:
    """The key and the three KPIs, with cycles and delays truncated to int, behind ``extra`` columns."""
    return utilization.select(
        *extra,
        "aircraftid",
        "timeid",
        F.col("flighthours").cast("double").alias("flighthours"),
        truncate_to_int("flightcycles").alias("flightcycles"),
        truncate_to_int("delays").alias("delays"),
    )


def kpi_point_lookup(utilization: DataFrame, aircraftid: str, day: str) -> DataFrame:
    """The KPIs of one aircraft on one day; the filter is on raw columns so
    it reaches the database or the Parquet scan."""
    keyed = utilization.where(
        (F.col("aircraftid") == F.lit(aircraftid)) & (F.col("timeid") == F.to_date(F.lit(day)))
    )
    return kpi_projection(keyed)


def feature_join(kpis: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner equi-join of KPIs and daily means on the aircraft-day key.

    A day missing on either side is dropped, null keys never match, and
    repeated KPI rows each give a row.
    """
    return kpis.join(daily, list(KEY), "inner").select(
        *KEY, "flighthours", "flightcycles", "delays", "avg_sensor_val"
    )


def aircraft_day_features(lines: DataFrame, utilization: DataFrame) -> DataFrame:
    """The four features per aircraft-day, before labelling."""
    return feature_join(kpi_projection(utilization), daily_sensor_avg(lines))


def sensor_days(lines: DataFrame) -> DataFrame:
    """Distinct aircraft-days with at least one accepted line with a readable day."""
    return sensor_projection(lines).where(F.col("timeid").isNotNull()).select(*KEY).distinct()


# DuckDB statements of the feature steps; see functions.parsing.

KPIS_SQL = """
SELECT aircraftid, timeid, CAST(flighthours AS DOUBLE) AS flighthours,
       CAST(trunc(flightcycles) AS INTEGER) AS flightcycles,
       CAST(trunc(delays) AS INTEGER) AS delays
FROM utilization
"""

DAILY_SENSOR_AVG_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT aircraftid, timeid, avg(value) AS avg_sensor_val FROM parsed GROUP BY aircraftid, timeid
"""

AIRCRAFT_DAY_FEATURES_SQL = f"""
WITH kpis AS ({KPIS_SQL}), daily AS ({DAILY_SENSOR_AVG_SQL})
SELECT k.aircraftid, k.timeid, k.flighthours, k.flightcycles, k.delays, d.avg_sensor_val
FROM kpis k JOIN daily d ON d.aircraftid = k.aircraftid AND d.timeid = k.timeid
"""

UTILIZATION_KPIS_SQL = KPIS_SQL

KPI_POINT_LOOKUP_SQL = f"""
SELECT * FROM ({KPIS_SQL}) WHERE aircraftid = 'QH-TST' AND timeid = DATE '2024-06-14'
"""
