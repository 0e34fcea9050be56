"""The labelled training set maintained from three streams.

Sensor lines, utilization loads and interruption records are reshaped to
one common row per contribution and unioned into a single stream. Each
micro-batch is summed to, per aircraft-day, the line count, readable-value
count and sum and the number of covering qualifying events (the group with
no KPI values), and per aircraft-day and distinct KPI values the number of
copies of that KPI row. Exact copies therefore share one small row of a
batch, however many arrive. The sums are added to a table; the training set
is read from it by joining each day's sensor group with its KPI groups and
repeating each KPI row by its copy count. The table is keyed by
aircraft-day, so a hot aircraft spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import KEY, NEGATIVE_LABEL, POSITIVE_LABEL, LabelRule
from fleetwatch.operators.features import kpi_projection, sensor_projection
from fleetwatch.operators.labels import horizon_expand, qualifying_events
from fleetwatch.plans.prepare import TRAINING_COLUMNS
from fleetwatch.streaming.sinks import SummedTable, run_until_done

_KPI = "struct<flighthours:double,flightcycles:int,delays:int>"


def _contributions(lines: DataFrame, utilization: DataFrame, interruptions: DataFrame, rule: LabelRule) -> DataFrame:
    no_kpi = F.lit(None).cast(_KPI)
    sensor = sensor_projection(lines).select(
        *KEY, F.lit(1).alias("line"), "value", no_kpi.alias("kpi"), F.lit(0).alias("covered")
    )
    kpis = kpi_projection(utilization).select(
        *KEY,
        F.lit(0).alias("line"),
        F.lit(None).cast("double").alias("value"),
        F.struct("flighthours", "flightcycles", "delays").alias("kpi"),
        F.lit(0).alias("covered"),
    )
    covered = horizon_expand(qualifying_events(interruptions, rule), rule.horizon_days).select(
        *KEY, F.lit(0).alias("line"), F.lit(None).cast("double").alias("value"), no_kpi.alias("kpi"), F.lit(1).alias("covered")
    )
    return sensor.unionByName(kpis).unionByName(covered)


def day_sums(contributions: DataFrame) -> DataFrame:
    """Groups keyed by aircraft-day and KPI values (null for the sensor and event group)."""
    return contributions.groupBy(*KEY, "kpi").agg(
        F.sum("line").alias("lines"),
        F.count("value").alias("values"),
        F.sum("value").alias("value_sum"),
        F.sum("covered").alias("covered"),
        F.count("kpi").alias("copies"),
    )


def _groups(table_root: str) -> SummedTable:
    sums = [F.sum(c).alias(c) for c in ("lines", "values", "value_sum", "covered", "copies")]
    return SummedTable(table_root, [*KEY, "kpi"], sums)


def training_rows_of(groups: DataFrame) -> DataFrame:
    """Training rows from the current groups: one per KPI copy of a day with sensor lines."""
    keyed = groups.where(F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull())
    days = keyed.where(F.col("kpi").isNull() & (F.col("lines") > 0)).select(
        *KEY,
        F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")).alias("avg_sensor_val"),
        F.when(F.col("covered") > 0, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL)).alias("label"),
    )
    kpis = keyed.where(F.col("kpi").isNotNull()).select(
        *KEY, "kpi", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    )
    return kpis.join(days, list(KEY)).select(
        *KEY, "kpi.flighthours", "kpi.flightcycles", "kpi.delays", "avg_sensor_val", "label"
    ).select(*TRAINING_COLUMNS)


def start_training_set(
    lines_stream: DataFrame,
    utilization_stream: DataFrame,
    interruptions_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    rule: LabelRule = LabelRule(),
    trigger: dict | None = None,
):
    """Run the unified stream and add each micro-batch's sums to the table."""
    contributions = _contributions(lines_stream, utilization_stream, interruptions_stream, rule)
    writer = contributions.writeStream.foreachBatch(_groups(table_root).adding(day_sums))
    return run_until_done(writer, checkpoint, trigger)


def current_training_set(spark: SparkSession, table_root: str) -> DataFrame:
    """The training set as of the groups written so far."""
    return training_rows_of(_groups(table_root).current(spark))
