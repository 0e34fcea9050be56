"""At-risk aircraft-days maintained as interruption records are entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.config import KEY, LabelRule
from fleetwatch.operators.labels import horizon_days
from fleetwatch.streaming.sinks import KeyedTable, run_until_done


def start_horizon_days(
    interruptions_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    rule: LabelRule = LabelRule(),
    trigger: dict | None = None,
):
    """Count covering events per aircraft-day in update mode into a keyed table."""
    sink = KeyedTable(table_root, KEY)
    writer = horizon_days(interruptions_stream, rule).writeStream.outputMode("update").foreachBatch(sink.write_batch)
    return run_until_done(writer, checkpoint, trigger)


def current_horizon_days(spark: SparkSession, table_root: str) -> DataFrame:
    return KeyedTable(table_root, KEY).current(spark).select(*KEY, "events")
