"""Daily sensor means maintained as sensor files land.

The running per-day line count, readable-value count and sum live in the
streaming state (in the checkpoint); each micro-batch emits the days it
changed and the sink replaces those days' rows. No line is dropped for
lateness, so the state holds one row per aircraft-day seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import KEY
from fleetwatch.operators.features import daily_sensor_sums
from fleetwatch.streaming.sinks import KeyedTable, run_until_done


def start_daily_means(lines_stream: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None):
    """Run the daily-sum aggregation in update mode into a keyed table."""
    sink = KeyedTable(table_root, KEY)
    writer = daily_sensor_sums(lines_stream).writeStream.outputMode("update").foreachBatch(sink.write_batch)
    return run_until_done(writer, checkpoint, trigger)


def daily_means(spark: SparkSession, table_root: str) -> DataFrame:
    """The current daily means from the keyed table."""
    sums = KeyedTable(table_root, KEY).current(spark)
    return sums.select(
        *KEY, F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")).alias("avg_sensor_val")
    )
