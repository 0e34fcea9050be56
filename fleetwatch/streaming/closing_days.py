"""Daily sensor means that close a fixed time after the day ends.

A line counts for day ``d`` only when it landed before midnight at the start of
``d + close_after_days + 1``. The day closes once a line of an accepted file has
landed at or after that midnight; it is then emitted, once, and leaves the
state.

Each micro-batch is summed per aircraft-day by Spark before anything is kept, so
the state holds one row for each aircraft-day that is still open. Files may be
read in any order: a line that landed in time counts as long as its day has not
been emitted, and one read after that is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import KEY
from fleetwatch.functions.parsing import PARSED_LINES_SQL
from fleetwatch.plans.storage import is_complete, write_table
from fleetwatch.sources.sensors import accepted_lines, parse_sensor_lines
from fleetwatch.streaming.sinks import run_until_done

OUTPUT_SCHEMA = "aircraftid string, timeid date, lines bigint, avg_sensor_val double"
_OPEN_SCHEMA = "aircraftid string, timeid date, lines bigint, n_values bigint, value_sum double, clock timestamp_ntz"


class ClosingDays:
    """Open aircraft-days and emitted ones, stored per micro-batch below ``root``.

    A micro-batch reads the open days that the one before it left and writes
    its own, so one that is repeated after a stop writes the same again. The
    clock, the latest landing time seen, is kept with the open days, in a row
    without a day.
    """

    def __init__(self, root: str, close_after_days: int = 3):
        self.root = root.rstrip("/")
        self.close_after_days = close_after_days

    def _open(self, spark: SparkSession, batch_id: int) -> DataFrame:
        path = f"{self.root}/open/{batch_id}"
        if not is_complete(spark, path):
            return spark.createDataFrame([], _OPEN_SCHEMA)
        return spark.read.schema(_OPEN_SCHEMA).parquet(path)

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: add the lines' sums, emit what has closed and keep the rest."""
        spark = lines.sparkSession
        before = self._open(spark, int(batch_id) - 1)
        last = before.agg(F.max("clock")).first()[0]
        closes = F.date_add("timeid", self.close_after_days + 1).cast("timestamp_ntz")
        last_clock = F.lit(last).cast("timestamp_ntz")
        parsed = parse_sensor_lines(accepted_lines(lines), keep=("landed_at",))
        still_open = last_clock.isNull() | (closes > last_clock)
        counts = F.col("timeid").isNotNull() & (F.col("landed_at") < closes) & still_open
        # Lines that do not count still move the clock; they gather in the row without a day.
        day = F.when(counts, F.col("timeid"))
        new = parsed.groupBy(F.when(counts, F.col("aircraftid")).alias("aircraftid"), day.alias("timeid")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("value").alias("n_values"),
            F.sum("value").alias("value_sum"),
            F.max("landed_at").alias("clock"),
        )
        sums = [F.sum(c).alias(c) for c in ("lines", "n_values", "value_sum")]
        merged = before.unionByName(new).groupBy(*KEY).agg(*sums, F.max("clock").alias("clock"))
        merged = write_table(merged, f"{self.root}/merged/{int(batch_id)}")
        clock = F.lit(merged.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
        done = F.col("timeid").isNotNull() & (closes <= clock)
        mean = F.when(F.col("n_values") > 0, F.col("value_sum") / F.col("n_values"))
        emitted = merged.where(done).select(*KEY, "lines", mean.alias("avg_sensor_val"))
        emitted.write.mode("overwrite").parquet(f"{self.root}/closed/batch={int(batch_id)}")
        moved = spark.range(1).select(
            F.lit(None).cast("string").alias("aircraftid"), F.lit(None).cast("date").alias("timeid"),
            F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("n_values"),
            F.lit(None).cast("double").alias("value_sum"), clock.alias("clock"),
        )
        left = merged.where(F.col("timeid").isNotNull() & ~F.coalesce(done, F.lit(False)))
        left.unionByName(moved).write.mode("overwrite").parquet(f"{self.root}/open/{int(batch_id)}")


def start_closing_daily_means(
    lines_stream: DataFrame, output_path: str, checkpoint: str, close_after_days: int = 3, trigger: dict | None = None
):
    table = ClosingDays(output_path, close_after_days)
    return run_until_done(lines_stream.writeStream.foreachBatch(table.write_batch), checkpoint, trigger)


def closed_days(spark: SparkSession, output_path: str) -> DataFrame:
    """All emitted days."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{output_path}/closed").select("aircraftid", "timeid", "lines", "avg_sensor_val")


# DuckDB statement of the same result as a batch query.
DAILY_SENSOR_AVG_WATERMARKED_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT aircraftid, timeid, count(*) AS lines, avg(value) AS avg_sensor_val
FROM parsed
WHERE timeid IS NOT NULL AND landed_at < CAST(timeid + 4 AS TIMESTAMP)
  AND CAST(timeid + 4 AS TIMESTAMP) <= (SELECT max(landed_at) FROM parsed)
GROUP BY aircraftid, timeid
"""
