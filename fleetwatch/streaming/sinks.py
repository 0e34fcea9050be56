"""An updatable table fed by micro-batches: the latest rows per key win.

Each micro-batch of updated rows is written to its own partition folder
``batch=<id>``, replacing anything there, so a micro-batch replayed after a
restart writes the same folder again. Readers see, for every key, the rows
of the latest batch that touched it. From time to time the batches so far are
merged into one table, ``merged/<id>``, so a reader opens that one and the few
batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.plans.storage import folder_names, is_complete

# Micro-batches after which the table is merged.
COMPACT_EVERY = 50


class KeyedTable:
    """Merge-on-read table keyed by ``key``; a key's rows are replaced as a whole."""

    def __init__(self, root: str, key: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch's rows under its id."""
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={int(batch_id)}")
        if (int(batch_id) + 1) % self.compact_every == 0:
            # Only what came before is read, so a replayed batch merges the same rows again.
            rows = self._stored(batch.sparkSession, int(batch_id))
            self._merged(rows).write.mode("overwrite").parquet(f"{self.root}/merged/{int(batch_id)}")

    def _stored(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest merged table and the batches after it, or those that make up the one of batch ``upto``."""
        merged = [int(n) for n in folder_names(spark, f"{self.root}/merged") if upto is None or int(n) < upto]
        merged = next((n for n in sorted(merged, reverse=True) if is_complete(spark, f"{self.root}/merged/{n}")), -1)
        batches = [int(n.removeprefix("batch=")) for n in folder_names(spark, self.root) if n.startswith("batch=")]
        later = [f"{self.root}/batch={n}" for n in sorted(batches) if n > merged and (upto is None or n <= upto)]
        rows = spark.read.option("basePath", self.root).parquet(*later) if later else None
        if merged < 0:
            return rows if rows is not None else spark.read.parquet(self.root)
        whole = spark.read.parquet(f"{self.root}/merged/{merged}").withColumn("batch", F.lit(merged))
        return whole if rows is None else whole.unionByName(rows)

    def current(self, spark: SparkSession) -> DataFrame:
        """Rows of the latest batch for each key."""
        return self._merged(self._stored(spark))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, "batch")


class SummedTable(KeyedTable):
    """Table of partial aggregates by ``key``: each micro-batch adds its own, and readers put them together.

    The stream itself keeps no state, so its work and memory follow what is new.
    ``combine`` holds one aggregate for each column besides the key.
    """

    def __init__(self, root: str, key: Sequence[str], combine: Sequence[Column], compact_every: int = COMPACT_EVERY):
        super().__init__(root, key, compact_every)
        self.combine = list(combine)

    def adding(self, aggregate: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` handler: aggregate the batch's input rows and store the result."""
        return lambda batch, batch_id: self.write_batch(aggregate(batch), batch_id)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*self.combine)


def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` is the highest of their key; ``version`` is dropped.

    The highest version per key is a partial aggregate joined back on the
    key and version (null-safe, so null key parts match), which keeps a key
    with very many rows from landing in one task.
    """
    latest = rows.groupBy(*key).agg(F.max(version).alias("_v"))
    cond = [rows[k].eqNullSafe(latest[k]) for k in key] + [rows[version] == latest["_v"]]
    return rows.join(latest, cond, "left_semi").drop(version)


def run_until_done(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream with its checkpoint and wait for it.

    The default trigger processes everything available now and stops; pass
    for example ``{"processingTime": "1 minute"}`` to keep it running.
    """
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
