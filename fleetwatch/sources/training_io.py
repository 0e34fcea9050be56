"""The exported training set: CSV with a header, read back by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.schemas import TRAINING_SET_SCHEMA

EXPORT_COLUMNS = tuple(f.name for f in TRAINING_SET_SCHEMA.fields)


def write_training_csv(training: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the five exported columns as CSV with a header, replacing ``path``.

    Output is written in parallel; ``single_file`` funnels it through one
    task for consumers that need one file, which only suits small sets.
    Spark's commit protocol publishes the files only when every task has
    finished, and an overwrite rerun produces the same files.
    """
    out = training.select(*[F.col(c).cast(t.dataType) for c, t in zip(EXPORT_COLUMNS, TRAINING_SET_SCHEMA.fields)])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported training set with the fixed schema, by position.

    Header names are ignored; empty fields come back as nulls.
    """
    return (
        spark.read.schema(TRAINING_SET_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .csv(path)
    )
