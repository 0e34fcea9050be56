"""Loading the text tables, and the fold that keeps evaluation rows apart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.tables import read_table
from fleetwatch.workspace import checkpoint_root

FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url, html."""
    return read_table(spark, data_dir, "pages")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id, text: evaluation items that training text must not contain."""
    return read_table(spark, data_dir, "benchmark")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, quality, toxic."""
    return read_table(spark, data_dir, "labels")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == 0


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate tables, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetwatch/runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table that later steps read more than once, and read it back.

    Tasks that rerun after a lost executor start from the files instead of
    from the steps before them.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
