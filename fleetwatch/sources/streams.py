"""Streaming sources for the landed feeds.

Files are taken oldest first, a bounded number per micro-batch, so the
stream sees arrivals in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.functions.parsing import ACCEPTED_SUFFIX
from fleetwatch.schemas import SENSOR_FILE_SCHEMA


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files landing at any depth under ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(path)
    )


def sensor_file_stream(
    spark: SparkSession, root: str, pattern: str = "*" + ACCEPTED_SUFFIX, max_files_per_trigger: int = 100
) -> DataFrame:
    """A stream of sensor lines from CSV files landing at any depth under ``root``, as the batch reader gives them."""
    df = (
        spark.readStream.schema(SENSOR_FILE_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(root)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "date",
        "series",
        "value",
    )
