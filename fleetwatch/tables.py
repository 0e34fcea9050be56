"""Loading the four input tables of a data set stored as Parquet.

``data_dir`` holds ``sensor_readings``, ``utilization``, ``interruptions``
and ``scoring_requests`` as ``<name>.parquet``. Reads are lazy: column
pruning and filters written later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSOR_LINES = "sensor_readings"
UTILIZATION = "utilization"
INTERRUPTIONS = "interruptions"
REQUESTS = "scoring_requests"
# What the labelled training set, and so every model, is made from.
TRAINING_TABLES = (SENSOR_LINES, UTILIZATION, INTERRUPTIONS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sensor lines: file_path, landed_at, date, series, value."""
    return read_table(spark, data_dir, SENSOR_LINES)


def utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UTILIZATION)


def interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTERRUPTIONS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)
