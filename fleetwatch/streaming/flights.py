"""Flights maintained as sensor files land.

Each micro-batch adds its sums per aircraft and hour to a table, from which the
flights are chained when they are read. Files may land in any order: a late one can join two flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.flights import HOUR_KEY, flight_hours, flights_of_hours
from fleetwatch.streaming.sinks import SummedTable, run_until_done


def _hours(table_root: str) -> SummedTable:
    sums = [F.sum(c).alias(c) for c in ("readings", "values", "value_sum")]
    return SummedTable(table_root, HOUR_KEY, [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *sums])


def start_flights(lines_stream: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None):
    writer = lines_stream.writeStream.foreachBatch(_hours(table_root).adding(flight_hours))
    return run_until_done(writer, checkpoint, trigger)


def current_flights(spark: SparkSession, table_root: str) -> DataFrame:
    """The flights of all lines read so far."""
    return flights_of_hours(_hours(table_root).current(spark))
