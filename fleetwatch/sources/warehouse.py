"""Utilization and interruption tables, from a database or any table.

The warehouse reads go through Spark's JDBC source with caller-supplied
connection settings; credentials are never part of this library. Filters
written on raw columns reach the database as a ``WHERE`` clause, and a
partition column with bounds gives parallel reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings for one database, supplied by the caller.

    ``partition_column`` with ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` splits the read into parallel range queries; without
    them Spark reads the table in one task.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetch_size: int = 10_000
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetch_size)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        if self.partition_column is not None:
            if None in (self.lower_bound, self.upper_bound, self.num_partitions):
                raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
            opts.update(
                partitionColumn=self.partition_column,
                lowerBound=str(self.lower_bound),
                upperBound=str(self.upper_bound),
                numPartitions=str(self.num_partitions),
            )
        opts.update(self.extra)
        return opts


def read_jdbc_table(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """Read one table; errors from the driver or the database propagate."""
    return spark.read.format("jdbc").options(**source.options()).option("dbtable", table).load()


def read_utilization(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """The daily utilization KPIs from the warehouse database."""
    return read_jdbc_table(spark, source, table)


def read_interruptions(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """The operational interruption log from its own database."""
    return read_jdbc_table(spark, source, table)
