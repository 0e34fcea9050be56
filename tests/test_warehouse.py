"""Settings handed to Spark's JDBC reader (no database is opened here)."""

from __future__ import annotations

import pytest

from fleetwatch.sources.warehouse import JdbcSource


def test_plain_read_options():
    # Made-up connection values for the test.
    opts = JdbcSource(url="jdbc:postgresql://db.example/dw", user="reader", password="secret").options()
    assert opts == {"url": "jdbc:postgresql://db.example/dw", "fetchsize": "10000", "user": "reader", "password": "secret"}


def test_partitioned_read_options():
    src = JdbcSource(
        url="jdbc:postgresql://db.example/dw",
        partition_column="timeid",
        lower_bound="2024-01-01",
        upper_bound="2025-01-01",
        num_partitions=64,
    )
    opts = src.options()
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "timeid", "2024-01-01", "2025-01-01", "64"
    )


def test_partition_column_needs_bounds():
    with pytest.raises(ValueError):
        JdbcSource(url="jdbc:postgresql://db.example/dw", partition_column="timeid").options()
