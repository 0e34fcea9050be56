"""Approximate summaries stay within their stated error against exact answers computed by DuckDB."""

from __future__ import annotations

import bisect
import math

import pytest

from fleetwatch import jobs
from fleetwatch.functions.parsing import PARSED_LINES_SQL
from tests.conftest import data_dir
from tests.frames import duckdb_rows


def _rank_error(sorted_values, value, q):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if hi < lo:
        return math.inf
    target = math.ceil(q * n)
    return 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_aircraft_days_within_five_percent(spark, dataset):
    d = data_dir(dataset)
    _, rows = duckdb_rows(d, f"SELECT count(*) FROM (SELECT DISTINCT aircraftid, timeid FROM ({PARSED_LINES_SQL}) WHERE timeid IS NOT NULL)")
    exact = rows[0][0]
    estimate = jobs.approx_distinct_aircraft_days(spark, d).first().estimate
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_channel_quantiles_within_one_percent_of_rank(spark, dataset):
    d = data_dir(dataset)
    _, rows = duckdb_rows(d, f"SELECT series, value FROM ({PARSED_LINES_SQL}) WHERE series IS NOT NULL AND value IS NOT NULL")
    by_series = {}
    for s, v in rows:
        by_series.setdefault(s, []).append(v)
    got = jobs.sensor_value_quantiles(spark, d).collect()
    assert {r.series for r in got} == set(by_series)
    for r in got:
        vals = sorted(by_series[r.series])
        assert r.n == len(vals) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_error(vals, v, q) <= 0.01 * len(vals)


def test_lag_quantiles_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(
        d, "SELECT kind, epoch_us(reported_at - starttime) / 3.6e9 FROM interruptions WHERE starttime IS NOT NULL"
    )
    by_kind = {}
    for k, v in rows:
        by_kind.setdefault(k, []).append(v)
    for r in jobs.interruption_lag_quantiles(spark, d).collect():
        vals = sorted(by_kind[r.kind])
        assert r.n == len(vals) and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_error(vals, v, q) <= 0.01 * len(vals)


def test_heavy_hitters_meet_their_bounds(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(
        d,
        "SELECT substr(file_path, length(file_path) - 9, 6), count(*) FROM sensor_readings "
        "WHERE suffix(file_path, 'csv') GROUP BY 1",
    )
    counts = dict(rows)
    total = sum(counts.values())
    got = {r.aircraftid: r.estimated_lines for r in jobs.sensor_heavy_hitter_aircraft(spark, d).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(got[a] - counts[a]) <= 0.001 * total for a in got)
