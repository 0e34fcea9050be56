"""Monthly, per-subsystem and per-channel trees: row counts against DuckDB, and the laws of their reports."""

from __future__ import annotations

import datetime as dt
import threading

import duckdb

from fleetwatch import jobs, tables
from fleetwatch.operators.model import ML_FRAME_SQL
from fleetwatch.plans import retraining
from fleetwatch.plans.retraining import RETRAINING_DATES
from tests.conftest import data_dir
from tests.frames import duckdb_rows

ARRIVALS = {"sensor_readings": "landed_at", "utilization": "loaded_at", "interruptions": "reported_at"}


def _known_counts(folder: str, date: dt.date) -> tuple:
    con = duckdb.connect()
    for table, arrived in ARRIVALS.items():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') WHERE {arrived} < DATE '{date}'")
    return con.execute(f"SELECT count(*), count(*) FILTER (num_label = 1) FROM ({ML_FRAME_SQL})").fetchone()


def test_each_month_trains_on_what_had_arrived(spark):
    folder = data_dir("sf0.001")
    rows = {r["as_of"]: r for r in jobs.monthly_retraining_cycle(spark, folder).collect()}
    assert sorted(rows) == list(RETRAINING_DATES)
    _, months = duckdb_rows(
        folder,
        "SELECT CAST(date_trunc('month', timeid) AS DATE), count(*), count(*) FILTER (num_label = 1)"
        f" FROM ({ML_FRAME_SQL}) GROUP BY 1",
    )
    validation = {month: counts for month, *counts in months}
    for date, row in rows.items():
        assert (row["train_rows"], row["train_positives"]) == _known_counts(folder, date)
        assert [row["validation_rows"], row["validation_positives"]] == validation.get(date, [0, 0])
        assert row["auc_roc"] is None or 0 <= row["auc_roc"] <= 1


def test_lead_time_counts_the_scored_days_before_each_event(spark):
    folder = data_dir("odd")
    rows = jobs.interruption_warning_lead_time(spark, folder).collect()
    _, expected = duckdb_rows(
        folder,
        f"""
        WITH scored AS (SELECT DISTINCT aircraftid, timeid FROM ({ML_FRAME_SQL}) WHERE timeid >= DATE '2024-07-01'),
        events AS (
          SELECT DISTINCT aircraftregistration AS aircraftid, CAST(starttime AS DATE) AS event_date FROM interruptions
          WHERE subsystem = '3453' AND kind IN ('Safety', 'Delay', 'AircraftOnGround')
            AND aircraftregistration IS NOT NULL AND starttime >= DATE '2024-07-08')
        SELECT e.aircraftid, event_date, count(s.timeid) FROM events e
        LEFT JOIN scored s ON s.aircraftid = e.aircraftid AND s.timeid BETWEEN event_date - 7 AND event_date - 1
        GROUP BY ALL
        """,
    )
    assert sorted((r["aircraftid"], r["event_date"], r["scored_days"]) for r in rows) == sorted(expected)
    for r in rows:
        assert r["warned_days"] <= r["scored_days"]
        assert r["lead_days"] is None if r["warned_days"] == 0 else r["warned_days"] <= r["lead_days"] <= 7


def test_subsystems_and_channels_see_the_rows_of_the_default_tree(spark):
    folder = data_dir("sf0.001")
    default = jobs.train_and_validate(spark, folder).first()
    subsystems = {r["subsystem"]: r for r in jobs.subsystem_risk_models(spark, folder).collect()}
    feature_sets = {r["feature_set"]: r for r in jobs.channel_model_comparison(spark, folder).collect()}
    assert set(feature_sets) == {"pooled", "channels"}
    for row in (*subsystems.values(), *feature_sets.values()):
        assert (row["train_rows"], row["validation_rows"]) == (default["train_rows"], default["validation_rows"])
    for row in (subsystems["3453"], feature_sets["pooled"]):
        assert abs(row["auc_roc"] - default["auc_roc"]) < 1e-9


def test_the_monthly_trees_read_the_sensor_lines_once(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines, seen = tables.sensor_lines(spark, folder), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    read = lines.mapInArrow(counted, lines.schema)
    retraining.monthly_retraining_cycle(read, tables.utilization(spark, folder), tables.interruptions(spark, folder), scratch_dir)
    assert seen.value == lines.count()


def test_trees_are_fitted_side_by_side(spark):
    # Each of the first trees waits for the others, which never come when trees are fitted one after the other.
    together = threading.Barrier(retraining.FITS_AT_ONCE, timeout=30)

    def fit(code: str) -> tuple:
        together.wait()
        return code, spark.range(3).count()

    codes = [str(n) for n in range(retraining.FITS_AT_ONCE)]
    assert retraining._side_by_side(spark, fit, codes) == [(code, 3) for code in codes]
