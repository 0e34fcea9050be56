"""Stored tables kept current while data goes on arriving, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetwatch.plans import incremental
from fleetwatch.plans.prepare import build_training_set
from fleetwatch.plans.storage import NO_DAY, arrived_on
from tests.conftest import data_dir
from tests.test_plans import _scan_files_read
from tests.frames import _close, normalized

FIRST_END = dt.date(2024, 7, 1)
ARRIVALS = ("landed_at", "loaded_at", "reported_at")


def _tables(spark, name, until=None):
    """The three tables as they were when only arrivals before ``until`` were there."""
    frames = [spark.read.parquet(f"{data_dir(name)}/{t}.parquet") for t in ("sensor_readings", "utilization", "interruptions")]
    if until is None:
        return frames
    return [df.where(F.col(c) < F.lit(until).cast("timestamp_ntz")) for df, c in zip(frames, ARRIVALS)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(stored, rebuilt):
    stored, rebuilt = _rows(stored), _rows(rebuilt)
    return len(stored) == len(rebuilt) and all(_close(a, b) for a, b in zip(normalized(stored), normalized(rebuilt)))


def test_growing_tables_equal_a_rebuild_each_time(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    for until in (dt.datetime(2024, 8, 15), dt.datetime(2024, 8, 25, 12), None):
        tables = _tables(spark, "sf0.001", until)
        stored = incremental.refresh_training_set(spark, root, *tables, FIRST_END)
        assert _same(stored, build_training_set(*tables))
    store = incremental.IncrementalTrainingSet(spark, root)
    before = store.log.state()
    assert _same(incremental.refresh_training_set(spark, root, *tables, FIRST_END), stored)
    assert incremental.IncrementalTrainingSet(spark, root).log.state() == before

    store.compact()
    merged = incremental.IncrementalTrainingSet(spark, root)
    assert len(merged.log.state()["increments"]) == 1 and _same(merged.current(), stored)
    # An increment reads the files of the months it changed only.
    assert _scan_files_read(merged.log.read("lines", months=[202403])) < _scan_files_read(merged.log.read("lines"))


def _one_more(df, changes):
    """The table and one more row: its first one by day and key, with other values."""
    row = df.where("aircraftid = 'QH-TST' and timeid >= date'2024-06-01'" if "aircraftid" in df.columns else "true").limit(1)
    return df.unionByName(row.withColumns(changes))


def test_nothing_that_arrives_late_is_lost(spark, scratch_dir):
    """More rows with the last arrival time, an early one, or none at all, between two runs."""
    root = os.path.join(scratch_dir, "store")
    lines, util, events = _tables(spark, "sf0.001")
    last = {c: df.agg(F.max(c)).first()[0] for df, c in zip((lines, util, events), ARRIVALS)}
    incremental.refresh_training_set(spark, root, lines, util, events, FIRST_END)
    covered = events.where("subsystem = '3453' and kind = 'Delay' and starttime is not null").limit(1)
    for loaded_at in (last["loaded_at"], dt.datetime(2024, 2, 1), None):
        at = F.lit(loaded_at).cast("timestamp_ntz")
        util = _one_more(util, {"loaded_at": at, "flighthours": F.lit(99.0)})
        day = covered.withColumns({"interruption_id": F.lit(-1).cast("long"), "starttime": F.lit(dt.datetime(2024, 6, 3)).cast("timestamp_ntz")})
        events = events.unionByName(day.withColumns({"reported_at": F.lit(last["reported_at"]).cast("timestamp_ntz"), "aircraftregistration": F.lit("QH-TST")}))
        lines = lines.unionByName(lines.where("file_path like '%QH-TST.csv'").limit(3).withColumn("landed_at", F.lit(last["landed_at"]).cast("timestamp_ntz")))
        rebuilt = build_training_set(lines, util, events)
        assert _same(incremental.refresh_training_set(spark, root, lines, util, events, FIRST_END), rebuilt)


def test_replaced_tables_are_followed(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    lines, util, events = _tables(spark, "sf0.001")
    incremental.refresh_training_set(spark, root, lines, util, events, FIRST_END)
    others = util.where("timeid < date'2024-09-01'").withColumn("flighthours", F.col("flighthours") + 1)
    fewer = events.where("interruption_id % 2 = 0")
    stored = incremental.refresh_training_set(spark, root, lines, others, fewer, FIRST_END)
    assert _same(stored, build_training_set(lines, others, fewer))
    assert incremental.refresh_training_set(spark, root, lines, util.limit(0), events, FIRST_END).count() == 0


def test_current_utilization_follows_growing_tables(spark, scratch_dir):
    """Rows may come in any order of arrival, also again or with other values, and rows may go."""
    root = os.path.join(scratch_dir, "store")
    util = _tables(spark, "odd")[1]
    last = util.agg(F.max("loaded_at")).first()[0]
    same_instant = util.limit(1).withColumns({"aircraftid": F.lit("QA-NEW"), "loaded_at": F.lit(last).cast("timestamp_ntz")})
    odd_days = util.where("dayofmonth(loaded_at) % 2 = 1")
    for table in (odd_days, util, util, util.unionByName(same_instant), util.withColumn("aircraftid", F.lit("QB-ALL")), util):
        assert _rows(incremental.upsert_utilization(spark, root, table, FIRST_END)) == _rows(incremental.latest_rows(table))
    store = incremental.UtilizationUpsert(spark, root)
    store.compact()
    assert _rows(incremental.UtilizationUpsert(spark, root).current()) == _rows(incremental.latest_rows(util))


def test_days_in_a_row_are_one_interval(spark):
    def day(d):
        return dt.date(2024, 1, d)

    at = [dt.datetime(2024, 1, d, 23, 59, 59, 999999) for d in (1, 2, 5, 6, 9)] + [None]
    rows = spark.createDataFrame([(t,) for t in at], "t timestamp_ntz")
    present = {day(1), day(2), day(5), day(6), day(9), NO_DAY}
    found = arrived_on(rows, "t", {day(2), day(5), day(9)}, present)
    assert sorted(r.t.day for r in found.collect()) == [2, 5, 9]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(">=") == 2
    assert arrived_on(rows, "t", {NO_DAY}, present).collect()[0].t is None
    assert arrived_on(rows, "t", set(), present).count() == 0
