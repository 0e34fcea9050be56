"""Streaming jobs on tiny landing folders built by the test (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from fleetwatch.operators.features import daily_sensor_avg
from fleetwatch.sources.sensors import find_sensor_files, read_sensor_files
from fleetwatch.sources.streams import sensor_file_stream, table_stream
from fleetwatch.streaming import closing_days, daily_means
from fleetwatch.streaming.flights import current_flights, start_flights
from fleetwatch.streaming.sinks import KeyedTable

LINE_SCHEMA = "file_path string, landed_at timestamp_ntz, date string, series string, value string"


def _land(spark, folder, index, rows):
    """Write one landing file whose modification time follows ``index``."""
    path = os.path.join(folder, f"{index:03d}.parquet")
    tmp = os.path.join(folder + "_tmp", str(index))
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _line(aircraft, day, landed, value, suffix=".csv"):
    return (f"sensors/landing/x/fdr-00000000000001-{aircraft}{suffix}", landed, f"{day} 10:00:00", "s1", value)


def test_days_close_once_and_late_lines_are_left_out(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    d1 = dt.datetime(2024, 3, 1)
    _land(spark, land, 0, [_line("QA-AAA", "2024-03-01", d1 + dt.timedelta(hours=20), "1.0"),
                           _line("QA-AAA", "2024-03-01", d1 + dt.timedelta(days=1), "3.0"),
                           _line("QA-AAB", "2024-03-02", d1 + dt.timedelta(days=1, hours=5), "n/a")])
    # Lands on day + 4 at midnight: too late for 2024-03-01.
    _land(spark, land, 1, [_line("QA-AAA", "2024-03-01", dt.datetime(2024, 3, 5), "100.0"),
                           _line("QA-AAA", "2024-03-04", dt.datetime(2024, 3, 5), "7.0")])
    # A rejected file closes nothing; a line without a readable day does.
    _land(spark, land, 2, [_line("QA-AAC", "2024-03-20", dt.datetime(2024, 5, 20), "1.0", suffix=".CSV")])
    _land(spark, land, 3, [_line("QA-AAC", "soon", dt.datetime(2024, 3, 20), "1.0"), _line("QA-AAC", "2024-03-19", dt.datetime(2024, 3, 20), "1.0")])
    stream = table_stream(spark, land, spark.createDataFrame([], LINE_SCHEMA).schema)
    closing_days.start_closing_daily_means(stream, out, ck)
    got = sorted((r.aircraftid, r.timeid.isoformat(), r.lines, r.avg_sensor_val) for r in closing_days.closed_days(spark, out).collect())
    assert got == [
        ("QA-AAA", "2024-03-01", 2, 2.0),
        ("QA-AAA", "2024-03-04", 1, 7.0),
        ("QA-AAB", "2024-03-02", 1, None),
    ]
    # A restart with nothing new emits nothing twice.
    closing_days.start_closing_daily_means(table_stream(spark, land, stream.schema), out, ck)
    assert closing_days.closed_days(spark, out).count() == 3
    _land(spark, land, 4, [_line("QA-AAC", "2024-03-19", dt.datetime(2024, 3, 24), "1.0")])
    closing_days.start_closing_daily_means(table_stream(spark, land, stream.schema), out, ck)
    assert closing_days.closed_days(spark, out).where("aircraftid = 'QA-AAC'").collect()[0].lines == 1
    # Only the row with the clock is left open.
    states = sorted(int(name) for name in os.listdir(os.path.join(out, "open")))
    assert spark.read.parquet(os.path.join(out, "open", str(states[-1]))).where("timeid is not null").count() == 0


def test_equal_landing_times_and_files_out_of_order(spark, scratch_dir):
    land, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    noon = dt.datetime(2024, 3, 1, 12)
    for i in range(5):
        _land(spark, land, i, [_line("QA-AAA", "2024-03-01", noon, "1.0")])
    _land(spark, land, 5, [_line("QA-AAB", "2024-03-04", dt.datetime(2024, 3, 4, 12), "1.0")])
    _land(spark, land, 6, [_line("QA-AAA", "2024-03-01", noon, "7.0")])  # read late, but its day is open
    _land(spark, land, 7, [_line("QA-AAB", "2024-03-30", dt.datetime(2024, 3, 30), "1.0")])
    _land(spark, land, 8, [_line("QA-AAA", "2024-03-01", noon, "9.0")])  # its day is closed
    stream = table_stream(spark, land, spark.createDataFrame([], LINE_SCHEMA).schema)
    closing_days.start_closing_daily_means(stream, out, ck)
    got = {(r.aircraftid, r.lines, r.avg_sensor_val) for r in closing_days.closed_days(spark, out).collect()}
    assert got == {("QA-AAA", 6, 2.0), ("QA-AAB", 1, 1.0)}


def test_daily_means_stream_from_csv_files(spark, scratch_dir):
    land = os.path.join(scratch_dir, "csv")
    os.makedirs(land)
    files = {
        "a-QA-AAA.csv": ["date;series;value", "2024-03-01 08:00:00;s1;1", "2024-03-01 09:00:00;s2;3", "2024-03-02;s1;x"],
        "b-QA-AAB.csv": ["date;series;value", "2024-03-01 08:00:00;s1;10", "01/03/2024;s1;5"],
        "c-QA-AAA.CSV": ["date;series;value", "2024-03-01 08:00:00;s1;1000"],
    }
    os.makedirs(os.path.join(land, "2024-03-02"))
    files["2024-03-02/d-QA-AAD.csv"] = ["date;series;value", "2024-03-02 08:00:00;s1;5"]
    files["2024-03-02/e-QA-AAE.csv"] = ["date;series;value"]
    for i, (name, rows) in enumerate(files.items()):
        with open(os.path.join(land, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
        os.utime(os.path.join(land, name), (1_700_000_000 + i, 1_700_000_000 + i))
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    daily_means.start_daily_means(sensor_file_stream(spark, land, max_files_per_trigger=1), table, ck)
    streamed = sorted((tuple(r) for r in daily_means.daily_means(spark, table).collect()), key=repr)
    batch = sorted((tuple(r) for r in daily_sensor_avg(read_sensor_files(spark, land, recursive=True)).collect()), key=repr)
    assert streamed == batch
    assert ("QA-AAA", dt.date(2024, 3, 1), 2.0) in streamed and ("QA-AAD", dt.date(2024, 3, 2), 5.0) in streamed
    names = {r.file_path.rsplit("/", 1)[1] for r in find_sensor_files(spark, land).collect()}
    assert names == {"a-QA-AAA.csv", "b-QA-AAB.csv", "d-QA-AAD.csv", "e-QA-AAE.csv"}


def test_keyed_table_merges_its_batches(spark, scratch_dir):
    root = os.path.join(scratch_dir, "keyed")
    table = KeyedTable(root, ["k"], compact_every=3)
    expected = {}
    for n in range(8):
        batch = {None if n % 4 == 0 else f"k{n % 4}": n, "all": n}
        table.write_batch(spark.createDataFrame([*batch.items()], "k string, v int"), n)
        expected |= batch
        if n == 5:  # a batch replayed after a stop
            table.write_batch(spark.createDataFrame([*batch.items()], "k string, v int"), n)
        assert {r.k: r.v for r in table.current(spark).collect()} == expected
    read = {os.path.relpath(f.removeprefix("file://"), root).rpartition("/")[0] for f in table.current(spark).inputFiles()}
    assert read == {"merged/5", "batch=6", "batch=7"}


def test_flights_stream_keeps_no_state(spark, scratch_dir):
    land, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    noon = dt.datetime(2024, 3, 1, 12)
    for i, value in enumerate(("1.0", "n/a", "3.0")):
        _land(spark, land, i, [_line("QA-AAA", "2024-03-01", noon, value)])
        start_flights(table_stream(spark, land, spark.createDataFrame([], LINE_SCHEMA).schema), out, ck)
    at = dt.datetime(2024, 3, 1, 10)
    assert [tuple(r) for r in current_flights(spark, out).collect()] == [("QA-AAA", at, at, 3, 2.0)]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_training_stream_collapses_copies(spark, scratch_dir):
    from decimal import Decimal

    from fleetwatch.streaming import training_set

    util_schema = "aircraftid string, timeid date, flighthours double, flightcycles decimal(10,1), delays decimal(10,1), loaded_at timestamp_ntz"
    intr_schema = "interruption_id bigint, aircraftregistration string, subsystem string, starttime timestamp_ntz, kind string, reported_at timestamp_ntz"
    day = dt.date(2024, 3, 1)
    landed = dt.datetime(2024, 3, 2)

    def land(folder, schema, rows, index=0):
        path = os.path.join(scratch_dir, folder)
        tmp = os.path.join(scratch_dir, folder + "_tmp")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet"))
        os.makedirs(path, exist_ok=True)
        os.replace(os.path.join(tmp, part), os.path.join(path, f"{index:03d}.parquet"))
        return path

    lines = land("lines", LINE_SCHEMA, [_line("QA-AAA", "2024-03-01", landed, "2.0"), _line("QA-AAA", "2024-03-01", landed, "4.0")])
    # The same KPI row loaded five times, and one event covering the day.
    util = land("util", util_schema, [("QA-AAA", day, 3.5, Decimal("2.0"), Decimal("1.0"), landed)] * 5)
    intr = land("intr", intr_schema, [(1, "QA-AAA", "3453", dt.datetime(2024, 3, 6, 9), "Delay", landed)])
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    training_set.start_training_set(
        table_stream(spark, lines, spark.createDataFrame([], LINE_SCHEMA).schema),
        table_stream(spark, util, spark.createDataFrame([], util_schema).schema),
        table_stream(spark, intr, spark.createDataFrame([], intr_schema).schema),
        table,
        ck,
    )
    rows = training_set.current_training_set(spark, table).collect()
    assert [tuple(r) for r in rows] == [("QA-AAA", day, 3.5, 2, 1, 3.0, "Maintenance")] * 5
    assert spark.read.parquet(table).where("kpi IS NOT NULL").count() == 1
    assert not os.path.exists(os.path.join(ck, "state"))
