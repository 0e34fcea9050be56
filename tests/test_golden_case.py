"""A hand-made fleet written as real sensor CSV files, with known results.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from fleetwatch.operators.scoring import request_coverage
from fleetwatch.plans.prepare import build_training_set, run_prepare
from fleetwatch.sources.sensors import NoSensorFilesError, read_sensor_files, require_accepted_files
from fleetwatch.sources.training_io import read_training_csv

SENSOR_FILES = {
    "f001-XY-AAA.csv": [
        "date;series;value",
        "2024-01-02 08:00:00;s1;1",
        "2024-01-03 08:00:00;s1;10",
        "2024-01-03 09:00:00;s1;20",
        "2024-01-10 08:00:00;s1;4",
        "2024-01-10 09:00:00;s1;abc",
        "2024-01-11 08:00:00;s1;5",
        "2024-01-12 08:00:00;s1;6",
        "10/01/2024;s1;99",
    ],
    "f002-XY-AAA.csv": ["date;series;value", "2024-01-03 18:00:00;s2;60"],
    "f003-XY-AAB.csv": [
        "date;series;value",
        "2024-01-04 08:00:00;s1;7",
        "2024-02-23 08:00:00;s1;8",
        "2024-02-24 08:00:00;s1;9",
    ],
    # Rejected by the name pattern: upper-case suffix and a temporary file.
    "f004-XY-AAA.CSV": ["date;series;value", "2024-01-02 08:00:00;s1;1000"],
    "f005-XY-AAA.csv.tmp": ["date;series;value", "2024-01-02 08:00:00;s1;1000"],
}

UTILIZATION = [
    ("XY-AAA", "2024-01-02", 1.5, "1", "0"),
    ("XY-AAA", "2024-01-03", 2.5, "2.9", "1.9"),
    ("XY-AAA", "2024-01-05", 3.0, "1", "0"),
    ("XY-AAA", "2024-01-10", 3.5, "3", "1"),
    ("XY-AAA", "2024-01-11", 4.5, "2", "0"),
    ("XY-AAB", "2024-01-04", 5.5, "4", "2"),
    ("XY-AAB", "2024-02-23", 6.5, "1", "0"),
    ("XY-AAB", "2024-02-24", 7.5, "2", "0"),
]

INTERRUPTIONS = [
    ("XY-AAA", "3453", "2024-01-10 23:30:00", "Delay"),
    ("XY-AAA", "3453", "2024-01-10 06:00:00", "Safety"),
    ("XY-AAB", "2100", "2024-01-05 12:00:00", "Delay"),
    ("XY-AAB", "3453", "2024-01-05 12:00:00", "Planned"),
    ("XY-AAB", "3453", None, "Safety"),
    ("XY-AAB", "3453", "2024-03-02 00:00:00", "AircraftOnGround"),
]

EXPECTED = [
    ("XY-AAA", "2024-01-02", 1.5, 1, 0, 1.0, "NonMaintenance"),
    ("XY-AAA", "2024-01-03", 2.5, 2, 1, 30.0, "Maintenance"),
    ("XY-AAA", "2024-01-10", 3.5, 3, 1, 4.0, "Maintenance"),
    ("XY-AAA", "2024-01-11", 4.5, 2, 0, 5.0, "NonMaintenance"),
    ("XY-AAB", "2024-01-04", 5.5, 4, 2, 7.0, "NonMaintenance"),
    ("XY-AAB", "2024-02-23", 6.5, 1, 0, 8.0, "NonMaintenance"),
    ("XY-AAB", "2024-02-24", 7.5, 2, 0, 9.0, "Maintenance"),
]


def _write_files(root: str) -> None:
    os.makedirs(root, exist_ok=True)
    for name, rows in SENSOR_FILES.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")


def _utilization(spark):
    rows = [
        (a, dt.date.fromisoformat(d), h, Decimal(c), Decimal(y)) for a, d, h, c, y in UTILIZATION
    ]
    return spark.createDataFrame(
        rows, "aircraftid string, timeid date, flighthours double, flightcycles decimal(10,1), delays decimal(10,1)"
    )


def _interruptions(spark):
    rows = [
        (a, s, dt.datetime.fromisoformat(t) if t else None, k) for a, s, t, k in INTERRUPTIONS
    ]
    return spark.createDataFrame(
        rows, "aircraftregistration string, subsystem string, starttime timestamp_ntz, kind string"
    )


@pytest.fixture()
def golden(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    _write_files(root)
    return read_sensor_files(spark, root), _utilization(spark), _interruptions(spark)


def test_training_set_from_csv_files(golden):
    lines, util, intr = golden
    got = sorted(
        (r.aircraftid, r.timeid.isoformat(), r.flighthours, r.flightcycles, r.delays, r.avg_sensor_val, r.label)
        for r in build_training_set(lines, util, intr).collect()
    )
    assert got == EXPECTED


def test_only_accepted_files_are_read(golden):
    lines, _, _ = golden
    names = {r.file_path.rsplit("/", 1)[-1] for r in lines.select("file_path").distinct().collect()}
    assert names == {"f001-XY-AAA.csv", "f002-XY-AAA.csv", "f003-XY-AAB.csv"}


def test_request_statuses(spark, golden):
    lines, util, _ = golden
    requests = spark.createDataFrame(
        [
            (1, "XY-AAA", dt.date(2024, 1, 5)),
            (2, "XY-AAA", dt.date(2024, 1, 12)),
            (3, "ZZ-ZZZ", dt.date(2024, 1, 3)),
            (4, "XY-AAA", dt.date(2024, 1, 3)),
            (5, None, dt.date(2024, 1, 3)),
        ],
        "request_id bigint, aircraftid string, timeid date",
    )
    got = {r.request_id: r.status for r in request_coverage(requests, lines, util).collect()}
    assert got == {1: "no_sensor_data", 2: "no_utilization_data", 3: "no_sensor_data", 4: "ok", 5: "no_sensor_data"}


def test_prepare_exports_csv_readable_by_position(spark, golden, scratch_dir):
    lines, util, intr = golden
    out = os.path.join(scratch_dir, "training_csv")
    run_prepare(lines, util, intr, out)
    back = sorted(tuple(r) for r in read_training_csv(spark, out).collect())
    assert back == sorted(e[2:] for e in EXPECTED)
    run_prepare(lines, util, intr, out)
    assert sorted(tuple(r) for r in read_training_csv(spark, out).collect()) == back


def test_missing_files_fail(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "only-XY-AAA.CSV"), "w") as fh:
        fh.write("date;series;value\n")
    with pytest.raises(NoSensorFilesError):
        require_accepted_files(read_sensor_files(spark, empty))


def test_single_key_failures_name_their_cause(spark, golden, scratch_dir):
    from fleetwatch.operators.model import fit_tree, model_rows
    from fleetwatch.operators.scoring import FeatureUnavailableError, predict_aircraft_day

    lines, util, intr = golden
    model = fit_tree(model_rows(build_training_set(lines, util, intr)))
    ok = predict_aircraft_day(model, lines, util, "XY-AAA", "2024-01-03").collect()
    assert len(ok) == 1 and ok[0].verdict in ("maintenance_expected", "no_maintenance_expected")
    for aircraft, day, cause in [
        ("XY-AAA", "2024-01-05", "no sensor data"),
        ("XY-AAA", "2024-01-12", "no utilization data"),
        ("ZZ-ZZZ", "2024-01-03", "no sensor data"),
    ]:
        with pytest.raises(FeatureUnavailableError, match=cause):
            predict_aircraft_day(model, lines, util, aircraft, day)
    doubled = util.unionByName(util)
    with pytest.raises(FeatureUnavailableError, match="several utilization rows"):
        predict_aircraft_day(model, lines, doubled, "XY-AAA", "2024-01-03")
    with pytest.raises(ValueError):
        predict_aircraft_day(model, lines, util, "XY-AAA", "03/01/2024")


def test_landing_window_prunes_files(spark, scratch_dir):
    import datetime as dt
    import time

    root = os.path.join(scratch_dir, "landing")
    _write_files(root)
    stamps = {"f001-XY-AAA.csv": "2024-01-05T00:00:00", "f002-XY-AAA.csv": "2024-01-20T00:00:00",
              "f003-XY-AAB.csv": "2024-03-01T00:00:00"}
    for name, stamp in stamps.items():
        t = time.mktime(time.strptime(stamp, "%Y-%m-%dT%H:%M:%S"))
        os.utime(os.path.join(root, name), (t, t))
    window = read_sensor_files(
        spark, root, landed_after=dt.datetime(2024, 1, 10), landed_before=dt.datetime(2024, 2, 1)
    )
    names = {r.file_path.rsplit("/", 1)[-1] for r in window.select("file_path").distinct().collect()}
    assert names == {"f002-XY-AAA.csv"}
