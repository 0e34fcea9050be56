"""Physical plans: filters reach the scan, and no job pairs rows without a key."""

from __future__ import annotations

import inspect

import pytest

from fleetwatch import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sensor_scan_pushes_the_name_filter(spark):
    plan = _plan(jobs.daily_sensor_avg(spark, data_dir("sf0.001")))
    assert "StringEndsWith(file_path,csv)" in plan


def test_point_lookup_reaches_the_scan(spark):
    plan = _plan(jobs.kpi_point_lookup(spark, data_dir("sf0.001")))
    assert "EqualTo(aircraftid,QH-TST)" in plan and "EqualTo(timeid" in plan


def test_day_filter_reaches_the_scan(spark):
    plan = _plan(jobs.sensor_day_readings(spark, data_dir("sf0.001")))
    assert "StringStartsWith(date," in plan


def test_projection_prunes_columns(spark):
    plan = _plan(jobs.daily_sensor_avg(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<file_path:string,date:string,value:string>" in plan or "series" not in plan.split("ReadSchema")[1].split("\n")[0]


LAZY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name
    not in {
        "train_and_validate", "model_save_load", "rule_label_tree", "tree_depth_tuning", "decision_tree_fit",
        "feature_importance", "prepare_train_score", "refresh_training_set_incremental", "utilization_upsert_latest",
        "saved_model", "model_save", "features_as_of_request", "single_feature_auc", "feature_drift", "build_training_set", "sensor_file_inventory", "sensor_line_quarantine", "training_set_csv_roundtrip",
        "score_requests", "risk_history_backfill", "validation_report", "monthly_backtest", "decision_tree_predict",
        "predict_aircraft_day", "fleet_risk_snapshot",
    }
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_or_nested_loop_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def _scan_files_read(df) -> int:
    df.collect()
    stack, total = [df._jdf.queryExecution().executedPlan()], 0
    while stack:
        node = stack.pop()
        if "Scan" in node.nodeName():
            metrics = node.metrics()
            if metrics.contains("numFiles"):
                total += metrics.apply("numFiles").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return total


def test_single_aircraft_scan_opens_only_its_files(spark, scratch_dir):
    import os

    from fleetwatch.sources.sensors import read_sensor_files, read_sensor_lines_for_aircraft

    # Three made-up sensor files of three aircraft.
    for name, value in (("a-XY-AAA.csv", 1), ("b-XY-AAB.csv", 2), ("c-XY-AAC.csv", 3)):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(f"date;series;value\n2024-01-01 08:00:00;s1;{value}\n")
    lines = read_sensor_lines_for_aircraft(read_sensor_files(spark, scratch_dir), "XY-AAB")
    assert _scan_files_read(lines) == 1
    assert [r.value for r in lines.collect()] == ["2"]


def _scans(plan, table):
    return plan.count(f"{table}.parquet]")


def test_repeated_scans(spark):
    d = data_dir("sf0.001")
    assert _scans(_plan(jobs.sensor_heavy_hitter_aircraft(spark, d)), "sensor_readings") == 1
    assert _scans(_plan(jobs.resent_sensor_files(spark, d)), "sensor_readings") == 2
    assert _scans(_plan(jobs.request_coverage(spark, d)), "sensor_readings") == 1
