"""Where jobs keep their outputs and state."""

from __future__ import annotations

import os
import time

from fleetwatch import jobs
from fleetwatch.operators.model import save_model
from fleetwatch.plans.storage import is_complete
from fleetwatch.workspace import checkpoint_root, output_dir, state_dir, tables_tag
from tests.conftest import data_dir


def _copy(spark, folder):
    """The smallest tables, with half of the requests and utilization rows."""
    for name in ("sensor_readings", "utilization", "interruptions", "scoring_requests"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        if name == "scoring_requests":
            table = table.where("request_id % 2 = 0")
        if name == "utilization":
            table = table.where("timeid < date'2024-07-01'")
        table.write.parquet(f"{folder}/{name}.parquet")


def test_outputs_live_under_the_configured_folder(spark, scratch_dir):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert checkpoint_root(spark) == configured
    for name in ("sensor_readings", "scoring_requests"):
        spark.range(5).write.parquet(f"{scratch_dir}/{name}.parquet")
    lines, both = ["sensor_readings"], ["sensor_readings", "scoring_requests"]
    a, state = output_dir(spark, scratch_dir, "model", lines), state_dir(spark, scratch_dir, "set")
    assert a.startswith(configured + "/fleetwatch/") and a.endswith("/model")
    assert output_dir(spark, scratch_dir, "model", lines) == a
    before = output_dir(spark, scratch_dir, "model", both)
    spark.range(5).write.mode("append").parquet(f"{scratch_dir}/scoring_requests.parquet")
    assert output_dir(spark, scratch_dir, "model", both) != before
    assert output_dir(spark, scratch_dir, "model", lines) == a
    assert state_dir(spark, scratch_dir, "set") == state


def test_many_files_are_listed_quickly(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/sensor_readings.parquet")
    for i in range(5_000):
        with open(f"{scratch_dir}/sensor_readings.parquet/part-{i}", "w") as file:
            file.write("x")
    tables_tag(spark, scratch_dir, ["sensor_readings"])
    start = time.perf_counter()
    assert tables_tag(spark, scratch_dir, ["sensor_readings"]).startswith("5000-")
    assert time.perf_counter() - start < 5


def test_every_training_run_saves_its_model(spark, scratch_dir):
    _copy(spark, scratch_dir)
    nodes = jobs.model_save(spark, scratch_dir).collect()
    marker = f"{jobs._model_paths(jobs._outputs(spark, scratch_dir)).model}/_COMPLETE"
    saved = os.stat(marker).st_mtime_ns
    assert jobs.model_save(spark, scratch_dir).collect() == nodes
    assert os.stat(marker).st_mtime_ns > saved


def test_jobs_follow_changed_tables(spark, scratch_dir):
    _copy(spark, scratch_dir)
    few, rows = jobs.prepare_train_score(spark, scratch_dir).count(), jobs.train_and_validate(spark, scratch_dir).first()
    for name in ("scoring_requests", "utilization"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
    assert jobs.prepare_train_score(spark, scratch_dir).count() > 1.5 * few
    assert jobs.train_and_validate(spark, scratch_dir).first().train_rows > rows.train_rows


def test_a_model_counts_once_it_is_saved_whole(spark, scratch_dir):
    half = f"{scratch_dir}/half"
    os.makedirs(f"{half}/metadata")
    open(f"{half}/metadata/_SUCCESS", "w").close()
    assert not is_complete(spark, half)
    save_model(jobs.saved_model(spark, data_dir("sf0.001")), half)
    assert is_complete(spark, half)
