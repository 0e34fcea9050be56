"""The chained prepare-train-score run resumes from its first unfinished stage."""

from __future__ import annotations

import os

from fleetwatch.plans import chain
from fleetwatch.plans.storage import is_complete
from tests.conftest import data_dir


def _tables(spark, d):
    return [spark.read.parquet(f"{d}/{t}.parquet") for t in ("sensor_readings", "utilization", "interruptions", "scoring_requests")]


def _mtime(path):
    return os.path.getmtime(os.path.join(path, "_SUCCESS"))


def test_rerun_starts_from_first_unfinished_stage(spark, scratch_dir):
    d = data_dir("sf0.001")
    lines, util, intr, requests = _tables(spark, d)
    paths = chain.ChainPaths(os.path.join(scratch_dir, "chain"))
    chain.prepare_stage(spark, lines, util, intr, paths, chain.LabelRule())
    assert is_complete(spark, paths.training_table) and not is_complete(spark, paths.model)
    prepared_at = _mtime(paths.training_table)

    scored = chain.prepare_train_score(spark, lines, util, intr, requests, paths.root)
    assert _mtime(paths.training_table) == prepared_at
    assert is_complete(spark, paths.model) and is_complete(spark, paths.metrics)
    assert scored.count() >= requests.count()
    statuses = {r.status for r in scored.select("status").distinct().collect()}
    assert statuses <= {"no_sensor_data", "no_utilization_data", "invalid_features", "ok"}

    model_at = _mtime(paths.metrics)
    again = chain.prepare_train_score(spark, lines, util, intr, requests, paths.root)
    assert _mtime(paths.metrics) == model_at
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, scored.collect()), key=repr)
