"""Laws of the model jobs whose values are left to the learner, checked on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.config import FEATURES
from fleetwatch.functions.keys import train_side
from fleetwatch.operators.model import complete_features
from fleetwatch.plans.prepare import TRAINING_SET_SQL
from tests.conftest import data_dir
from tests.frames import duckdb_rows


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def metrics(spark, d):
    return jobs.train_and_validate(spark, d).first()


def test_train_metrics(spark, d, metrics):
    training = jobs.training_rows(spark, d)
    ok = complete_features()
    counts = training.agg(
        F.count_if(ok & train_side()).alias("t"), F.count_if(ok & ~train_side()).alias("v"), F.count_if(~ok).alias("s")
    ).first()
    assert (metrics.train_rows, metrics.validation_rows, metrics.skipped_rows) == (counts.t, counts.v, counts.s)
    assert 0.5 < metrics.auc_roc <= 1.0 and 0.0 <= metrics.auc_pr <= 1.0


def test_validation_report(spark, d, metrics):
    report = jobs.validation_report(spark, d).first()
    assert report.tp + report.fp + report.fn + report.tn == metrics.validation_rows
    positives = (
        jobs.training_rows(spark, d)
        .where(complete_features() & ~train_side() & (F.col("label") == "Maintenance"))
        .count()
    )
    assert report.tp + report.fn == positives
    assert math.isclose(report.accuracy, (report.tp + report.tn) / metrics.validation_rows)
    assert report.recall is None or math.isclose(report.recall, report.tp / (report.tp + report.fn))


def test_tree_node_table(spark, d, metrics):
    nodes = {r.node_id: r for r in jobs.decision_tree_fit(spark, d).collect()}
    root = nodes[0]
    assert root.parent_id is None and root.depth == 0 and root.rows == metrics.train_rows
    for n in nodes.values():
        assert n.depth <= 5
        children = [c for c in nodes.values() if c.parent_id == n.node_id]
        if n.split_feature is None:
            assert not children and n.prediction == (1.0 if n.positives * 2 > n.rows else 0.0)
        else:
            assert n.split_feature in FEATURES and len(children) == 2
            assert sum(c.rows for c in children) == n.rows and sum(c.positives for c in children) == n.positives
            assert all(c.depth == n.depth + 1 for c in children)


def test_validation_predictions(spark, d, metrics):
    scored = jobs.decision_tree_predict(spark, d)
    assert scored.count() == metrics.validation_rows
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    follows = F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    assert scored.where(F.col("prediction") != follows).count() == 0


def test_importances(spark, d):
    rows = jobs.feature_importance(spark, d).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURES)
    assert all(0.0 <= r.importance <= 1.0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0) or sum(r.importance for r in rows) == 0.0


def test_depth_tuning(spark, d):
    rows = sorted(jobs.tree_depth_tuning(spark, d).collect(), key=lambda r: r.depth)
    assert [r.depth for r in rows] == list(range(1, 11))
    best = [r for r in rows if r.best]
    assert len(best) == 1
    top = max(r.mean_auc_roc for r in rows)
    assert best[0].mean_auc_roc == top and best[0].depth == min(r.depth for r in rows if r.mean_auc_roc == top)


def test_backfill_and_snapshot(spark, d):
    history = jobs.risk_history_backfill(spark, d)
    complete = jobs.aircraft_day_features(spark, d).where(complete_features()).count()
    assert history.count() == complete
    verdict_ok = F.when(F.col("prediction") != 0, "maintenance_expected").otherwise("no_maintenance_expected")
    assert history.where(F.col("verdict") != verdict_ok).count() == 0
    same_features = history.groupBy(*FEATURES).agg(F.count_distinct("prediction").alias("n")).where("n > 1")
    assert same_features.count() == 0
    snapshot = jobs.fleet_risk_snapshot(spark, d)
    _, expected = duckdb_rows(
        d,
        f"""SELECT aircraftid, max(timeid) FROM ({TRAINING_SET_SQL})
            WHERE flighthours IS NOT NULL AND flightcycles IS NOT NULL AND delays IS NOT NULL
              AND avg_sensor_val IS NOT NULL AND NOT isnan(avg_sensor_val) GROUP BY 1""",
    )
    got = {(r.aircraftid, r.timeid) for r in snapshot.select("aircraftid", "timeid").collect()}
    assert got == set(expected)


def test_monthly_backtest(spark, d, metrics):
    rows = jobs.monthly_backtest(spark, d).collect()
    assert sum(r.rows for r in rows) == metrics.validation_rows
    for r in rows:
        assert r.true_positives <= min(r.actual_positives, r.predicted_positives)


def test_save_load_agree(spark, d):
    df = jobs.model_save_load(spark, d)
    assert df.where(F.col("prediction_fitted") != F.col("prediction_loaded")).count() == 0
    assert df.count() == jobs.training_rows(spark, d).where(complete_features()).count()


def test_score_request_statuses_and_rows(spark, d):
    from fleetwatch.functions.parsing import PARSED_LINES_SQL

    scored = jobs.score_requests(spark, d)
    _, expected = duckdb_rows(
        d,
        f"""WITH parsed AS ({PARSED_LINES_SQL}),
            daily AS (SELECT aircraftid, timeid, avg(value) AS m FROM parsed GROUP BY 1, 2)
            SELECT r.request_id,
                   CASE WHEN d.aircraftid IS NULL THEN 'no_sensor_data'
                        WHEN u.aircraftid IS NULL THEN 'no_utilization_data'
                        WHEN u.flighthours IS NULL OR isnan(u.flighthours) OR u.flightcycles IS NULL
                             OR u.delays IS NULL OR d.m IS NULL OR isnan(d.m) THEN 'invalid_features'
                        ELSE 'ok' END
            FROM scoring_requests r
            LEFT JOIN daily d ON d.aircraftid = r.aircraftid AND d.timeid = r.timeid
            LEFT JOIN utilization u ON u.aircraftid = r.aircraftid AND u.timeid = r.timeid""",
    )
    got = sorted((r.request_id, r.status) for r in scored.collect())
    assert got == sorted(expected)
    assert scored.where((F.col("status") == "ok") != F.col("prediction").isNotNull()).count() == 0
    verdict_ok = F.when(F.col("prediction") != 0, "maintenance_expected").otherwise("no_maintenance_expected")
    assert scored.where(F.col("prediction").isNotNull() & (F.col("verdict") != verdict_ok)).count() == 0


def test_scored_tables_keep_feature_types(spark, d):
    types = dict(jobs.risk_history_backfill(spark, d).dtypes)
    assert types["flightcycles"] == "int" and types["delays"] == "int" and types["flighthours"] == "double"
    assert dict(jobs.decision_tree_predict(spark, d).dtypes)["num_label"] == "int"


def test_single_operators_agree_with_the_jobs(spark, d, metrics):
    vec = {(r.aircraftid, r.timeid): list(r.features) for r in jobs.feature_vector(spark, d).collect()}
    frame = {(r.aircraftid, r.timeid): list(r.features) for r in jobs.ml_frame(spark, d).collect()}
    assert vec == frame
    assert math.isclose(jobs.area_under_roc(spark, d).first().auc_roc, metrics.auc_roc)
    assert math.isclose(jobs.area_under_pr(spark, d).first().auc_pr, metrics.auc_pr)
    verdicts = jobs.prediction_verdict(spark, d)
    assert verdicts.count() == metrics.validation_rows
    expect = F.when(F.col("prediction") != 0, "maintenance_expected").otherwise("no_maintenance_expected")
    assert verdicts.where(F.col("verdict") != expect).count() == 0
