"""Small model cases whose trees and metrics are known in advance (rows made up for the test)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetwatch.config import TreeParams
from fleetwatch.operators.model import (
    SingleClassError,
    evaluate,
    feature_importance,
    fit_tree,
    predict,
    save_model,
    load_model,
    tree_nodes,
)
from fleetwatch.operators.scoring import confusion_report


def _rows(spark, groups):
    data = []
    for x, pos, neg in groups:
        data += [(float(x), 1)] * pos + [(float(x), 0)] * neg
    return spark.createDataFrame(data, "x double, num_label int")


def _fit(rows):
    return fit_tree(rows, TreeParams(), features=("x",))


def test_ranking_by_probability_and_by_count(spark, scratch_dir):
    rows = _rows(spark, [(0, 30, 170), (1, 9, 1)])
    model = _fit(rows)
    path = f"{scratch_dir}/m"
    save_model(model, path)
    nodes = tree_nodes(path, spark, features=("x",)).orderBy("node_id").collect()
    assert len(nodes) == 3
    assert nodes[0].split_feature == "x" and nodes[0].threshold == 0.5 and nodes[0].rows == 210
    assert sorted(n.rows for n in nodes[1:]) == [10, 200]
    assert sum(n.rows for n in nodes[1:]) == nodes[0].rows
    scored = predict(model, rows, keep_raw=True)
    by_prob = evaluate(scored).first()
    assert math.isclose(by_prob.auc_roc, 0.612461, abs_tol=1e-6)
    assert math.isclose(by_prob.auc_pr, 0.625275, abs_tol=1e-6)
    by_count = evaluate(scored, score_col="raw_score").first()
    assert math.isclose(by_count.auc_roc, 0.387539, abs_tol=1e-6)
    assert math.isclose(by_count.auc_pr, 0.154121, abs_tol=1e-6)
    report = confusion_report(scored).first()
    assert (report.tp, report.fp, report.fn, report.tn) == (9, 1, 30, 170)
    assert math.isclose(report.accuracy, 179 / 210) and math.isclose(report.recall, 9 / 39)


def test_sibling_leaves_of_one_class_merge(spark, scratch_dir):
    rows = _rows(spark, [(0, 1, 99), (1, 40, 60)])
    model = _fit(rows)
    path = f"{scratch_dir}/m"
    save_model(model, path)
    assert tree_nodes(path, spark, features=("x",)).count() == 1
    assert evaluate(predict(model, rows)).first().auc_roc == 0.5
    assert [r.importance for r in feature_importance(tree_nodes(path, spark, features=("x",)), ("x",)).collect()] == [0.0]


def test_tie_predicts_zero(spark):
    rows = _rows(spark, [(0, 1, 1)])
    assert predict(_fit(rows), rows).select(F.max("prediction")).first()[0] == 0.0


def test_single_class_is_rejected(spark):
    with pytest.raises(SingleClassError):
        _fit(_rows(spark, [(0, 0, 10), (1, 0, 5)]))


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_invalid_feature_fails_the_assembler(spark, bad):
    rows = spark.createDataFrame([(0.0, 1), (1.0, 0), (bad, 1)], "x double, num_label int")
    with pytest.raises(Exception):
        _fit(rows).transform(rows).collect()


def test_saved_model_predicts_like_fitted(spark, scratch_dir):
    rows = _rows(spark, [(0, 5, 20), (1, 20, 5), (2, 3, 3), (3, 10, 1)])
    model = _fit(rows)
    save_model(model, f"{scratch_dir}/m")
    again = load_model(f"{scratch_dir}/m")
    a = [r.prediction for r in predict(model, rows).orderBy("x", "num_label").collect()]
    b = [r.prediction for r in predict(again, rows).orderBy("x", "num_label").collect()]
    assert a == b


def test_importances_match_mllib(spark, scratch_dir):
    data = [(float(i % 7), float(i % 3), int((i % 7) > 3 or (i % 3) == 0)) for i in range(300)]
    rows = spark.createDataFrame(data, "a double, b double, num_label int")
    model = fit_tree(rows, TreeParams(), features=("a", "b"))
    save_model(model, f"{scratch_dir}/m")
    ours = {r.feature: r.importance for r in feature_importance(tree_nodes(f"{scratch_dir}/m", spark, ("a", "b")), ("a", "b")).collect()}
    theirs = model.stages[-1].featureImportances.toArray()
    assert math.isclose(ours["a"], theirs[0], abs_tol=1e-9) and math.isclose(ours["b"], theirs[1], abs_tol=1e-9)
