"""Distributed running totals and AUCs against plain Python on random data made up for the test."""

from __future__ import annotations

import math
import random

from fleetwatch.operators.ranking import binary_auc, running_totals


def _python_auc(pairs):
    groups = {}
    for s, y in pairs:
        p, n = groups.get(s, (0, 0))
        groups[s] = (p + y, n + (1 - y))
    P = sum(p for p, _ in groups.values())
    N = sum(n for _, n in groups.values())
    tp = fp = 0.0
    roc = pr = 0.0
    prev = None
    for s in sorted(groups, reverse=True):
        p, n = groups[s]
        tp += p
        fp += n
        prec = tp / (tp + fp)
        roc += n * (tp - p / 2)
        pr += p * (prec + (prev if prev is not None else prec)) / 2
        prev = prec
    return roc / (P * N), pr / P


def test_running_totals_cross_partitions(spark):
    rnd = random.Random(7)
    rows = [(g, i, rnd.randint(0, 9)) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_totals(df, "k", ["v"], ["g"], descending=True, partitions=7).collect()
    for g in ("a", "b"):
        vals = sorted(((k, v) for gg, k, v in rows if gg == g), reverse=True)
        expected, acc = {}, 0
        for k, v in vals:
            acc += v
            expected[k] = acc
        assert {r.k: r.cum_v for r in got if r.g == g} == expected


def test_auc_matches_python(spark):
    rnd = random.Random(11)
    pairs = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "score double, y int")
    got = binary_auc(df, "score", "y").first()
    roc, pr = _python_auc(pairs)
    assert math.isclose(got.auc_roc, roc, rel_tol=1e-12) and math.isclose(got.auc_pr, pr, rel_tol=1e-12)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, y int")
    row = binary_auc(df, "score", "y").first()
    assert row.auc_roc is None and row.auc_pr is None

