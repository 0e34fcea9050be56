"""Fault sequences, AUC intervals and the hazard model on small made-up data with known answers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fleetwatch.operators import hazard
from fleetwatch.operators.intervals import auc_intervals, poisson_weight
from fleetwatch.operators.sequences import fault_histories, frequent_sequences
from fleetwatch.plans.storage import write_table
from pyspark.sql import functions as F

EVENTS = "interruption_id bigint, aircraftregistration string, subsystem string, starttime timestamp_ntz, kind string"


def _event(number, aircraft, code, day, hour=8, kind="Delay"):
    return (number, aircraft, code, dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=day), kind)


def _sequences(spark, rows, folder):
    histories = write_table(fault_histories(spark.createDataFrame(rows, EVENTS)), folder)
    return {tuple(r.sequence): (r.events, r.share) for r in frequent_sequences(histories).collect()}


def test_sequences_need_increasing_times_within_the_month(spark, scratch_dir):
    rows = []
    for n, aircraft in enumerate(["QA-AAA", "QB-BBB"]):
        rows += [
            _event(10 * n, aircraft, "2100", 0, kind="Planned"),
            _event(10 * n + 1, aircraft, "3200", 0, kind="Planned"),  # the same instant: no order with 2100
            _event(10 * n + 2, aircraft, "2100", 4, kind=None),
            _event(10 * n + 3, aircraft, None, 5),
            _event(10 * n + 4, aircraft, "3453", 30),
            _event(10 * n + 5, aircraft, "7200", 30, hour=2),  # the day of the event itself
        ]
    rows.append(_event(90, "QC-CCC", "3453", 3))
    rows.append(_event(91, None, "3453", 3))
    expected = {("2100",): (2, 2 / 3), ("3200",): (2, 2 / 3), ("2100", "2100"): (2, 2 / 3), ("3200", "2100"): (2, 2 / 3)}
    assert _sequences(spark, rows, f"{scratch_dir}/a") == expected
    copies = rows + [(r[0] + 1000, *r[1:]) for r in rows]
    assert _sequences(spark, copies, f"{scratch_dir}/b") == expected
    assert _sequences(spark, rows[:1], f"{scratch_dir}/c") == {}


def test_a_share_of_exactly_one_in_twenty_counts(spark, scratch_dir):
    # 140 events need 7: as a floating-point share this would round up to 8.
    rows = [_event(n, f"Q{n:03}", "3453", 20) for n in range(140)]
    rows += [_event(1000 + n, f"Q{n:03}", "2100", 10) for n in range(7)] + [_event(2000 + n, f"Q{n:03}", "3200", 10) for n in range(6)]
    assert _sequences(spark, rows, scratch_dir) == {("2100",): (7, 0.05)}


def _scored(spark, aircraft=60, seed=1):
    rng = random.Random(seed)
    rows = []
    for a in range(aircraft):
        for _ in range(rng.randint(5, 40)):
            y = int(rng.random() < 0.3)
            rows.append((f"Q{a:03}", round(rng.gauss(0.4 + 0.15 * y, 0.15), 1), float(y)))
    return rows, spark.createDataFrame(rows, "aircraftid string, probability double, num_label double")


def test_intervals_equal_a_plain_bootstrap_and_do_not_depend_on_partitions(spark, scratch_dir):
    rows, scored = _scored(spark)
    found = {r.metric: r for r in auc_intervals(scored, f"{scratch_dir}/a").collect()}
    again = {r.metric: r for r in auc_intervals(scored.repartition(13), f"{scratch_dir}/b").collect()}
    for metric in ("auc_roc", "auc_pr"):
        assert tuple(found[metric])[1:] == pytest.approx(tuple(again[metric])[1:], abs=1e-12)

    names = sorted({r[0] for r in rows})
    owner = np.array([names.index(r[0]) for r in rows])
    score, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    wins = (score[:, None] > score[None, :]) + 0.5 * (score[:, None] == score[None, :])
    rng = np.random.default_rng(9)
    draws = []
    for _ in range(1500):
        w = rng.poisson(1, len(names))[owner]
        up, down = w * y, w * (1 - y)
        draws.append(up @ wins @ down / (up.sum() * down.sum()))
    lower, upper = np.quantile(draws, [0.025, 0.975])
    roc = found["auc_roc"]
    assert roc.auc == pytest.approx(y @ wins @ (1 - y) / (y.sum() * (1 - y).sum()))
    assert (roc.lower, roc.upper) == pytest.approx((lower, upper), abs=0.15 * (upper - lower))


def test_intervals_are_null_without_both_labels(spark, scratch_dir):
    _, scored = _scored(spark, 12)
    for n, rows in enumerate([scored.where("num_label = 0"), scored.limit(0)]):
        found = auc_intervals(rows, f"{scratch_dir}/{n}", draws=50).collect()
        assert sorted(tuple(r) for r in found) == [("auc_pr", None, None, None), ("auc_roc", None, None, None)]


def test_poisson_weights(spark):
    weights = spark.range(200_000).select(poisson_weight("id").alias("w"))
    mean, variance, none = weights.agg(F.mean("w"), F.var_pop("w"), F.mean((F.col("w") == 0).cast("int"))).first()
    assert (mean, variance, none) == pytest.approx((1, 1, np.exp(-1)), abs=0.02)


def test_hazard_is_recovered_from_unfinished_horizons(spark):
    """Each aircraft has one row; its days have a known chance of an event, and half of the log ends early."""
    rng = random.Random(4)
    day, log_end = dt.date(2024, 3, 1), dt.date(2024, 3, 6)
    rows, events = [], [(0, "QZ-ZZZ", "9999", dt.datetime(2024, 3, 6, 9), "Planned")]
    for n in range(20_000):
        x = rng.choice([0.0, 1.0])
        start = day + dt.timedelta(days=-rng.choice([0, 10]))
        rows.append((f"Q{n}", start, x))
        for d in range(8):
            if rng.random() < (0.1 if x else 0.03):
                if start + dt.timedelta(days=d) <= log_end:
                    events.append((n + 1, f"Q{n}", "3453", dt.datetime.combine(start + dt.timedelta(days=d), dt.time(7)), "Delay"))
                break
    frame = spark.createDataFrame(rows, "aircraftid string, timeid date, x double")
    followed = hazard.follow(frame, spark.createDataFrame(events, EVENTS)).cache()
    assert {(r.timeid, r.whole) for r in followed.select("timeid", "whole").distinct().collect()} == {
        (day, False), (day - dt.timedelta(days=10), True)
    }
    assert followed.where("timeid = date'2024-03-01'").agg(F.max("last_day")).first()[0] == 5
    hazards = hazard.daily_hazards(hazard.fit_hazard(followed, ["x"]), ["x"])
    assert followed.agg(F.sum(hazard.expected_events(hazards))).first()[0] == pytest.approx(len(events) - 1, rel=1e-3)
    chance = dict(followed.groupBy("x").agg(F.first(hazard.chance_within_horizon(hazards))).collect())
    assert chance[1.0] == pytest.approx(1 - 0.9**8, abs=0.03) and chance[0.0] == pytest.approx(1 - 0.97**8, abs=0.03)
