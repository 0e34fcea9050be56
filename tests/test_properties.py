"""Properties of labelling, the split and serving, on generated rows made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwatch import jobs
from fleetwatch.config import LabelRule
from fleetwatch.functions.keys import train_side
from fleetwatch.operators.labels import horizon_keys, label_assign
from fleetwatch.operators.scoring import score_requests
from tests.conftest import data_dir

AIRCRAFT = ["QA-AAA", "QA-AAB", "qa-aaa"]
BASE = dt.date(2024, 2, 20)

days = st.integers(min_value=0, max_value=20).map(lambda n: BASE + dt.timedelta(days=n))
feature_rows = st.lists(st.tuples(st.sampled_from(AIRCRAFT), days), min_size=1, max_size=25)
event_rows = st.lists(
    st.tuples(
        st.sampled_from(AIRCRAFT + [None]),
        st.sampled_from(["3453", "3453 ", "2100", None]),
        st.one_of(st.none(), days.map(lambda d: dt.datetime.combine(d, dt.time(23, 30)))),
        st.sampled_from(["Safety", "Delay", "AircraftOnGround", "Planned", "delay", None]),
    ),
    max_size=15,
)


def _brute_force(features, events, horizon):
    out = []
    for a, d in features:
        hit = any(
            ea == a and s == "3453" and t is not None and k in ("Safety", "Delay", "AircraftOnGround")
            and d <= t.date() <= d + dt.timedelta(days=horizon)
            for ea, s, t, k in events
        )
        out.append((a, d, "Maintenance" if hit else "NonMaintenance"))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(features=feature_rows, events=event_rows, horizon=st.sampled_from([0, 7, 10]))
def test_label_matches_brute_force_and_keeps_rows(spark, features, events, horizon):
    f = spark.createDataFrame(features, "aircraftid string, timeid date")
    e = spark.createDataFrame(events, "aircraftregistration string, subsystem string, starttime timestamp_ntz, kind string")
    labelled = label_assign(f, horizon_keys(e, LabelRule(horizon_days=horizon)))
    got = sorted((r.aircraftid, r.timeid, r.label) for r in labelled.collect())
    assert got == _brute_force(features, events, horizon)
    doubled = label_assign(f, horizon_keys(e.unionByName(e), LabelRule(horizon_days=horizon)))
    assert sorted(tuple(r) for r in doubled.collect()) == sorted(tuple(r) for r in labelled.collect())


def test_longer_horizon_only_adds_positives(spark):
    d = data_dir("sf0.01")
    feats = jobs.aircraft_day_features(spark, d)
    intr = spark.read.parquet(f"{d}/interruptions.parquet")

    def positives(h):
        out = label_assign(feats, horizon_keys(intr, LabelRule(horizon_days=h)))
        return {(r.aircraftid, r.timeid) for r in out.where(F.col("label") == "Maintenance").select("aircraftid", "timeid").collect()}

    p7, p10 = positives(7), positives(10)
    assert p7 <= p10 and len(p10) > len(p7)


def test_split_does_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    rows = jobs.training_rows(spark, d).select("aircraftid", "timeid")
    one = {tuple(r) for r in rows.coalesce(1).where(train_side()).collect()}
    many = {tuple(r) for r in rows.repartition(13).where(train_side()).collect()}
    assert one == many
    total = rows.count()
    train = rows.where(train_side()).count()
    assert 0.6 < train / total < 0.8


def test_serving_features_equal_training_features(spark):
    d = data_dir("sf0.01")
    model = jobs.saved_model(spark, d)
    training = jobs.training_rows(spark, d)
    single = training.groupBy("aircraftid", "timeid").count().where("count = 1").drop("count")
    training = training.join(single, ["aircraftid", "timeid"], "left_semi")
    requests = training.select(F.monotonically_increasing_id().alias("request_id"), "aircraftid", "timeid").distinct()
    lines = spark.read.parquet(f"{d}/sensor_readings.parquet")
    util = spark.read.parquet(f"{d}/utilization.parquet")
    scored = score_requests(model, requests, lines, util)
    assert scored.where(F.col("status").isin("no_sensor_data", "no_utilization_data")).count() == 0
    from fleetwatch.operators.model import model_rows, predict

    direct = (
        predict(model, model_rows(training))
        .select("aircraftid", "timeid", F.col("prediction").alias("direct_prediction"))
        .distinct()
    )
    ok = scored.where(F.col("status") == "ok")
    joined = ok.join(direct, ["aircraftid", "timeid"], "left")
    assert joined.where(F.col("direct_prediction").isNull()).count() == 0
    assert joined.where(F.col("prediction") != F.col("direct_prediction")).count() == 0


def test_single_key_prediction_equals_batch(spark):
    d = data_dir("sf0.01")
    one = jobs.predict_aircraft_day(spark, d).first()
    requests = spark.createDataFrame([(1, one.aircraftid, one.timeid)], "request_id bigint, aircraftid string, timeid date")
    batch = score_requests(
        jobs.saved_model(spark, d), requests, spark.read.parquet(f"{d}/sensor_readings.parquet"),
        spark.read.parquet(f"{d}/utilization.parquet"),
    ).first()
    assert batch.status == "ok" and batch.prediction == one.prediction and batch.verdict == one.verdict


def test_results_do_not_depend_on_session_settings(spark):
    """AUCs with and without exchange reuse, and reporting lags in a zone whose clocks change."""
    from fleetwatch.operators.ranking import binary_auc

    scored = spark.range(200_000).selectExpr("pmod(xxhash64(id), 100003) / 100003 AS s", "id")
    scored = scored.selectExpr("s", "cast(pmod(xxhash64(id, 7), 1000) / 1000 < s AS int) AS y").repartition(7)
    d = data_dir("sf0.01")
    results = []
    for reuse, zone in (("true", "UTC"), ("false", "America/New_York")):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        spark.conf.set("spark.sql.session.timeZone", zone)
        auc = binary_auc(scored, "s", "y").first()
        lags = sorted(map(tuple, jobs.interruption_lag_quantiles(spark, d).collect()), key=repr)
        results.append((round(auc.auc_roc, 9), round(auc.auc_pr, 9), [r[:2] for r in lags], [r[4] for r in lags]))
    spark.conf.unset("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0][:3] == results[1][:3] and 0.8 < results[0][0] < 0.87
    assert all(abs(a - b) < 0.5 for a, b in zip(results[0][3], results[1][3]))


def test_holdout_comparison_covers_every_complete_row(spark):
    from fleetwatch.operators.model import model_rows

    d = data_dir("sf0.01")
    rows = jobs.aircraft_holdout_validation(spark, d).collect()
    complete = model_rows(jobs.training_rows(spark, d)).count()
    assert [r.split for r in rows] == ["aircraft_day", "aircraft"]
    for r in rows:
        assert r.train_rows + r.validation_rows == complete
        assert r.auc_roc is None or 0.0 <= r.auc_roc <= 1.0
