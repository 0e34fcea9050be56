"""Coverage checks and scoring of aircraft-days with a saved tree.

Batch scoring rebuilds the features with the same transforms as training
(``fleetwatch.operators.features``), so training and serving cannot drift.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import (
    FEATURES,
    KEY,
    STATUS_INVALID,
    STATUS_NO_SENSOR,
    STATUS_NO_UTILIZATION,
    STATUS_OK,
    VERDICT_MAINTENANCE,
    VERDICT_NONE,
)
from fleetwatch.functions.keys import month_text
from fleetwatch.functions.parsing import PARSED_LINES_SQL, validate_day_text
from fleetwatch.operators.features import daily_sensor_avg, kpi_point_lookup, kpi_projection, sensor_projection
from fleetwatch.operators.model import LABEL_COL, complete_features, predict
from fleetwatch.sources.sensors import read_sensor_lines_for_aircraft


class FeatureUnavailableError(LookupError):
    """Raised when one aircraft-day has no single valid feature row."""


def verdict(prediction: str = "prediction"):
    """'maintenance_expected' for any class but 0, else 'no_maintenance_expected'."""
    p = F.col(prediction)
    return F.when(p.isNull(), F.lit(None)).when(p != 0, F.lit(VERDICT_MAINTENANCE)).otherwise(F.lit(VERDICT_NONE))


def request_coverage(requests: DataFrame, lines: DataFrame, utilization: DataFrame) -> DataFrame:
    """Status of each request: no_sensor_data, no_utilization_data or ok, tested in that order.

    Both existence tests are left joins to distinct key sets, so every
    request gives exactly one row; null keys never match.
    """
    sensed = sensor_projection(lines).where(F.col("timeid").isNotNull()).select(*KEY).distinct().withColumn("_sensed", F.lit(True))
    kpi_days = utilization.select(*KEY).distinct().withColumn("_kpi", F.lit(True))
    status = (
        F.when(F.col("_sensed").isNull(), F.lit(STATUS_NO_SENSOR))
        .when(F.col("_kpi").isNull(), F.lit(STATUS_NO_UTILIZATION))
        .otherwise(F.lit(STATUS_OK))
    )
    return (
        requests.join(sensed, list(KEY), "left")
        .join(kpi_days, list(KEY), "left")
        .select("request_id", *KEY, status.alias("status"))
    )


def _masked_features():
    """Features with invalid rows zeroed, so the tree can run over every row."""
    ok = F.col("status") == F.lit(STATUS_OK)
    return [F.when(ok, F.col(f).cast("double")).otherwise(F.lit(0.0)).alias(f) for f in FEATURES]


def score_requests(model: PipelineModel, requests: DataFrame, lines: DataFrame, utilization: DataFrame) -> DataFrame:
    """Score each request: one row per matching utilization row, or one row when none match.

    Status, tested in order: ``no_sensor_data`` (no daily mean group),
    ``no_utilization_data``, ``invalid_features`` (a null or NaN feature),
    ``ok``. Only ``ok`` rows carry a prediction and verdict. Lines are summed
    per aircraft-day before any of them is shuffled.
    """
    return score_requests_against(model, requests, daily_sensor_avg(lines), kpi_projection(utilization))


def score_requests_against(model: PipelineModel, requests: DataFrame, daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Score requests against given daily means and KPI rows (``requests`` may be a stream).

    The tree runs over all rows in one pass (invalid rows masked), and its
    output is nulled where the status is not ``ok``.
    """
    daily = daily.select(*KEY, "avg_sensor_val").withColumn("_sensed", F.lit(True))
    kpis = kpis.select(*KEY, "flighthours", "flightcycles", "delays").withColumn("_kpi", F.lit(True))
    joined = requests.select("request_id", *KEY).join(daily, list(KEY), "left").join(kpis, list(KEY), "left")
    status = (
        F.when(F.col("_sensed").isNull(), F.lit(STATUS_NO_SENSOR))
        .when(F.col("_kpi").isNull(), F.lit(STATUS_NO_UTILIZATION))
        .when(~complete_features(), F.lit(STATUS_INVALID))
        .otherwise(F.lit(STATUS_OK))
    )
    staged = joined.withColumn("status", status).select("request_id", *KEY, "status", *_masked_features())
    scored = predict(model, staged)
    prediction = F.when(F.col("status") == F.lit(STATUS_OK), F.col("prediction"))
    return scored.select("request_id", *KEY, "status", prediction.alias("prediction")).withColumn(
        "verdict", verdict()
    )


def predict_aircraft_day(model: PipelineModel, lines: DataFrame, utilization: DataFrame, aircraftid: str, day: str) -> DataFrame:
    """Verdict of the saved tree for one aircraft-day.

    Reads only the sensor files of that aircraft (and, with a prefix test on
    the raw day, only lines of that day) and the KPI rows of that key. One
    full outer join of the key's daily mean with its KPI rows tells every
    failure cause at once: no daily mean, no KPI row, several KPI rows, or a
    null or NaN feature. At most three rows of that one key reach the driver.
    """
    the_day = validate_day_text(day)
    own = read_sensor_lines_for_aircraft(lines, aircraftid).where(F.col("date").startswith(day))
    daily = daily_sensor_avg(own).where(F.col("timeid") == F.lit(the_day)).withColumn("_sensed", F.lit(True))
    kpis = kpi_point_lookup(utilization, aircraftid, day).withColumn("_kpi", F.lit(True))
    found = daily.join(kpis, list(KEY), "full").limit(3).collect()
    if not any(r["_sensed"] for r in found):
        raise FeatureUnavailableError(f"no sensor data for {aircraftid} on {day}")
    rows = [r for r in found if r["_kpi"]]
    if not rows:
        raise FeatureUnavailableError(f"no utilization data for {aircraftid} on {day}")
    if len(rows) > 1:
        raise FeatureUnavailableError(f"several utilization rows for {aircraftid} on {day}")
    values = [rows[0][f] for f in FEATURES]
    if any(v is None or v != v for v in values):
        raise FeatureUnavailableError(f"a feature of {aircraftid} on {day} is null or NaN")
    spark = lines.sparkSession
    schema = "aircraftid string, timeid date, " + ", ".join(f"{f} double" for f in FEATURES)
    one = spark.createDataFrame([(aircraftid, the_day, *[float(v) for v in values])], schema)
    return predict(model, one).select(*KEY, "prediction").withColumn("verdict", verdict())


def complete_feature_rows(features: DataFrame) -> DataFrame:
    """Feature rows with no null or NaN feature."""
    return features.where(complete_features())


def score_feature_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Complete feature rows with the tree's prediction and verdict, features as given."""
    return predict(model, complete_feature_rows(features)).withColumn("verdict", verdict())


def risk_history_backfill(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every complete aircraft-day feature row scored: a history of predicted risk."""
    return score_feature_rows(model, features).select(*KEY, *FEATURES, "prediction", "verdict")


def fleet_risk_snapshot(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each aircraft scored on its latest day with complete features."""
    complete = complete_feature_rows(features)
    latest = complete.groupBy("aircraftid").agg(F.max("timeid").alias("timeid"))
    on_latest = complete.join(latest, list(KEY), "left_semi")
    return score_feature_rows(model, on_latest).select(*KEY, "prediction", "verdict")


def confusion_report(scored: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """tp, fp, fn, tn, accuracy and recall of scored rows, in one aggregate."""
    y, p = F.col(label_col) == 1, F.col("prediction") == 1
    counts = scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(total > 0, (F.col("tp") + F.col("tn")) / total).alias("accuracy"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def monthly_backtest(scored: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Actual against predicted positives per calendar month of scored rows."""
    y, p = F.col(label_col) == 1, F.col("prediction") == 1
    return scored.groupBy(month_text("timeid").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y).alias("actual_positives"),
        F.count_if(p).alias("predicted_positives"),
        F.count_if(y & p).alias("true_positives"),
    )


# DuckDB statement of request coverage.
REQUEST_COVERAGE_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT r.request_id, r.aircraftid, r.timeid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM parsed p WHERE p.aircraftid = r.aircraftid AND p.timeid = r.timeid)
              THEN 'no_sensor_data'
            WHEN NOT EXISTS (SELECT 1 FROM utilization u WHERE u.aircraftid = r.aircraftid AND u.timeid = r.timeid)
              THEN 'no_utilization_data'
            ELSE 'ok' END AS status
FROM scoring_requests r
"""
