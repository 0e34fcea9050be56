"""Ready-to-run jobs over a data set stored as Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (see ``fleetwatch.tables``) and returns a DataFrame. Jobs that
write (models, exported sets, scored tables) keep their outputs under the
session's checkpoint folder (see ``fleetwatch.workspace``). Fixed
parameters (the aircraft and day of the single-key jobs) are keyword
arguments with defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import tables
from fleetwatch.config import FEATURES, KEY, LabelRule, SplitRule
from fleetwatch.functions.keys import split_side
from fleetwatch.functions.parsing import PARSED_LINES_SQL
from fleetwatch.operators import (
    analytics,
    as_of,
    change_points,
    channels,
    drift,
    features,
    flights,
    hazard,
    intervals,
    labels,
    model,
    quality,
    scoring,
    sequences,
    sketches,
    workload,
)
from fleetwatch.operators.ranking import auc_of_groups, binary_auc, score_groups
from fleetwatch.plans import chain, incremental, retraining
from fleetwatch.plans.prepare import TRAINING_SET_SQL
from fleetwatch.plans.prepare import build_training_set as _build
from fleetwatch.plans.storage import is_complete, write_table
from fleetwatch.plans.train import compare_holdouts
from fleetwatch.plans.train import train_and_validate as _train
from fleetwatch.plans.tuning import tune_depth
from fleetwatch.sources.sensors import (
    accepted_lines,
    parse_sensor_lines,
    read_sensor_lines_for_aircraft,
    require_accepted_files,
)
from fleetwatch.sources.training_io import read_training_csv, write_training_csv
from fleetwatch.workspace import output_dir, state_dir

DEFAULT_AIRCRAFT = "QH-TST"
DEFAULT_DAY = "2024-06-14"
SCORING_TABLES = (*tables.TRAINING_TABLES, tables.REQUESTS)


def _lines(spark, d):
    return tables.sensor_lines(spark, d)


def _util(spark, d):
    return tables.utilization(spark, d)


def _intr(spark, d):
    return tables.interruptions(spark, d)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training set as one lazy plan over the three tables."""
    return _build(_lines(spark, data_dir), _util(spark, data_dir), _intr(spark, data_dir))


def _outputs(spark, data_dir) -> str:
    """The folder of everything made from the sensor, utilization and interruption tables as they are now."""
    return output_dir(spark, data_dir, "")


def _model_paths(root: str) -> chain.ChainPaths:
    return chain.ChainPaths(f"{root}/model")


def _stored_training(spark, data_dir, root: str) -> DataFrame:
    """The labelled set as a stored table (the learner rereads its input).

    The prepare job's output when it is complete, as the train step consumes
    what prepare wrote; otherwise the set is built and written once here.
    """
    prepared = f"{root}/prepare/training_set"
    if is_complete(spark, prepared):
        return spark.read.parquet(prepared)
    paths = _model_paths(root)
    if is_complete(spark, paths.training_table):
        return spark.read.parquet(paths.training_table)
    return write_table(training_rows(spark, data_dir), paths.training_table)


def _stored_features(spark, data_dir, root: str) -> DataFrame:
    """The features of all aircraft-days as stored with the labelled set, without another pass over the sensor lines."""
    return _stored_training(spark, data_dir, root).drop("label")


def saved_model(spark: SparkSession, data_dir: str, root: str | None = None):
    """The model saved by :func:`train_and_validate`, training it first if there is none."""
    root = root or _outputs(spark, data_dir)
    paths = _model_paths(root)
    if not is_complete(spark, paths.model):
        _train_saved(spark, data_dir, root)
    return model.load_model(paths.model)


def _train_saved(spark, data_dir, root: str) -> DataFrame:
    paths = _model_paths(root)
    _, metrics = _train(_stored_training(spark, data_dir, root), paths.model)
    return write_table(metrics, paths.metrics)


# ---- prepare ---------------------------------------------------------------


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare job: check files, build the labelled set, store it and export CSV."""
    lines = _lines(spark, data_dir)
    require_accepted_files(lines)
    root = output_dir(spark, data_dir, "prepare")
    table = write_table(_build(lines, _util(spark, data_dir), _intr(spark, data_dir)), f"{root}/training_set")
    write_training_csv(table, f"{root}/training_csv")
    return table


def training_set_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir).orderBy(F.col("aircraftid").asc_nulls_first(), F.col("timeid").asc_nulls_first())


def training_set_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = output_dir(spark, data_dir, "roundtrip/training_csv")
    write_training_csv(training_rows(spark, data_dir), path)
    return read_training_csv(spark, path)


def aircraft_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.aircraft_day_features(_lines(spark, data_dir), _util(spark, data_dir))


def daily_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.daily_sensor_avg(_lines(spark, data_dir))


def horizon_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.horizon_days(_intr(spark, data_dir))


def qualifying_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.qualifying_events(_intr(spark, data_dir))


def utilization_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.kpi_projection(_util(spark, data_dir))


def kpi_point_lookup(spark: SparkSession, data_dir: str, aircraftid: str = DEFAULT_AIRCRAFT, day: str = DEFAULT_DAY) -> DataFrame:
    return features.kpi_point_lookup(_util(spark, data_dir), aircraftid, day)


def sensor_day_readings(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return analytics.sensor_day_readings(_lines(spark, data_dir), day)


def sensor_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    require_accepted_files(lines)
    return parse_sensor_lines(accepted_lines(lines))


def sensor_scan_for_aircraft(spark: SparkSession, data_dir: str, aircraftid: str = DEFAULT_AIRCRAFT) -> DataFrame:
    return parse_sensor_lines(read_sensor_lines_for_aircraft(_lines(spark, data_dir), aircraftid))


# ---- data quality ----------------------------------------------------------


def sensor_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    inventory = write_table(
        quality.sensor_file_inventory(_lines(spark, data_dir)), output_dir(spark, data_dir, "file_inventory", [tables.SENSOR_LINES])
    )
    quality.require_accepted_inventory(inventory)
    return inventory


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(
        quality.sensor_line_quarantine(_lines(spark, data_dir)), output_dir(spark, data_dir, "sensor_quarantine", [tables.SENSOR_LINES])
    )


def resent_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_sensor_files(_lines(spark, data_dir))


def late_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_sensor_files(_lines(spark, data_dir))


def utilization_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.utilization_quarantine(_util(spark, data_dir))


def duplicate_kpi_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_kpi_keys(_util(spark, data_dir))


def interruption_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.interruption_near_misses(_intr(spark, data_dir))


def feature_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    sensed = features.sensor_days(_lines(spark, data_dir)).withColumn("_s", F.lit(1))
    kpi = _util(spark, data_dir).select(*KEY).distinct().withColumn("_k", F.lit(1))
    both = sensed.join(kpi, list(KEY), "full")
    return both.groupBy("aircraftid").agg(
        F.count_if(F.col("_s").isNull()).alias("kpi_days_without_sensor"),
        F.count_if(F.col("_k").isNull()).alias("sensor_days_without_kpi"),
    )


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.landing_lag_report(_lines(spark, data_dir))


# ---- reports ---------------------------------------------------------------


def label_rate_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.label_rate_by_aircraft(training_rows(spark, data_dir))


def label_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.label_rate_by_month(training_rows(spark, data_dir))


def interruption_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.interruption_counts(_intr(spark, data_dir))


def top_interruption_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_interruption_aircraft(_intr(spark, data_dir))


def horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.aircraft_day_features(_lines(spark, data_dir), _util(spark, data_dir))
    return analytics.horizon_sensitivity(feats, _intr(spark, data_dir))


def days_to_next_interruption(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.days_to_next_interruption(training_rows(spark, data_dir), _intr(spark, data_dir))


def censored_label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.censored_label_days(training_rows(spark, data_dir), _intr(spark, data_dir))


def interruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.interruption_episodes(_intr(spark, data_dir))


def positive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.positive_runs(training_rows(spark, data_dir))


def mean_days_between_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.mean_days_between_interruptions(_intr(spark, data_dir))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fleet_daily_summary(_util(spark, data_dir))


def aircraft_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aircraft_monthly_utilization(_util(spark, data_dir))


def sensor_series_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sensor_series_daily_stats(_lines(spark, data_dir))


def sensor_rolling_mean_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sensor_rolling_mean_7d(_lines(spark, data_dir))


def kpi_rolling_sums_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.kpi_rolling_sums_7d(_util(spark, data_dir))


def sensor_day_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sensor_day_zscore_anomalies(features.daily_sensor_avg(_lines(spark, data_dir)))


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.feature_summary_by_label(training_rows(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.feature_label_correlation(training_rows(spark, data_dir))


def late_label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_label_flips(training_rows(spark, data_dir), _intr(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_coverage(tables.requests(spark, data_dir), _lines(spark, data_dir), _util(spark, data_dir))


def sensor_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.sensor_flights(_lines(spark, data_dir))


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.sensor_change_points(_lines(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's features moved away from those before July 2024."""
    return drift.feature_drift(aircraft_day_features(spark, data_dir), output_dir(spark, data_dir, "drift"))


def concurrent_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.concurrent_interruptions(_intr(spark, data_dir))


def interruption_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of subsystem codes that precede at least one in twenty qualifying interruptions."""
    histories = sequences.fault_histories(_intr(spark, data_dir))
    return sequences.frequent_sequences(
        write_table(histories, output_dir(spark, data_dir, "fault_histories", [tables.INTERRUPTIONS]))
    )


# ---- sketches --------------------------------------------------------------


def approx_distinct_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_aircraft_days(_lines(spark, data_dir))


def sensor_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sensor_value_quantiles(_lines(spark, data_dir))


def sensor_heavy_hitter_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sensor_heavy_hitter_aircraft(_lines(spark, data_dir))


def interruption_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.interruption_lag_quantiles(_intr(spark, data_dir))


def sensor_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.sensor_channel_features(_lines(spark, data_dir))


def channel_drift_before_interruption(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_drift_before_interruption(_lines(spark, data_dir), _intr(spark, data_dir))


def interruption_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.interruption_survival_curve(_intr(spark, data_dir))


# ---- model -----------------------------------------------------------------


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir).select(*KEY, "label", split_side(SplitRule()).alias("side"))


def ml_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ml_frame(training_rows(spark, data_dir))


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training side, save the model (replacing it), return validation metrics."""
    return _train_saved(spark, data_dir, _outputs(spark, data_dir))


def _scored_validation(spark, data_dir):
    root = _outputs(spark, data_dir)
    fitted = saved_model(spark, data_dir, root)
    _, validation = model.split_sides(model.model_rows(_stored_training(spark, data_dir, root)))
    return model.predict(fitted, validation)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.confusion_report(_scored_validation(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.monthly_backtest(_scored_validation(spark, data_dir))


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree fitted on the training side, as a node table."""
    root = _outputs(spark, data_dir)
    saved_model(spark, data_dir, root)
    return model.tree_nodes(_model_paths(root).model, spark).drop("gain")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree anew, save it in place of the earlier one, and return its node table."""
    root = _outputs(spark, data_dir)
    _train_saved(spark, data_dir, root)
    return model.tree_nodes(_model_paths(root).model, spark).drop("gain")


def decision_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_validation(spark, data_dir).select(
        *KEY, F.col(model.LABEL_COL).cast("int").alias("num_label"), "probability", "prediction"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _outputs(spark, data_dir)
    saved_model(spark, data_dir, root)
    return model.feature_importance(model.tree_nodes(_model_paths(root).model, spark))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload, and score every complete training row with both models."""
    root = _outputs(spark, data_dir)
    rows = model.model_rows(_stored_training(spark, data_dir, root))
    train, _ = model.split_sides(rows)
    fitted = model.fit_tree(train)
    path = f"{root}/save_load/model"
    model.save_model(fitted, path)
    loaded = model.load_model(path)
    first = model.predict(fitted, rows).withColumnRenamed("prediction", "prediction_fitted").drop("probability")
    second = model.predict(loaded, first).withColumnRenamed("prediction", "prediction_loaded")
    return second.select(*KEY, "label", "prediction_fitted", "prediction_loaded")


def rule_label_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tree fitted to a noise-free rule, saved, reloaded and scored on every row."""
    root = _outputs(spark, data_dir)
    rows = model.model_rows(_stored_training(spark, data_dir, root))
    ruled = rows.withColumn("rule", ((F.col("delays") >= 1) & (F.col("flightcycles") >= 4)).cast("int"))
    fitted = model.fit_tree(ruled, label_col="rule")
    path = f"{root}/rule_tree/model"
    model.save_model(fitted, path)
    return model.predict(model.load_model(path), ruled).select(*KEY, "rule", "prediction")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR AUC of each raw feature used alone as a score.

    The feed is read once: what follows works on the stored groups of equal scores.
    """
    training = training_rows(spark, data_dir)
    pairs = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in FEATURES)
    long = training.select(labels.label_encode().alias("y"), "*").selectExpr(
        "y", f"stack({len(FEATURES)}, {pairs}) AS (feature, score)"
    ).where(F.col("score").isNotNull())
    groups = write_table(score_groups(long, "score", "y", ["feature"]), output_dir(spark, data_dir, "feature_scores"))
    counts = groups.groupBy("feature").agg(F.sum(F.col("pos") + F.col("neg")).cast("long").alias("rows"))
    return counts.join(auc_of_groups(groups, ["feature"]), "feature", "left")


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation AUCs of the saved tree with 95% intervals over reweighted aircraft."""
    return intervals.auc_intervals(_scored_validation(spark, data_dir), output_dir(spark, data_dir, "auc_draws"))


def interruption_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the daily hazard model, and compare it with the saved tree on the validation side."""
    root = _outputs(spark, data_dir)
    tree = saved_model(spark, data_dir, root)
    rows = hazard.follow(model.model_rows(_stored_training(spark, data_dir, root)), _intr(spark, data_dir))
    train, validation = model.split_sides(write_table(rows, f"{root}/hazard/rows"))
    model.save_model(hazard.fit_hazard(train), f"{root}/hazard/model")
    hazards = hazard.daily_hazards(model.load_model(f"{root}/hazard/model"))

    seen = train.where(F.col("last_day") >= 0).agg(
        F.coalesce(F.sum(F.col("last_day") + 1), F.lit(0)).alias("days"),
        F.count_if("had_event").alias("events"),
        F.coalesce(F.sum(hazard.expected_events(hazards)), F.lit(0.0)).alias("expected"),
    ).first()
    scored = model.predict(tree, validation.where("whole")).withColumn("hazard", hazard.chance_within_horizon(hazards))
    scored = write_table(scored.select("num_label", "hazard", "probability"), f"{root}/hazard/scored")
    aucs = [binary_auc(scored, score, model.LABEL_COL).first()["auc_roc"] for score in ("hazard", "probability")]
    return spark.createDataFrame(
        [(seen["days"], seen["events"], seen["expected"], scored.count(), *aucs)],
        "train_days bigint, train_events bigint, expected_events double, validation_rows bigint,"
        " hazard_auc_roc double, tree_auc_roc double",
    )


def aircraft_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUCs with aircraft-days held out against whole aircraft held out."""
    return compare_holdouts(_stored_training(spark, data_dir, _outputs(spark, data_dir)))


def tree_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model.model_rows(_stored_training(spark, data_dir, _outputs(spark, data_dir)))
    train, _ = model.split_sides(rows)
    return tune_depth(train)


def monthly_retraining_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's tree, fitted on the data known by then and validated on the month that follows."""
    return _retrained(spark, data_dir, f"{_outputs(spark, data_dir)}/retraining")


def _retrained(spark, data_dir, root: str) -> DataFrame:
    cycle = retraining.monthly_retraining_cycle(_lines(spark, data_dir), _util(spark, data_dir), _intr(spark, data_dir), root)
    return write_table(cycle, f"{root}/metrics")


def interruption_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days ahead the monthly trees warned of each interruption; fits them if they are not there."""
    root = _outputs(spark, data_dir)
    if not is_complete(spark, f"{root}/retraining/metrics"):
        _retrained(spark, data_dir, f"{root}/retraining")
    # The cycle has stored the features of all aircraft-days, with their labels.
    stored = spark.read.parquet(f"{root}/retraining/whole").drop("label")
    return retraining.interruption_warning_lead_time(stored, _intr(spark, data_dir), f"{root}/retraining")


def subsystem_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One interruption tree per aircraft subsystem, with its validation AUCs."""
    root = _outputs(spark, data_dir)
    return retraining.subsystem_risk_models(_stored_features(spark, data_dir, root), _intr(spark, data_dir), f"{root}/subsystems")


def channel_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUCs with the pooled sensor mean and with separate channel means."""
    root = _outputs(spark, data_dir)
    training = _stored_training(spark, data_dir, root)
    return retraining.channel_model_comparison(training, _lines(spark, data_dir), f"{root}/channel_models")


# ---- scoring ---------------------------------------------------------------


def predict_aircraft_day(spark: SparkSession, data_dir: str, aircraftid: str = DEFAULT_AIRCRAFT, day: str = DEFAULT_DAY) -> DataFrame:
    return scoring.predict_aircraft_day(saved_model(spark, data_dir), _lines(spark, data_dir), _util(spark, data_dir), aircraftid, day)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scoring.score_requests(
        saved_model(spark, data_dir), tables.requests(spark, data_dir), _lines(spark, data_dir), _util(spark, data_dir)
    )
    return write_table(scored, output_dir(spark, data_dir, "scored_requests", SCORING_TABLES))


def features_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the newest features that had arrived when it was made."""
    root = output_dir(spark, data_dir, "as_of", SCORING_TABLES)
    return as_of.features_as_of_request(tables.requests(spark, data_dir), _lines(spark, data_dir), _util(spark, data_dir), root)


def risk_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _outputs(spark, data_dir)
    history = scoring.risk_history_backfill(saved_model(spark, data_dir, root), _stored_features(spark, data_dir, root))
    return write_table(history, f"{root}/scoring/risk_history")


def fleet_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.aircraft_day_features(_lines(spark, data_dir), _util(spark, data_dir))
    return scoring.fleet_risk_snapshot(saved_model(spark, data_dir), feats)


def prepare_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.prepare_train_score(
        spark,
        _lines(spark, data_dir),
        _util(spark, data_dir),
        _intr(spark, data_dir),
        tables.requests(spark, data_dir),
        output_dir(spark, data_dir, "chain", SCORING_TABLES),
    )


# DuckDB statement of the single-feature AUCs, grouping tied
# scores and walking from the highest score down.
SINGLE_FEATURE_AUC_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (
  SELECT 'flighthours' AS feature, CAST(flighthours AS DOUBLE) AS score, label FROM t
  UNION ALL SELECT 'flightcycles', CAST(flightcycles AS DOUBLE), label FROM t
  UNION ALL SELECT 'delays', CAST(delays AS DOUBLE), label FROM t
  UNION ALL SELECT 'avg_sensor_val', avg_sensor_val, label FROM t),
g AS (
  SELECT feature, score, CAST(count(*) FILTER (WHERE label = 'Maintenance') AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label IS DISTINCT FROM 'Maintenance') AS DOUBLE) AS neg
  FROM s WHERE score IS NOT NULL GROUP BY feature, score),
c AS (
  SELECT *, sum(pos) OVER (PARTITION BY feature ORDER BY score DESC) AS tp,
            sum(neg) OVER (PARTITION BY feature ORDER BY score DESC) AS fp
  FROM g),
r AS (
  SELECT *, tp / (tp + fp) AS prec,
         lag(tp / (tp + fp)) OVER (PARTITION BY feature ORDER BY score DESC) AS prev
  FROM c)
SELECT feature, CAST(sum(pos + neg) AS BIGINT) AS rows,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2)) / (sum(pos) * sum(neg)) END AS auc_roc,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (prec + coalesce(prev, prec)) / 2) / sum(pos) END AS auc_pr
FROM r GROUP BY feature
"""


# ---- incremental -----------------------------------------------------------

# The stored state starts from everything that arrived before this day.
INCREMENTAL_START = dt.date(2024, 7, 1)


def refresh_training_set_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge what changed since the last run; the first run starts from data arrived before July 2024."""
    return incremental.refresh_training_set(
        spark,
        state_dir(spark, data_dir, "incremental/training_set"),
        _lines(spark, data_dir),
        _util(spark, data_dir),
        _intr(spark, data_dir),
        INCREMENTAL_START,
    )


def utilization_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the warehouse loads since the last run into one current row per key."""
    root = state_dir(spark, data_dir, "incremental/utilization_latest")
    return incremental.upsert_utilization(spark, root, _util(spark, data_dir), INCREMENTAL_START)


# DuckDB statement of the days lost by the feature join, per aircraft.
FEATURE_JOIN_GAPS_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
s AS (SELECT DISTINCT aircraftid, timeid FROM parsed WHERE timeid IS NOT NULL),
k AS (SELECT DISTINCT aircraftid, timeid FROM utilization)
SELECT coalesce(s.aircraftid, k.aircraftid) AS aircraftid,
       count(*) FILTER (WHERE s.aircraftid IS NULL) AS kpi_days_without_sensor,
       count(*) FILTER (WHERE k.aircraftid IS NULL) AS sensor_days_without_kpi
FROM s FULL OUTER JOIN k ON s.aircraftid = k.aircraftid AND s.timeid = k.timeid
GROUP BY 1
"""

# DuckDB statement of the rule-label tree's output: the rule is representable
# by a depth-5 tree, so every prediction equals the rule.
RULE_LABEL_TREE_SQL = f"""
SELECT aircraftid, timeid, rule, CAST(rule AS DOUBLE) AS prediction FROM (
  SELECT aircraftid, timeid, CAST(delays >= 1 AND flightcycles >= 4 AS INTEGER) AS rule
  FROM ({TRAINING_SET_SQL})
  WHERE flighthours IS NOT NULL AND NOT isnan(flighthours) AND flightcycles IS NOT NULL AND delays IS NOT NULL
    AND avg_sensor_val IS NOT NULL AND NOT isnan(avg_sensor_val))
"""


# ---- single operators ------------------------------------------------------
# Each building block of the prepare, train and score jobs, run on its own
# over the whole tables, for inspection and for testing the blocks one by one.


def sensor_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sensor lines as ``aircraftid, timeid, value`` (series dropped)."""
    return features.sensor_projection(_lines(spark, data_dir))


def sensor_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines of all files, duplicates kept: one multi-file scan."""
    return _lines(spark, data_dir).select("file_path", "date", "series", "value")


def kpi_integer_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization KPIs with cycles and delays truncated to int."""
    return features.kpi_projection(_util(spark, data_dir))


def subsystem_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions of the label's subsystem, compared as text; the subsystem column dropped."""
    intr = _intr(spark, data_dir)
    return intr.where(F.col("subsystem") == F.lit(LabelRule().subsystem)).drop("subsystem")


def unscheduled_kind_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions of the unscheduled kinds (case-sensitive; null kinds drop out)."""
    return _intr(spark, data_dir).where(F.col("kind").isin(list(LabelRule().kinds)))


def event_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying events keyed by aircraft and day of start."""
    return labels.qualifying_events(_intr(spark, data_dir)).select("aircraftid", "timeid", "kind")


def horizon_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying event on its own day and the seven before, repeats kept."""
    return labels.horizon_expand(labels.qualifying_events(_intr(spark, data_dir)))


def horizon_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct covered aircraft-days: the side of the label join."""
    return labels.horizon_keys(_intr(spark, data_dir))


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs inner-joined with daily means on the aircraft-day key."""
    return features.feature_join(features.kpi_projection(_util(spark, data_dir)), features.daily_sensor_avg(_lines(spark, data_dir)))


def label_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row, marked ``covered`` when a qualifying event lies in its horizon."""
    feats = features.aircraft_day_features(_lines(spark, data_dir), _util(spark, data_dir))
    marked = labels.horizon_keys(_intr(spark, data_dir)).withColumn("covered", F.lit(True))
    return feats.join(marked, list(KEY), "left").withColumn("covered", F.coalesce("covered", F.lit(False)))


def label_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their Maintenance / NonMaintenance label."""
    return training_rows(spark, data_dir)


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported columns: four features and the label, key dropped."""
    return training_rows(spark, data_dir).select("flighthours", "flightcycles", "delays", "avg_sensor_val", "label")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with ``num_label``: 1 for exactly Maintenance, else 0."""
    return training_rows(spark, data_dir).withColumn("num_label", labels.label_encode())


def sort_by_aircraft_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set in key order, nulls first."""
    return training_set_sorted(spark, data_dir)


def sensor_day_filter(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Parsed readings of one day typed as text."""
    return sensor_day_readings(spark, data_dir, day).select("aircraftid", "timeid", "value")


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's assembled input vector per complete training row, shown as an array."""
    rows = model.model_rows(training_rows(spark, data_dir))
    assembled = model.tree_pipeline().getStages()[0].transform(rows)
    return assembled.select(*KEY, vector_to_array("features_vec").alias("features"), model.LABEL_COL)


def prediction_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the saved tree's class and the verdict it implies."""
    return _scored_validation(spark, data_dir).select(*KEY, "prediction").withColumn("verdict", scoring.verdict())


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the saved tree on the validation side, ranked by probability."""
    return model.evaluate(_scored_validation(spark, data_dir)).select("auc_roc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall AUC of the saved tree on the validation side, ranked by probability."""
    return model.evaluate(_scored_validation(spark, data_dir)).select("auc_pr")


def training_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepare job's CSV export read back by position with the fixed schema."""
    path = f"{output_dir(spark, data_dir, 'prepare')}/training_csv"
    if not is_complete(spark, path):
        build_training_set(spark, data_dir)
    return read_training_csv(spark, path)


# DuckDB statements of the single operators that plain SQL states.
SENSOR_PROJECTION_SQL = f"SELECT aircraftid, timeid, value FROM ({PARSED_LINES_SQL})"
SENSOR_UNION_SQL = "SELECT file_path, date, series, value FROM sensor_readings"
SUBSYSTEM_FILTER_SQL = "SELECT * EXCLUDE (subsystem) FROM interruptions WHERE subsystem = '3453'"
UNSCHEDULED_KIND_FILTER_SQL = "SELECT * FROM interruptions WHERE kind IN ('Safety', 'Delay', 'AircraftOnGround')"
EVENT_DAY_KEY_SQL = """
SELECT aircraftregistration AS aircraftid, CAST(starttime AS DATE) AS timeid, kind FROM interruptions
WHERE starttime IS NOT NULL AND subsystem = '3453' AND kind IN ('Safety', 'Delay', 'AircraftOnGround')
"""
HORIZON_EXPAND_SQL = f"""
SELECT aircraftid, CAST(timeid - CAST(k AS INTEGER) AS DATE) AS timeid FROM ({EVENT_DAY_KEY_SQL}), range(0, 8) AS r(k)
"""
HORIZON_DEDUP_SQL = f"SELECT DISTINCT aircraftid, timeid FROM ({HORIZON_EXPAND_SQL})"
TRAINING_PROJECTION_SQL = f"SELECT flighthours, flightcycles, delays, avg_sensor_val, label FROM ({TRAINING_SET_SQL})"
LABEL_ENCODE_SQL = f"SELECT *, CASE WHEN label = 'Maintenance' THEN 1 ELSE 0 END AS num_label FROM ({TRAINING_SET_SQL})"
LABEL_OUTER_JOIN_SQL = f"""
SELECT aircraftid, timeid, flighthours, flightcycles, delays, avg_sensor_val, label = 'Maintenance' AS covered
FROM ({TRAINING_SET_SQL})
"""
SENSOR_DAY_FILTER_SQL = f"SELECT aircraftid, timeid, value FROM ({PARSED_LINES_SQL}) WHERE timeid = DATE '2024-06-14'"
