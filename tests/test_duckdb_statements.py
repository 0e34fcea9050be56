"""Every job that a SQL statement can state agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from fleetwatch import jobs
from fleetwatch.operators import analytics, as_of, channels, drift, features, flights, labels, model, quality, scoring, sequences, workload
from fleetwatch.plans import incremental, prepare
from fleetwatch.sources import sensors
from tests.conftest import data_dir
from tests.frames import assert_same_rows

CASES = {
    "features_as_of_request": (jobs.features_as_of_request, as_of.FEATURES_AS_OF_REQUEST_SQL),
    "sensor_flights": (jobs.sensor_flights, flights.SENSOR_FLIGHTS_SQL),
    "feature_drift": (jobs.feature_drift, drift.FEATURE_DRIFT_SQL),
    "interruption_sequences": (jobs.interruption_sequences, sequences.INTERRUPTION_SEQUENCES_SQL),
    "concurrent_interruptions": (jobs.concurrent_interruptions, workload.CONCURRENT_INTERRUPTIONS_SQL),
    "sensor_channel_features": (jobs.sensor_channel_features, channels.SENSOR_CHANNEL_FEATURES_SQL),
    "channel_drift_before_interruption": (jobs.channel_drift_before_interruption, channels.CHANNEL_DRIFT_BEFORE_INTERRUPTION_SQL),
    "interruption_survival_curve": (jobs.interruption_survival_curve, channels.INTERRUPTION_SURVIVAL_CURVE_SQL),
    "build_training_set": (jobs.training_rows, prepare.TRAINING_SET_SQL),
    "training_set_csv_roundtrip": (jobs.training_set_csv_roundtrip, prepare.TRAINING_SET_CSV_ROUNDTRIP_SQL),
    "daily_sensor_avg": (jobs.daily_sensor_avg, features.DAILY_SENSOR_AVG_SQL),
    "aircraft_day_features": (jobs.aircraft_day_features, features.AIRCRAFT_DAY_FEATURES_SQL),
    "utilization_kpis": (jobs.utilization_kpis, features.UTILIZATION_KPIS_SQL),
    "kpi_point_lookup": (jobs.kpi_point_lookup, features.KPI_POINT_LOOKUP_SQL),
    "horizon_days": (jobs.horizon_days, labels.HORIZON_DAYS_SQL),
    "qualifying_interruptions": (jobs.qualifying_interruptions, labels.QUALIFYING_EVENTS_SQL),
    "sensor_file_scan": (jobs.sensor_file_scan, sensors.SENSOR_FILE_SCAN_SQL),
    "sensor_scan_for_aircraft": (jobs.sensor_scan_for_aircraft, sensors.SENSOR_SCAN_FOR_AIRCRAFT_SQL),
    "sensor_day_readings": (jobs.sensor_day_readings, analytics.SENSOR_DAY_READINGS_SQL),
    "request_coverage": (jobs.request_coverage, scoring.REQUEST_COVERAGE_SQL),
    "train_validation_split": (jobs.train_validation_split, model.TRAIN_VALIDATION_SPLIT_SQL),
    "ml_frame": (jobs.ml_frame, model.ML_FRAME_SQL),
    "single_feature_auc": (jobs.single_feature_auc, jobs.SINGLE_FEATURE_AUC_SQL),
    "feature_join_gaps": (jobs.feature_join_gaps, jobs.FEATURE_JOIN_GAPS_SQL),
    "rule_label_tree": (jobs.rule_label_tree, jobs.RULE_LABEL_TREE_SQL),
    "sensor_projection": (jobs.sensor_projection, jobs.SENSOR_PROJECTION_SQL),
    "sensor_union": (jobs.sensor_union, jobs.SENSOR_UNION_SQL),
    "subsystem_filter": (jobs.subsystem_filter, jobs.SUBSYSTEM_FILTER_SQL),
    "unscheduled_kind_filter": (jobs.unscheduled_kind_filter, jobs.UNSCHEDULED_KIND_FILTER_SQL),
    "event_day_key": (jobs.event_day_key, jobs.EVENT_DAY_KEY_SQL),
    "horizon_expand": (jobs.horizon_expand, jobs.HORIZON_EXPAND_SQL),
    "horizon_dedup": (jobs.horizon_dedup, jobs.HORIZON_DEDUP_SQL),
    "training_projection": (jobs.training_projection, jobs.TRAINING_PROJECTION_SQL),
    "label_encode": (jobs.label_encode, jobs.LABEL_ENCODE_SQL),
    "label_outer_join": (jobs.label_outer_join, jobs.LABEL_OUTER_JOIN_SQL),
    "sensor_day_filter": (jobs.sensor_day_filter, jobs.SENSOR_DAY_FILTER_SQL),
    "kpi_integer_cast": (jobs.kpi_integer_cast, features.UTILIZATION_KPIS_SQL),
    "feature_join": (jobs.feature_join, features.AIRCRAFT_DAY_FEATURES_SQL),
    "label_assign": (jobs.label_assign, prepare.TRAINING_SET_SQL),
    "training_csv_scan": (jobs.training_csv_scan, prepare.TRAINING_SET_CSV_ROUNDTRIP_SQL),
    "sensor_file_inventory": (jobs.sensor_file_inventory, quality.SENSOR_FILE_INVENTORY_SQL),
    "sensor_line_quarantine": (jobs.sensor_line_quarantine, quality.SENSOR_LINE_QUARANTINE_SQL),
    "resent_sensor_files": (jobs.resent_sensor_files, quality.RESENT_SENSOR_FILES_SQL),
    "late_sensor_files": (jobs.late_sensor_files, quality.LATE_SENSOR_FILES_SQL),
    "utilization_quarantine": (jobs.utilization_quarantine, quality.UTILIZATION_QUARANTINE_SQL),
    "duplicate_kpi_keys": (jobs.duplicate_kpi_keys, quality.DUPLICATE_KPI_KEYS_SQL),
    "interruption_near_misses": (jobs.interruption_near_misses, quality.INTERRUPTION_NEAR_MISSES_SQL),
    "label_rate_by_aircraft": (jobs.label_rate_by_aircraft, analytics.LABEL_RATE_BY_AIRCRAFT_SQL),
    "label_rate_by_month": (jobs.label_rate_by_month, analytics.LABEL_RATE_BY_MONTH_SQL),
    "interruption_counts": (jobs.interruption_counts, analytics.INTERRUPTION_COUNTS_SQL),
    "top_interruption_aircraft": (jobs.top_interruption_aircraft, analytics.TOP_INTERRUPTION_AIRCRAFT_SQL),
    "horizon_sensitivity": (jobs.horizon_sensitivity, analytics.HORIZON_SENSITIVITY_SQL),
    "days_to_next_interruption": (jobs.days_to_next_interruption, analytics.DAYS_TO_NEXT_INTERRUPTION_SQL),
    "censored_label_days": (jobs.censored_label_days, analytics.CENSORED_LABEL_DAYS_SQL),
    "interruption_episodes": (jobs.interruption_episodes, analytics.INTERRUPTION_EPISODES_SQL),
    "positive_runs": (jobs.positive_runs, analytics.POSITIVE_RUNS_SQL),
    "mean_days_between_interruptions": (jobs.mean_days_between_interruptions, analytics.MEAN_DAYS_BETWEEN_INTERRUPTIONS_SQL),
    "fleet_daily_summary": (jobs.fleet_daily_summary, analytics.FLEET_DAILY_SUMMARY_SQL),
    "aircraft_monthly_utilization": (jobs.aircraft_monthly_utilization, analytics.AIRCRAFT_MONTHLY_UTILIZATION_SQL),
    "sensor_series_daily_stats": (jobs.sensor_series_daily_stats, analytics.SENSOR_SERIES_DAILY_STATS_SQL),
    "sensor_rolling_mean_7d": (jobs.sensor_rolling_mean_7d, analytics.SENSOR_ROLLING_MEAN_7D_SQL),
    "kpi_rolling_sums_7d": (jobs.kpi_rolling_sums_7d, analytics.KPI_ROLLING_SUMS_7D_SQL),
    "sensor_day_zscore_anomalies": (jobs.sensor_day_zscore_anomalies, analytics.SENSOR_DAY_ZSCORE_ANOMALIES_SQL),
    "feature_summary_by_label": (jobs.feature_summary_by_label, analytics.FEATURE_SUMMARY_BY_LABEL_SQL),
    "feature_label_correlation": (jobs.feature_label_correlation, analytics.FEATURE_LABEL_CORRELATION_SQL),
    "landing_lag_report": (jobs.landing_lag_report, analytics.LANDING_LAG_REPORT_SQL),
    "late_label_flips": (jobs.late_label_flips, analytics.LATE_LABEL_FLIPS_SQL),
    "refresh_training_set_incremental": (jobs.refresh_training_set_incremental, prepare.TRAINING_SET_SQL),
    "utilization_upsert_latest": (jobs.utilization_upsert_latest, incremental.UTILIZATION_UPSERT_LATEST_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_statement(spark, name, dataset):
    job, sql = CASES[name]
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), d, sql)


def test_sorted_training_set_is_ordered(spark):
    d = data_dir("sf0.01")
    assert_same_rows(jobs.training_set_sorted(spark, d).select("aircraftid", "timeid"), d,
                     f"SELECT aircraftid, timeid FROM ({prepare.TRAINING_SET_SORTED_SQL})", ordered=True)
