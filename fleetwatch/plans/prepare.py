"""The prepare job: labelled aircraft-day features from the three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetwatch.config import KEY, LabelRule
from fleetwatch.operators.features import AIRCRAFT_DAY_FEATURES_SQL, aircraft_day_features
from fleetwatch.operators.labels import horizon_keys, label_assign
from fleetwatch.sources.sensors import require_accepted_files
from fleetwatch.sources.training_io import write_training_csv

TRAINING_COLUMNS = (*KEY, "flighthours", "flightcycles", "delays", "avg_sensor_val", "label")


def build_training_set(
    lines: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Labelled features: one row per utilization row whose key has a daily sensor mean.

    One lazy plan: the sensor aggregate, the KPI cast, the feature join, the
    horizon expansion and the label join. Both joins are on the aircraft-day
    key; the label side is deduplicated first, so labelling keeps the row
    count. The key is kept so that the split can hash it.
    """
    return label_features(aircraft_day_features(lines, utilization), interruptions, rule)


def label_features(features: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Features per aircraft-day with their label, in the columns of the training set."""
    return label_assign(features, horizon_keys(interruptions, rule)).select(*TRAINING_COLUMNS)


def run_prepare(
    lines: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    output_path: str,
    rule: LabelRule = LabelRule(),
    single_file: bool = False,
) -> DataFrame:
    """Check that sensor files exist, build the training set and export it as CSV.

    The export drops the key, as the training job reads it by position. The
    write replaces earlier output; rerunning after a stop writes the same
    rows again. Returns the labelled frame, key included.
    """
    require_accepted_files(lines)
    training = build_training_set(lines, utilization, interruptions, rule)
    write_training_csv(training, output_path, single_file=single_file)
    return training


# DuckDB statements: the labelled set as an EXISTS over the
# interruption log, independent of the expansion the job uses.
TRAINING_SET_SQL = f"""
WITH features AS ({AIRCRAFT_DAY_FEATURES_SQL})
SELECT f.*,
       CASE WHEN EXISTS (
         SELECT 1 FROM interruptions i
         WHERE i.aircraftregistration = f.aircraftid AND i.subsystem = '3453'
           AND i.kind IN ('Safety', 'Delay', 'AircraftOnGround') AND i.starttime IS NOT NULL
           AND CAST(i.starttime AS DATE) BETWEEN f.timeid AND f.timeid + 7
       ) THEN 'Maintenance' ELSE 'NonMaintenance' END AS label
FROM features f
"""

TRAINING_SET_SORTED_SQL = f"""
SELECT * FROM ({TRAINING_SET_SQL}) ORDER BY aircraftid NULLS FIRST, timeid NULLS FIRST
"""

TRAINING_SET_CSV_ROUNDTRIP_SQL = f"""
SELECT flighthours, flightcycles, delays, avg_sensor_val, label FROM ({TRAINING_SET_SQL})
"""
