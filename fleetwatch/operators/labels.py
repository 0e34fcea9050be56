"""Qualifying interruptions, the look-ahead horizon and the label.

The label is an interval existence join: day ``d`` of an aircraft is
positive when one of its qualifying events falls in ``[d, d + h]``. It is
computed as an equi-join: each event (a small table next to sensor lines)
is expanded to the ``h + 1`` days it covers, deduplicated per aircraft-day,
and left-joined to the features on the key. The expansion grows only the
event side, and the join needs no range condition and no pairing of days
with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import KEY, NEGATIVE_LABEL, POSITIVE_LABEL, LabelRule


def is_qualifying(rule: LabelRule = LabelRule()):
    """Known start, subsystem exactly ``rule.subsystem``, kind exactly one of ``rule.kinds``."""
    return (
        F.col("starttime").isNotNull()
        & (F.col("subsystem") == F.lit(rule.subsystem))
        & F.col("kind").isin(list(rule.kinds))
    )


def qualifying_events(interruptions: DataFrame, rule: LabelRule = LabelRule(), *extra: str) -> DataFrame:
    """``interruption_id, aircraftid, timeid, kind`` of the events that drive the label, behind ``extra`` columns.

    The filter is on raw columns, so it reaches the database or the scan.
    The aircraft is the registration as written (it may be null) and the day
    is the calendar date of the start.
    """
    cols = [
        F.col("aircraftregistration").alias("aircraftid"),
        F.to_date("starttime").alias("timeid"),
        "kind",
    ]
    if "interruption_id" in interruptions.columns:
        cols.insert(0, "interruption_id")
    return interruptions.where(is_qualifying(rule)).select(*extra, *cols)


def horizon_expand(events: DataFrame, days: int = LabelRule.horizon_days, *keep: str) -> DataFrame:
    """Each event on its own day and on the ``days`` days before it, with the columns ``keep``."""
    return events.select(
        *keep,
        "aircraftid",
        F.explode(F.sequence(F.date_sub("timeid", days), F.col("timeid"))).alias("timeid"),
    )


def horizon_days(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """One row per aircraft-day covered by a qualifying event, with the count of covering events."""
    expanded = horizon_expand(qualifying_events(interruptions, rule), rule.horizon_days)
    return expanded.groupBy(*KEY).agg(F.count(F.lit(1)).alias("events"))


def horizon_keys(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Distinct covered aircraft-days: the deduplicated side of the label join."""
    return horizon_expand(qualifying_events(interruptions, rule), rule.horizon_days).select(*KEY).distinct()


def label_assign(features: DataFrame, horizon: DataFrame) -> DataFrame:
    """Add ``label``: Maintenance where the day is covered, else NonMaintenance.

    ``horizon`` must hold each key once, so labelling never changes the row
    count. Days within the horizon of the end of the interruption log are
    labelled negative without full evidence; ``censored_label_days``
    measures how many.
    """
    marked = horizon.select(*KEY, F.lit(True).alias("_covered"))
    return (
        features.join(marked, list(KEY), "left")
        .withColumn(
            "label",
            F.when(F.col("_covered").isNotNull(), F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL)),
        )
        .drop("_covered")
    )


def label_encode(label: str = "label"):
    """1 for exactly 'Maintenance', else 0 (null or misspelt labels give 0)."""
    return F.when(F.col(label) == F.lit(POSITIVE_LABEL), F.lit(1)).otherwise(F.lit(0))


# DuckDB statements of the label steps, over ``interruptions``.
QUALIFYING_EVENTS_SQL = """
SELECT interruption_id, aircraftregistration AS aircraftid, CAST(starttime AS DATE) AS timeid, kind
FROM interruptions
WHERE starttime IS NOT NULL AND subsystem = '3453' AND kind IN ('Safety', 'Delay', 'AircraftOnGround')
"""

HORIZON_DAYS_SQL = f"""
WITH q AS ({QUALIFYING_EVENTS_SQL})
SELECT aircraftid, CAST(timeid - CAST(k AS INTEGER) AS DATE) AS timeid, count(*) AS events
FROM q, range(0, 8) AS r(k)
GROUP BY 1, 2
"""
