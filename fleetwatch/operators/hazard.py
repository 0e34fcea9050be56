"""The daily chance of a qualifying interruption, learnt also from days near the end of the log.

The label needs a whole horizon of known days. A hazard model needs none: each aircraft-day is
followed day by day until the first event, the end of the horizon or the end of the log, and each followed
day is one observation of a logistic regression on the features and the days gone by. The chance of any event
within the horizon follows from the daily ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import FEATURES, LabelRule
from fleetwatch.operators.analytics import days_to_next_event


def follow(rows: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Add ``last_day``, ``had_event`` and ``whole`` to aircraft-days.

    ``last_day`` is the last followed day, counted from the row's own day as 0, or negative if the log ends
    before it. ``had_event`` tells whether that day has an event, and ``whole`` whether the log covers the horizon.
    """
    log_end = interruptions.select(F.max(F.to_date("starttime"))).scalar()
    covered = F.coalesce(F.datediff(log_end, "timeid"), F.lit(-1))
    known = F.least(covered, F.lit(rule.horizon_days))
    return days_to_next_event(rows, interruptions, rule).select(
        *rows.columns,
        F.least(known, "days_to_event").alias("last_day"),
        F.coalesce(F.col("days_to_event") <= known, F.lit(False)).alias("had_event"),
        (covered >= rule.horizon_days).alias("whole"),
    )


def fit_hazard(followed: DataFrame, features: Sequence[str] = FEATURES, horizon: int = LabelRule.horizon_days) -> PipelineModel:
    """Fit the daily chance on rows of :func:`follow`, with a level of its own for each day of the horizon.

    There is no penalty, so the modelled chances add up to the events seen.
    """
    days = followed.where(F.col("last_day") >= 0).withColumn("day", F.explode(F.sequence(F.lit(0), F.col("last_day"))))
    levels = {f"day_{d}": (F.col("day") == d).cast("double") for d in range(1, horizon + 1)}
    event = (F.col("had_event") & (F.col("day") == F.col("last_day"))).cast("double")
    assembler = VectorAssembler(inputCols=[*features, *levels], outputCol="hazard_vec")
    regression = LogisticRegression(featuresCol="hazard_vec", labelCol="event", maxIter=300, tol=1e-10)
    return Pipeline(stages=[assembler, regression]).fit(days.select(*features, event.alias("event"), *[c.alias(n) for n, c in levels.items()]))


def daily_hazards(model: PipelineModel, features: Sequence[str] = FEATURES) -> list[Column]:
    """The chance of an event on each day of the horizon, given none before, from the model's coefficients."""
    regression = model.stages[-1]
    weights = [float(w) for w in regression.coefficients]
    level = sum((F.col(f) * w for f, w in zip(features, weights)), F.lit(float(regression.intercept)))
    return [1 / (1 + F.exp(-(level + day))) for day in [0.0, *weights[len(features):]]]


def expected_events(hazards: Sequence[Column]) -> Column:
    """The modelled chances of a row's followed days, added up."""
    return sum((F.when(F.col("last_day") >= d, h).otherwise(0.0) for d, h in enumerate(hazards)), F.lit(0.0))


def chance_within_horizon(hazards: Sequence[Column]) -> Column:
    """The modelled chance of any event from the row's day to the end of the horizon."""
    return 1 - reduce(lambda none, h: none * (1 - h), hazards, F.lit(1.0))
