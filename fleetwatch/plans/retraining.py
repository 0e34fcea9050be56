"""Trees fitted again each month, per subsystem, and on separate sensor channels.

Every job here fits the default tree several times and reports how each one does.
The trees are saved under the folder given, so they can score later.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from fleetwatch.config import FEATURES, KEY, NEGATIVE_LABEL, POSITIVE_LABEL, LabelRule
from fleetwatch.operators.channels import CHANNELS, sensor_channel_features
from fleetwatch.operators.features import daily_means_of, daily_sensor_sums_by, feature_join, kpi_projection
from fleetwatch.operators.labels import horizon_expand, qualifying_events
from fleetwatch.operators.model import (
    LABEL_COL,
    complete_features,
    load_model,
    model_rows,
    predict,
    save_model,
    split_sides,
    tree_pipeline,
)
from fleetwatch.operators.ranking import auc_of_groups, score_groups
from fleetwatch.plans.prepare import label_features
from fleetwatch.plans.storage import is_complete, write_table

# The days on which the monthly cycle fits a new tree.
RETRAINING_DATES = tuple(dt.date(2024, month, 1) for month in range(7, 13))

# Trees that are fitted at the same time.
FITS_AT_ONCE = 4

# Stands for the mean of a channel without readings that day; far below any reading, so a split can tell it apart.
NO_READING = -1e9

_COUNTS = "train_rows bigint, train_positives bigint, validation_rows bigint, validation_positives bigint"
_AUCS = "auc_roc double, auc_pr double"


def fit_and_validate(train: DataFrame, validation: DataFrame, path: str, features: Sequence[str] = FEATURES) -> tuple:
    """Fit and save a tree; return rows and positives of both sides, then the two AUCs.

    With only one label in training no tree is fitted or saved, and the AUCs are
    None, as they are when the validation side lacks a label.
    """
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL_COL) == 1).alias("positives")]
    rows, positives = train.agg(*counts).first()
    sizes = (rows, positives, *validation.agg(*counts).first())
    if not 0 < positives < rows:
        return (*sizes, None, None)
    tree = tree_pipeline(features=features).fit(train)
    save_model(tree, path)
    # A tree gives few different scores, so once they are counted, the AUCs need no further pass over the rows.
    scores = write_table(score_groups(predict(tree, validation), "probability", LABEL_COL), f"{path}_scores")
    return (*sizes, *auc_of_groups(scores).first())


def _side_by_side(spark: SparkSession, fit: Callable[[Any], tuple], items: Iterable) -> list[tuple]:
    """The results of ``fit`` for each item, a few at a time, as one tree alone leaves most of a cluster idle."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), items, chunksize=1)


def _tree_path(folder: str, date: dt.date) -> str:
    return f"{folder}/{date}/model"


def monthly_retraining_cycle(
    lines: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    folder: str,
    dates: Sequence[dt.date] = RETRAINING_DATES,
) -> DataFrame:
    """Per date, a tree fitted on what had arrived by then, validated on the month that follows.

    Each date prepares its training set afresh from the rows that arrived before
    its midnight, so later arrivals never change it. The validation rows come
    from the whole tables, as the outcome of a month is known only afterwards;
    they are stored as ``whole`` in the folder.

    The sensor lines, by far the largest table, are read once: their sums per
    aircraft-day are kept apart by the first of the ``dates`` (in order) that knew them.
    """
    known_from = F.lit(len(dates))
    for number, date in reversed(list(enumerate(dates))):
        known_from = F.when(F.col("landed_at") < F.lit(date), number).otherwise(known_from)
    sums = daily_sensor_sums_by(lines.withColumn("known_from", known_from), "known_from")
    sums = write_table(sums, f"{folder}/sensor_sums")

    def training_set(sums: DataFrame, utilization: DataFrame, interruptions: DataFrame) -> DataFrame:
        return label_features(feature_join(kpi_projection(utilization), daily_means_of(sums)), interruptions)

    whole = write_table(training_set(sums, utilization, interruptions), f"{folder}/whole")

    def retrain(number: int) -> tuple:
        date = dates[number]
        known = training_set(
            sums.where(F.col("known_from") <= number),
            utilization.where(F.col("loaded_at") < F.lit(date)),
            interruptions.where(F.col("reported_at") < F.lit(date)),
        )
        train = write_table(known, f"{folder}/{date}/training_set")
        month = whole.where((F.col("timeid") >= F.lit(date)) & (F.col("timeid") < F.add_months(F.lit(date), 1)))
        return date, *fit_and_validate(model_rows(train), model_rows(month), _tree_path(folder, date))

    results = _side_by_side(lines.sparkSession, retrain, range(len(dates)))
    return lines.sparkSession.createDataFrame(results, f"as_of date, {_COUNTS}, {_AUCS}")


def interruption_warning_lead_time(
    features: DataFrame,
    interruptions: DataFrame,
    folder: str,
    dates: Sequence[dt.date] = RETRAINING_DATES,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Per interruption, on how many of the days before it the tree in service warned, and how early.

    ``folder`` holds the trees of :func:`monthly_retraining_cycle`; each
    aircraft-day is scored by the latest tree of its time. Where a date had too
    little data for a tree, its days count as scored without a warning.
    ``features`` should be a stored table, as each tree reads its own span of it.
    """
    spark = features.sparkSession
    rows = features.where(complete_features()).select(*KEY, *(F.col(f).cast("double").alias(f) for f in FEATURES))
    scored = None
    for date, until in zip(dates, (*dates[1:], dt.date.max)):
        span = rows.where((F.col("timeid") >= F.lit(date)) & (F.col("timeid") < F.lit(until)))
        path, warned = _tree_path(folder, date), F.lit(False)
        if is_complete(spark, path):
            span, warned = predict(load_model(path), span), F.col("prediction") != 0
        span = span.select(*KEY, warned.alias("warned"))
        scored = scored.union(span) if scored else span
    days = scored.groupBy(*KEY).agg(F.max("warned").alias("warned"))

    first = dates[0] + dt.timedelta(days=rule.horizon_days)
    events = qualifying_events(interruptions, rule).where(F.col("aircraftid").isNotNull() & (F.col("timeid") >= F.lit(first)))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(rule.horizon_days))).alias("ahead")
    before = events.select("aircraftid", F.col("timeid").alias("event_date")).distinct().select("*", ahead)
    before = before.withColumn("timeid", F.date_sub("event_date", F.col("ahead")))
    return before.join(days, list(KEY), "left").groupBy("aircraftid", "event_date").agg(
        F.count("warned").alias("scored_days"),
        F.count_if("warned").alias("warned_days"),
        F.max(F.when(F.col("warned"), F.col("ahead"))).alias("lead_days"),
    )


def subsystem_risk_models(
    features: DataFrame, interruptions: DataFrame, folder: str, rule: LabelRule = LabelRule()
) -> DataFrame:
    """One tree per aircraft subsystem, to see which interruptions the features can predict.

    Subsystems are four-digit codes, so there are at most ten thousand. The
    codes covering each aircraft-day are joined to the features once, and the
    two sides of the split are stored; every tree then reads its labels from them.
    """
    known = F.col("starttime").isNotNull() & F.col("kind").isin(list(rule.kinds)) & F.col("subsystem").rlike(r"\A[0-9]{4}\z")
    events = interruptions.where(known).select(
        "subsystem", F.col("aircraftregistration").alias("aircraftid"), F.to_date("starttime").alias("timeid")
    )
    covered = horizon_expand(events, rule.horizon_days, "subsystem").groupBy(*KEY).agg(F.collect_set("subsystem").alias("covered"))
    marked = write_table(features.join(covered, list(KEY), "left"), f"{folder}/features")
    sides = [write_table(side, f"{folder}/{name}") for name, side in zip(("train", "validation"), split_sides(marked))]

    def fit(subsystem: tuple[str, int]) -> tuple:
        code, n = subsystem
        label = F.when(F.array_contains("covered", code), POSITIVE_LABEL).otherwise(NEGATIVE_LABEL)
        train, validation = (model_rows(side.withColumn("label", label)) for side in sides)
        return code, n, *fit_and_validate(train, validation, f"{folder}/{code}/model")

    codes = events.groupBy("subsystem").count().orderBy("subsystem").collect()
    results = _side_by_side(features.sparkSession, fit, codes)
    return features.sparkSession.createDataFrame(results, f"subsystem string, events bigint, {_COUNTS}, {_AUCS}")


def channel_model_comparison(training: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """The default tree on the pooled sensor mean against one on the mean of each channel.

    Both see the same rows. A channel without readings on a day gets the fixed
    value ``NO_READING``, so no row is lost and nothing is learned from other rows.
    """
    means = sensor_channel_features(lines).select(*KEY, *CHANNELS)
    rows = model_rows(training).join(means, list(KEY), "left")
    filled = {c: F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(NO_READING)) for c in CHANNELS}
    train, validation = split_sides(write_table(rows.withColumns(filled), f"{folder}/rows"))
    results = []
    for name, used in (("pooled", FEATURES), ("channels", (*FEATURES[:3], *CHANNELS))):
        train_rows, _, validation_rows, _, roc, pr = fit_and_validate(train, validation, f"{folder}/{name}/model", used)
        results.append((name, train_rows, validation_rows, roc, pr))
    return training.sparkSession.createDataFrame(results, f"feature_set string, train_rows bigint, validation_rows bigint, {_AUCS}")
