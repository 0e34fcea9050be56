"""The train job: split by key hash, fit the tree, save it, report validation AUCs."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import SplitRule, TreeParams
from fleetwatch.functions.keys import aircraft_train_side, train_side
from fleetwatch.operators.model import (
    LABEL_COL,
    complete_features,
    evaluate,
    fit_tree,
    model_rows,
    predict,
    save_model,
    split_sides,
)

log = logging.getLogger(__name__)


def train_and_validate(
    training: DataFrame,
    model_path: str,
    split: SplitRule = SplitRule(),
    params: TreeParams = TreeParams(),
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training side, save the model, and evaluate on the validation side.

    ``training`` is the labelled set with its key; pass a stored table, as
    the learner reads its input several times. Rows with a null or NaN
    feature are skipped on both sides. The saved model has seen only the
    training side. Returns the model and a one-row frame of ``train_rows,
    validation_rows, skipped_rows, auc_roc, auc_pr``; the AUCs rank by the
    predicted probability of class 1.
    """
    rows = model_rows(training)
    train, validation = split_sides(rows, split)
    model = fit_tree(train, params)
    save_model(model, model_path)
    auc = evaluate(predict(model, validation), LABEL_COL).first()
    side, ok = train_side(split), complete_features()
    metrics = training.agg(
        F.count_if(ok & side).alias("train_rows"),
        F.count_if(ok & ~side).alias("validation_rows"),
        F.count_if(~ok).alias("skipped_rows"),
    ).select(
        "train_rows",
        "validation_rows",
        "skipped_rows",
        F.lit(auc["auc_roc"]).cast("double").alias("auc_roc"),
        F.lit(auc["auc_pr"]).cast("double").alias("auc_pr"),
    )
    return model, metrics


def log_metrics(metrics: DataFrame) -> dict:
    """Log the one-row metrics frame and return it as a dict."""
    row = metrics.first().asDict()
    log.info("validation: ROC AUC %s, PR AUC %s on %s rows", row["auc_roc"], row["auc_pr"], row["validation_rows"])
    return row


def compare_holdouts(
    training: DataFrame, split: SplitRule = SplitRule(), params: TreeParams = TreeParams()
) -> DataFrame:
    """Validation AUCs of the default tree under two splits of the same rows.

    ``aircraft_day`` is the key-hash split the train job uses; neighbouring
    days of one aircraft share events, so it lets the tree see the
    validation days' neighbours. ``aircraft`` holds out whole aircraft,
    which measures how the tree does on an aircraft it has never seen. One
    row per split: rows on each side and the two AUCs (null when the
    validation side lacks a class). ``training`` should be a stored table,
    as each fit reads it several times.
    """
    rows = model_rows(training)
    results = []
    for name, side in (("aircraft_day", train_side(split)), ("aircraft", aircraft_train_side(split))):
        train, validation = rows.where(side), rows.where(~side)
        model = fit_tree(train, params)
        auc = evaluate(predict(model, validation), LABEL_COL).first()
        counts = rows.agg(F.count_if(side).alias("t"), F.count_if(~side).alias("v")).first()
        results.append((name, counts["t"], counts["v"], auc["auc_roc"], auc["auc_pr"]))
    schema = "split string, train_rows bigint, validation_rows bigint, auc_roc double, auc_pr double"
    return training.sparkSession.createDataFrame(results, schema)
