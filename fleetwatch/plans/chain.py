"""The unattended chain: prepare, train and score, resuming after a stop.

Each stage writes its output and only then is considered done; a rerun
skips stages whose output is complete and starts from the first unfinished
one. A failure stops the chain and leaves earlier outputs in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.config import LabelRule, SplitRule, TreeParams
from fleetwatch.operators.model import load_model
from fleetwatch.operators.scoring import score_requests
from fleetwatch.plans.prepare import build_training_set
from fleetwatch.plans.storage import is_complete, write_table
from fleetwatch.plans.train import log_metrics, train_and_validate
from fleetwatch.sources.sensors import require_accepted_files
from fleetwatch.sources.training_io import write_training_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainPaths:
    """Where each stage writes; all under one shared folder."""

    root: str

    @property
    def training_table(self) -> str:
        return f"{self.root}/training_set"

    @property
    def training_csv(self) -> str:
        return f"{self.root}/training_csv"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def metrics(self) -> str:
        return f"{self.root}/validation_metrics"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored_requests"


def prepare_stage(spark: SparkSession, lines, utilization, interruptions, paths: ChainPaths, rule: LabelRule) -> DataFrame:
    """Build and store the labelled set (with key) and its CSV export."""
    if is_complete(spark, paths.training_table) and is_complete(spark, paths.training_csv):
        return spark.read.parquet(paths.training_table)
    require_accepted_files(lines)
    table = write_table(build_training_set(lines, utilization, interruptions, rule), paths.training_table)
    write_training_csv(table, paths.training_csv)
    return table


def train_stage(spark: SparkSession, training: DataFrame, paths: ChainPaths, split: SplitRule, params: TreeParams):
    """Fit, save and evaluate; the metrics table marks the stage as done."""
    if is_complete(spark, paths.model) and is_complete(spark, paths.metrics):
        return load_model(paths.model)
    model, metrics = train_and_validate(training, paths.model, split, params)
    stored = write_table(metrics, paths.metrics)
    log_metrics(stored)
    return model


def score_stage(spark: SparkSession, model, requests, lines, utilization, paths: ChainPaths) -> DataFrame:
    if is_complete(spark, paths.scored):
        return spark.read.parquet(paths.scored)
    return write_table(score_requests(model, requests, lines, utilization), paths.scored)


def prepare_train_score(
    spark: SparkSession,
    lines: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    requests: DataFrame,
    root: str,
    rule: LabelRule = LabelRule(),
    split: SplitRule = SplitRule(),
    params: TreeParams = TreeParams(),
) -> DataFrame:
    """Run the three stages in order and return the scored requests."""
    paths = ChainPaths(root)
    training = prepare_stage(spark, lines, utilization, interruptions, paths, rule)
    model = train_stage(spark, training, paths, split, params)
    return score_stage(spark, model, requests, lines, utilization, paths)
