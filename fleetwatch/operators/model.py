"""Model input, the key-hash split, the decision tree and its evaluation.

The model is a ``PipelineModel`` of a ``VectorAssembler`` and a
``DecisionTreeClassificationModel``: the feature order travels with the
saved tree, so serving cannot pack the features differently from training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import FEATURES, KEY, SplitRule, TreeParams
from fleetwatch.functions.keys import train_side
from fleetwatch.operators.labels import label_encode
from fleetwatch.operators.ranking import binary_auc
from fleetwatch.plans.prepare import TRAINING_SET_SQL
from fleetwatch.plans.storage import mark_complete

LABEL_COL = "num_label"


class SingleClassError(ValueError):
    """Raised when the training rows hold only one class."""


def complete_features(features: Sequence[str] = FEATURES):
    """True when no feature is null or NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return cond


def model_rows(training: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature known, features as doubles, plus ``num_label``.

    The key and label stay so that the split can hash the key and reports
    can show it.
    """
    keep = [c for c in training.columns if c not in features]
    return training.where(complete_features(features)).select(
        *keep, *[F.col(f).cast("double").alias(f) for f in features], label_encode().alias(LABEL_COL)
    )


def ml_frame(training: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Model input as a table: the key, the ordered feature array and the 0/1 label."""
    return model_rows(training, features).select(
        *KEY, F.array(*[F.col(f) for f in features]).alias("features"), F.col(LABEL_COL).cast("int")
    )


def split_sides(rows: DataFrame, rule: SplitRule = SplitRule()) -> tuple[DataFrame, DataFrame]:
    """(training side, validation side) by the key hash; reproducible on any partitioning."""
    side = train_side(rule)
    return rows.where(side), rows.where(~side)


def tree_pipeline(params: TreeParams = TreeParams(), features: Sequence[str] = FEATURES, label_col: str = LABEL_COL) -> Pipeline:
    """Assembler plus a binary classification tree with the given settings."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="error")
    tree = DecisionTreeClassifier(
        featuresCol="features_vec",
        labelCol=label_col,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node,
        minInfoGain=params.min_info_gain,
        impurity=params.impurity,
        seed=params.seed,
    )
    return Pipeline(stages=[assembler, tree])


def require_two_classes(rows: DataFrame, label_col: str = LABEL_COL) -> None:
    """Fail unless the rows hold both classes (one small aggregate job)."""
    counts = rows.agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    ).first()
    if not counts["pos"] or not counts["neg"]:
        raise SingleClassError(
            f"training rows must hold both classes; found {counts['pos']} positive and {counts['neg']} negative"
        )


def fit_tree(
    rows: DataFrame,
    params: TreeParams = TreeParams(),
    label_col: str = LABEL_COL,
    features: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Fit the tree on rows with complete features; rejects single-class input first."""
    require_two_classes(rows, label_col)
    return tree_pipeline(params, features, label_col).fit(rows)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the model, replacing anything at ``path``, and mark it complete at the end."""
    model.write().overwrite().save(path)
    mark_complete(SparkSession.active(), path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction``; drops the model's helper columns.

    With ``keep_raw``, also ``raw_score``: the leaf's raw count of positive
    training rows, which MLlib's evaluator ranks by when given
    ``rawPrediction``. Ranking by it instead of the probability reproduces
    that evaluator's figures.
    """
    scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    if keep_raw:
        scored = scored.withColumn("raw_score", vector_to_array("rawPrediction")[1])
    return scored.drop("features_vec", "rawPrediction")


def tree_nodes(model_path: str, spark, features: Sequence[str] = FEATURES) -> DataFrame:
    """The saved tree as a table, one row per node.

    Reads the node records MLlib writes with the model: ``rows`` and
    ``positives`` are the class counts of the training rows reaching the
    node. Depths come from following child links level by level; a tree has
    at most ``2^(maxDepth+1) - 1`` nodes, so the loop is short.
    """
    data = spark.read.parquet(f"{model_path}/stages/*DecisionTreeClassifier*/data")
    names = F.array(*[F.lit(f) for f in features])
    nodes = data.select(
        F.col("id").alias("node_id"),
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.when(F.col("leftChild") >= 0, names[F.col("split.featureIndex")]).alias("split_feature"),
        F.when(F.col("leftChild") >= 0, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x).cast("bigint").alias("rows"),
        F.col("impurityStats")[1].cast("bigint").alias("positives"),
        F.col("prediction"),
        F.col("gain"),
    )
    links = nodes.select(F.col("left").alias("child"), F.col("node_id").alias("parent_id")).unionByName(
        nodes.select(F.col("right").alias("child"), F.col("node_id").alias("parent_id"))
    ).where(F.col("child") >= 0)
    depth = nodes.where(F.col("node_id") == 0).select("node_id", F.lit(0).alias("depth"))
    level = depth
    for d in range(1, 31):
        level = level.join(links, level.node_id == links.parent_id).select(
            F.col("child").alias("node_id"), F.lit(d).alias("depth")
        )
        if level.isEmpty():
            break
        depth = depth.unionByName(level)
    return (
        nodes.join(links.withColumnRenamed("child", "node_id"), "node_id", "left")
        .join(depth, "node_id")
        .select(
            F.col("node_id").cast("int"),
            F.col("parent_id").cast("int"),
            F.col("depth").cast("int"),
            "split_feature",
            "threshold",
            "rows",
            "positives",
            F.when(F.col("left") < 0, F.col("prediction")).alias("prediction"),
            "gain",
        )
    )


def feature_importance(nodes: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Share of the row-weighted Gini decrease of the splits on each feature."""
    spark = nodes.sparkSession
    per = nodes.where(F.col("split_feature").isNotNull()).groupBy(F.col("split_feature").alias("feature")).agg(
        F.sum(F.col("gain") * F.col("rows")).alias("w")
    )
    total = per.select(F.sum("w")).scalar()
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(per, "feature", "left").select(
        "feature",
        F.coalesce(F.when(total > 0, F.col("w") / total), F.lit(0.0)).alias("importance"),
    )


def evaluate(scored: DataFrame, label_col: str = LABEL_COL, score_col: str = "probability") -> DataFrame:
    """ROC and PR AUC of ``score_col`` (by default the probability) against the label, ties grouped."""
    return binary_auc(scored, score_col, label_col)


def fold_of_key(folds: int) -> F.Column:
    """A fold number from a hash of the key, so all rows of one key share a fold."""
    return F.pmod(F.xxhash64(*KEY), F.lit(folds)).cast("int")


# DuckDB statements of the model input and the split.

TRAIN_VALIDATION_SPLIT_SQL = f"""
SELECT aircraftid, timeid, label,
       CASE WHEN substr(md5(aircraftid || '|' || strftime(timeid, '%Y-%m-%d') || '|42'), 1, 4) < 'b333'
            THEN 'train' ELSE 'validation' END AS side
FROM ({TRAINING_SET_SQL})
"""

ML_FRAME_SQL = f"""
SELECT aircraftid, timeid,
       [CAST(flighthours AS DOUBLE), CAST(flightcycles AS DOUBLE), CAST(delays AS DOUBLE), avg_sensor_val] AS features,
       CASE WHEN label = 'Maintenance' THEN 1 ELSE 0 END AS num_label
FROM ({TRAINING_SET_SQL})
WHERE flighthours IS NOT NULL AND NOT isnan(flighthours) AND flightcycles IS NOT NULL AND delays IS NOT NULL
  AND avg_sensor_val IS NOT NULL AND NOT isnan(avg_sensor_val)
"""
