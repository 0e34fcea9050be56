"""Choosing the tree depth by cross-validated ROC AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import TreeParams
from fleetwatch.operators.model import LABEL_COL, fold_of_key, require_two_classes, tree_pipeline


def tune_depth(rows: DataFrame, depths=range(1, 11), folds: int = 3, params: TreeParams = TreeParams(), parallelism: int = 4) -> DataFrame:
    """Mean ROC AUC over ``folds`` key-grouped folds for each depth; marks the best.

    Folds come from a hash of the key, so all rows of an aircraft-day share
    a fold. The evaluator ranks by the probability of class 1 with exact
    (unbinned) curves, so tied scores form one group. Ties between depths go
    to the smaller depth.
    """
    require_two_classes(rows)
    pipeline = tree_pipeline(params)
    tree = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL_COL, metricName="areaUnderROC", numBins=0
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=parallelism,
        seed=params.seed,
    )
    fitted = cv.fit(rows.withColumn("fold", fold_of_key(folds)))
    results = [(int(pm[tree.maxDepth]), float(m)) for pm, m in zip(grid, fitted.avgMetrics)]
    table = rows.sparkSession.createDataFrame(results, "depth int, mean_auc_roc double")
    best = Window.orderBy(F.col("mean_auc_roc").desc(), F.col("depth").asc())
    return table.withColumn("best", F.row_number().over(best) == 1)
