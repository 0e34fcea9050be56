"""How far ranking metrics can be trusted, by reweighting whole aircraft.

Days of one aircraft resemble each other, so the rows of an aircraft count together: in each
draw it gets a weight from the Poisson distribution with mean 1. The weight comes from a hash
of the registration and the draw's number, so it is the same in every run and task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.ranking import auc_of_groups, score_groups
from fleetwatch.plans.storage import write_table

# Draws behind the limits. With 4000 of them a limit is off by about a hundredth of the interval's width.
DRAWS = 4000


def poisson_weight(*names: str) -> Column:
    """A draw from the Poisson distribution with mean 1, fixed by the values of some columns."""
    uniform = F.shiftrightunsigned(F.xxhash64(*names), 11) / F.lit(2.0**53)
    upto = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(16)]
    return sum(((uniform >= F.lit(p)).cast("int") for p in upto), F.lit(0))


def auc_intervals(scored: DataFrame, path: str, score_col: str = "probability", label_col: str = "num_label", draws: int = DRAWS) -> DataFrame:
    """``metric, auc, lower, upper`` for both AUCs, with the middle 95% of their values over all draws.

    Rows are counted per aircraft and score before they are drawn, and then per draw and score,
    which is stored at ``path``. Draws that leave one label only do not count. Everything is null if
    a label is missing.
    """
    counts = score_groups(scored, score_col, label_col, ["aircraftid"])
    # Draw 0 takes every row once.
    drawn = counts.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    weighted = drawn.withColumn("weight", F.when(F.col("draw") == 0, F.lit(1)).otherwise(poisson_weight("aircraftid", "draw")))
    groups = weighted.where(F.col("weight") > 0).groupBy("draw", "_score").agg(
        F.sum(F.col("pos") * F.col("weight")).alias("pos"), F.sum(F.col("neg") * F.col("weight")).alias("neg")
    )
    aucs = auc_of_groups(write_table(groups, path), ["draw"])
    each = aucs.selectExpr("draw", "stack(2, 'auc_roc', auc_roc, 'auc_pr', auc_pr) AS (metric, auc)")
    spread = each.groupBy("metric").agg(
        F.max(F.when(F.col("draw") == 0, F.col("auc"))).alias("auc"),
        F.percentile(F.when(F.col("draw") > 0, F.col("auc")), F.array(F.lit(0.025), F.lit(0.975))).alias("limits"),
    )
    names = scored.sparkSession.createDataFrame([("auc_roc",), ("auc_pr",)], "metric string")
    return names.join(spread, "metric", "left").select(
        "metric", "auc", F.col("limits")[0].alias("lower"), F.col("limits")[1].alias("upper")
    )
