"""Distributed running totals and ranking metrics (ROC and precision-recall AUC).

A running total needs a global order. Instead of a window without a
partition (which moves every row into one task), the order key is cut into
ranges at fixed boundaries, each range's totals are added up into offsets (one
row per range and group), and a window inside each
range finishes the sums. Work and memory stay spread over all tasks, and as a
row's range follows from its key alone, it is the same however often Spark
works it out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows up to and including each row.

    Rows are ordered by ``order_col`` (descending by default) within each
    combination of ``group_cols``; ``order_col`` should be unique within a
    group (aggregate ties first), so the running sums are deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    bounds = df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    below = F.size(F.filter(F.array(*(F.lit(b) for b in sorted(set(bounds)))).cast("array<double>"), lambda b: b < F.col(order_col)))
    ranged = df.withColumn("_part", -below if descending else below)
    totals = ranged.groupBy(*group_cols, "_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_part",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
    )
    inside = Window.partitionBy(*group_cols, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without groups there is one row per range; with them, Spark decides by size.
    joined = ranged.join(offsets if group_cols else F.broadcast(offsets), [*group_cols, "_part"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in value_cols],
    )


def score_groups(scored: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows with equal scores as one: ``_score``, and how many are positive (``pos``) and negative (``neg``)."""
    return scored.groupBy(*group_cols, F.col(score_col).alias("_score")).agg(
        F.sum(F.col(label_col).cast("double")).alias("pos"),
        F.sum((1 - F.col(label_col)).cast("double")).alias("neg"),
    )


def binary_auc(
    scored: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """:func:`auc_of_groups` of the scores' groups. The scores are worked out more than once; store dear ones first."""
    return auc_of_groups(score_groups(scored, score_col, label_col, group_cols), group_cols)


def auc_of_groups(grouped: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC AUC and precision-recall AUC of :func:`score_groups`.

    Going from the highest score
    down, ``tp`` and ``fp`` are running sums including the current group;
    ``auc_roc = sum(neg * (tp - pos / 2)) / (P * N)`` and ``auc_pr = sum(pos *
    (precision + previous precision) / 2) / P``, the first group's previous
    precision being its own. Null when ``P`` or ``N`` is zero.
    """
    cum = running_totals(grouped, "_score", ["pos", "neg"], group_cols)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    sums = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (tp - F.col("pos") / 2)).alias("roc_num"),
        F.sum(F.col("pos") * (precision + prev_precision) / 2).alias("pr_num"),
    )
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    return sums.select(
        *group_cols,
        F.when(valid, F.col("roc_num") / (F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(valid, F.col("pr_num") / F.col("P")).alias("auc_pr"),
    )
