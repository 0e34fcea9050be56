"""One-pass approximate summaries of the large feeds.

Distinct counts and quantiles use mergeable sketches (HyperLogLog and KLL)
whose size is fixed per group, so a channel or aircraft holding a third of
all lines costs no more memory than any other. They merge in two levels: a
map task's sketch goes to one of ``FAN_IN`` buckets chosen by its task
number, the buckets merge in parallel, and only ``FAN_IN`` sketches per group
meet in the last merge. A global sketch aggregate would instead send one
sketch per map task, of which a 100 TB scan has hundreds of thousands, to a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.parsing import aircraft_from_path, parse_value
from fleetwatch.operators.features import sensor_projection
from fleetwatch.sources.sensors import accepted_lines

# Buckets of the first merge level.
FAN_IN = 256

# HyperLogLog size: 2^14 registers, a relative standard error near 0.8%, well
# inside a 5% error bound.
HLL_LG_K = 14

# KLL size: k = 1000 keeps the normalized rank error near 0.2%, well inside a
# 1% bound (0.13% worst case measured on the sensor channels).
KLL_K = 1000


def _bucket():
    return F.pmod(F.spark_partition_id(), F.lit(FAN_IN))


def grouped_quantiles(df, group_cols, value_col: str, quantiles, k: int = KLL_K):
    """Count and approximate quantiles of ``value_col`` per group, from merged KLL sketches.

    Returns ``group_cols``, ``n`` and one column ``q0``, ``q1``, ... per
    requested quantile; each is a value of the group.
    """
    level1 = df.groupBy(*group_cols, _bucket().alias("_b")).agg(
        F.kll_sketch_agg_double(F.col(value_col).cast("double"), k).alias("_s")
    )
    merged = level1.groupBy(*group_cols).agg(F.kll_merge_agg_double("_s").alias("_s"))
    return merged.select(
        *group_cols,
        F.kll_sketch_get_n_double("_s").alias("n"),
        *[F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(f"q{i}") for i, q in enumerate(quantiles)],
    )


def approx_distinct_aircraft_days(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct aircraft-days with a readable day (HyperLogLog)."""
    key = F.concat_ws("|", F.col("aircraftid"), F.col("timeid").cast("string"))
    level1 = (
        sensor_projection(lines)
        .where(F.col("timeid").isNotNull())
        .groupBy(_bucket().alias("_b"))
        .agg(F.hll_sketch_agg(key, lg_k).alias("_s"))
    )
    return level1.agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("bigint").alias("estimate"))


def sensor_value_quantiles(lines: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate p50, p90 and p99 of readable values per sensor channel."""
    values = accepted_lines(lines).select("series", parse_value("value").alias("v"))
    present = values.where(F.col("series").isNotNull() & F.col("v").isNotNull())
    return grouped_quantiles(present, ["series"], "v", [0.5, 0.9, 0.99], k).select(
        "series", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99")
    )


def interruption_lag_quantiles(interruptions: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate p50, p95 and p99 of reporting lag in hours, per kind as written (null is a group)."""
    # Differences of the times as written; a time zone's clock changes have no part in them.
    lag = (F.col("reported_at") - F.col("starttime")).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    lags = interruptions.where(F.col("starttime").isNotNull()).select("kind", lag.alias("lag_hours"))
    return grouped_quantiles(lags, ["kind"], "lag_hours", [0.5, 0.95, 0.99], k).select(
        "kind", "n", F.col("q0").alias("p50"), F.col("q1").alias("p95"), F.col("q2").alias("p99")
    )


def sensor_heavy_hitter_aircraft(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Aircraft producing at least ``share`` of all accepted lines, with their line counts.

    Counts come from a partial aggregate per aircraft (map-side combine, one
    counter per aircraft per task, spilling if needed), so they are exact and
    a hot aircraft adds no skew. The total is summed over the counts, one per aircraft.
    """
    per_aircraft = (
        accepted_lines(lines)
        .select(aircraft_from_path("file_path").alias("aircraftid"))
        .groupBy("aircraftid")
        .agg(F.count(F.lit(1)).alias("estimated_lines"))
    )
    total = F.sum("estimated_lines").over(Window.partitionBy())
    return per_aircraft.withColumn("_total", total).where(F.col("estimated_lines") >= F.lit(share) * F.col("_total")).drop("_total")
