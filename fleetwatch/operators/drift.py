"""How far each month's feature values moved away from those a model was trained on.

The distance is the greatest gap between the two cumulative shares. It lies at one of
the month's own values or just before it, so only these are compared with the
baseline's running counts. Values are counted first, and the running counts are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import FEATURES
from fleetwatch.operators.features import AIRCRAFT_DAY_FEATURES_SQL
from fleetwatch.operators.ranking import running_totals
from fleetwatch.plans.storage import write_table

BASELINE_END = dt.date(2024, 7, 1)
SENSOR_DECIMALS = 6


def feature_drift(features: DataFrame, folder: str, baseline_end: dt.date = BASELINE_END) -> DataFrame:
    """Per feature and month from ``baseline_end`` on: ``rows`` with a value, and their ``distance`` from earlier ones.

    Nulls and NaN are no values. The sensor mean is rounded first, as the last digits of a mean
    depend on the order of its sum. Without earlier values the distance is null. The counted
    values are stored in ``folder``, so the features are worked out once.
    """
    names = ", ".join(f"'{f}', CAST({f'round({f}, {SENSOR_DECIMALS})' if f == 'avg_sensor_val' else f} AS DOUBLE)" for f in FEATURES)
    month = F.when(F.col("timeid") >= F.lit(baseline_end), F.trunc("timeid", "month")).alias("month")
    values = features.select(month, "*").selectExpr("month", f"stack({len(FEATURES)}, {names}) AS (feature, value)")
    values = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = write_table(values.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n")), f"{folder}/values")

    per_value = counts.groupBy("feature", "value").agg(F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("base"))
    baseline = running_totals(per_value, "value", ["base"], ["feature"], descending=False)
    months = running_totals(counts.where(F.col("month").isNotNull()), "value", ["n"], ["feature", "month"], descending=False)
    total = counts.groupBy("feature").agg(F.sum(F.when(F.col("month").isNull(), F.col("n"))).alias("all_base"))
    rows = counts.groupBy("feature", "month").agg(F.sum("n").alias("rows"))

    met = months.join(baseline, ["feature", "value"]).join(total, "feature").join(rows, ["feature", "month"])
    here = F.abs(F.col("cum_n") / F.col("rows") - F.col("cum_base") / F.col("all_base"))
    before = F.abs((F.col("cum_n") - F.col("n")) / F.col("rows") - (F.col("cum_base") - F.col("base")) / F.col("all_base"))
    return met.groupBy("feature", "month", "rows").agg(F.max(F.greatest(here, before)).alias("distance"))


# DuckDB statement of the same result, comparing the shares at every value of either side.
FEATURE_DRIFT_SQL = f"""
WITH f AS ({AIRCRAFT_DAY_FEATURES_SQL}),
v AS (
  SELECT feature, value, CASE WHEN timeid >= DATE '2024-07-01' THEN CAST(date_trunc('month', timeid) AS DATE) END AS month
  FROM (SELECT 'flighthours' AS feature, flighthours AS value, timeid FROM f
        UNION ALL SELECT 'flightcycles', CAST(flightcycles AS DOUBLE), timeid FROM f
        UNION ALL SELECT 'delays', CAST(delays AS DOUBLE), timeid FROM f
        UNION ALL SELECT 'avg_sensor_val', round(avg_sensor_val, 6), timeid FROM f)
  WHERE value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT feature, month, count(*) AS rows FROM v WHERE month IS NOT NULL GROUP BY 1, 2),
b AS (SELECT feature, count(*) AS rows FROM v WHERE month IS NULL GROUP BY 1),
x AS (
  SELECT m.feature, m.month, v.value, count(*) FILTER (WHERE v.month = m.month) AS n, count(*) FILTER (WHERE v.month IS NULL) AS base
  FROM m JOIN v ON v.feature = m.feature AND (v.month = m.month OR v.month IS NULL) GROUP BY 1, 2, 3),
c AS (
  SELECT feature, month, sum(n) OVER w AS n, sum(base) OVER w AS base
  FROM x WINDOW w AS (PARTITION BY feature, month ORDER BY value))
SELECT m.feature, m.month, m.rows, max(abs(c.n / m.rows - c.base / b.rows)) AS distance
FROM m JOIN c ON c.feature = m.feature AND c.month = m.month LEFT JOIN b ON b.feature = m.feature
GROUP BY 1, 2, 3
"""
