"""Sensor channels by themselves, and how long aircraft go without interruptions.

The model uses one pooled mean over all channels. These jobs keep the channels
apart, to see whether a warning signal is lost by pooling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import KEY, LabelRule
from fleetwatch.functions.parsing import PARSED_LINES_SQL
from fleetwatch.operators.labels import QUALIFYING_EVENTS_SQL, qualifying_events
from fleetwatch.sources.sensors import accepted_lines, parse_sensor_lines

# Channel names as the sensor files write them.
CHANNELS = (
    "egt_margin_c",
    "n1_vib_ips",
    "n2_vib_ips",
    "oil_press_psi",
    "oil_temp_c",
    "fuel_flow_kgh",
    "hyd_press_a_psi",
    "hyd_press_b_psi",
    "bleed_temp_c",
    "cabin_dp_psi",
    "brake_temp_c",
    "apu_egt_c",
)


def sensor_channel_features(lines: DataFrame) -> DataFrame:
    """Per aircraft-day, the mean of each channel's readings and of all readings together."""
    parsed = parse_sensor_lines(accepted_lines(lines), keep=()).where(F.col("timeid").isNotNull())
    means = [F.avg(F.when(F.col("series") == c, F.col("value"))).alias(c) for c in CHANNELS]
    return parsed.groupBy(*KEY).agg(*means, F.avg("value").alias("avg_sensor_val"))


def channel_drift_before_interruption(
    lines: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Per channel and period, number, mean and spread of the readings.

    A reading's period is ``before`` in the days leading up to a qualifying
    event of its aircraft, ``event_day`` on the day of one, else ``other``; the
    first that fits applies. Readings are summed up per aircraft-day and
    channel before they meet the events.
    """
    parsed = parse_sensor_lines(accepted_lines(lines), keep=()).dropna(subset=["timeid", "series", "value"])
    daily = parsed.groupBy(*KEY, "series").agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v")
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(rule.horizon_days))).alias("ahead")
    days = qualifying_events(interruptions, rule).select(*KEY).distinct().select("aircraftid", "timeid", ahead)
    days = days.groupBy("aircraftid", F.date_sub("timeid", F.col("ahead")).alias("timeid")).agg(F.max("ahead").alias("ahead"))
    period = F.when(F.col("ahead") > 0, "before").when(F.col("ahead") == 0, "event_day").otherwise("other")
    placed = daily.join(days, list(KEY), "left").select("series", period.alias("period"), "n", "m", "v")
    # Deviations are taken from a value near the channel's readings, to keep digits.
    near = placed.groupBy("series").agg(F.avg("m").alias("near"))
    d = F.col("m") - F.col("near")
    sums = placed.join(near, "series").groupBy("series", "period", "near").agg(
        F.sum("n").alias("readings"), F.sum(F.col("n") * d).alias("s"), F.sum(F.col("n") * (F.col("v") + d * d)).alias("q")
    )
    n, shift = F.col("readings"), F.col("s") / F.col("readings")
    spread = F.sqrt(F.greatest(F.col("q") - n * shift * shift, F.lit(0.0)) / (n - 1))
    return sums.select("series", "period", "readings", (F.col("near") + shift).alias("mean"), F.when(n > 1, spread).alias("stddev"))


def interruption_survival_curve(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """The share of gaps between an aircraft's qualifying interruption days that last longer than so many days.

    An aircraft's last gap is cut off by the end of the log and counts as long
    as it could be watched (Kaplan-Meier). Gaps are counted per length first,
    so the running totals have one row per day at most.
    """
    end = interruptions.agg(F.max(F.to_date("starttime"))).first()[0]
    dates = qualifying_events(interruptions, rule).where(F.col("aircraftid").isNotNull()).select(*KEY).distinct()
    following = F.lead("timeid").over(Window.partitionBy("aircraftid").orderBy("timeid"))
    gaps = dates.withColumn("next", following).select(
        F.datediff(F.coalesce("next", F.lit(end).cast("date")), "timeid").alias("days"), F.col("next").isNotNull().alias("finished")
    )
    lengths = gaps.groupBy("days").agg(F.count("*").alias("gaps"), F.count_if("finished").alias("interruptions"))
    at_risk = F.sum("gaps").over(Window.orderBy(F.desc("days")))
    left = 1 - F.col("interruptions") / F.col("at_risk")
    risk = lengths.withColumn("at_risk", at_risk).where("interruptions > 0")
    survival = F.product(left).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risk.select("days", "at_risk", "interruptions", survival.alias("survival"))


# DuckDB statements of the same results.
SENSOR_CHANNEL_FEATURES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT aircraftid, timeid, {", ".join(f"avg(value) FILTER (series = '{c}') AS {c}" for c in CHANNELS)},
       avg(value) AS avg_sensor_val
FROM parsed WHERE timeid IS NOT NULL GROUP BY aircraftid, timeid
"""

CHANNEL_DRIFT_BEFORE_INTERRUPTION_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}), events AS ({QUALIFYING_EVENTS_SQL}),
marked AS (
  SELECT series, value, CASE
    WHEN EXISTS (SELECT 1 FROM events e WHERE e.aircraftid = p.aircraftid AND e.timeid BETWEEN p.timeid + 1 AND p.timeid + 7) THEN 'before'
    WHEN EXISTS (SELECT 1 FROM events e WHERE e.aircraftid = p.aircraftid AND e.timeid = p.timeid) THEN 'event_day'
    ELSE 'other' END AS period
  FROM parsed p WHERE timeid IS NOT NULL AND series IS NOT NULL AND value IS NOT NULL)
SELECT series, period, count(*) AS readings, avg(value) AS mean, stddev_samp(value) AS stddev
FROM marked GROUP BY series, period
"""

INTERRUPTION_SURVIVAL_CURVE_SQL = f"""
WITH days AS (SELECT DISTINCT aircraftid, timeid FROM ({QUALIFYING_EVENTS_SQL}) WHERE aircraftid IS NOT NULL),
following AS (SELECT timeid, lead(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) AS next FROM days),
gaps AS (
  SELECT CAST(coalesce(next, (SELECT max(CAST(starttime AS DATE)) FROM interruptions)) - timeid AS INTEGER) AS days,
         next IS NOT NULL AS finished
  FROM following),
ends AS (SELECT days, count(*) AS interruptions FROM gaps WHERE finished GROUP BY days),
risk AS (SELECT days, (SELECT count(*) FROM gaps g WHERE g.days >= e.days) AS at_risk, interruptions FROM ends e)
SELECT days, at_risk, interruptions,
       (SELECT product(1 - r.interruptions / r.at_risk) FROM risk r WHERE r.days <= risk.days) AS survival
FROM risk
"""
