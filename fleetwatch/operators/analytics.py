"""Reports over the training set, the interruption log and the KPIs.

Per-aircraft windows (episodes, runs, rolling sums, next-event distances)
always run on rows already reduced to one per aircraft-day or per event,
never on raw sensor lines, so a hot aircraft brings at most one row per day
of the time span into its task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import FEATURES, KEY, NEGATIVE_LABEL, POSITIVE_LABEL, LabelRule
from fleetwatch.functions.keys import month_text
from fleetwatch.functions.parsing import truncate_to_int
from fleetwatch.functions.parsing import PARSED_LINES_SQL, validate_day_text
from fleetwatch.operators.features import (
    AIRCRAFT_DAY_FEATURES_SQL,
    DAILY_SENSOR_AVG_SQL,
    sensor_projection,
)
from fleetwatch.operators.labels import QUALIFYING_EVENTS_SQL, label_encode, qualifying_events
from fleetwatch.plans.prepare import TRAINING_SET_SQL
from fleetwatch.sources.sensors import accepted_lines, parse_sensor_lines

def _positive():
    return F.col("label") == F.lit(POSITIVE_LABEL)


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def label_rate_by_aircraft(training: DataFrame) -> DataFrame:
    """Rows, positives and positive share per aircraft."""
    return (
        training.groupBy("aircraftid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_positive()).alias("positives"))
        .withColumn("positive_rate", _rate("positives", "rows"))
    )


def label_rate_by_month(training: DataFrame) -> DataFrame:
    """Rows, positives, positive share and distinct aircraft per calendar month."""
    return (
        training.groupBy(month_text("timeid").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_positive()).alias("positives"),
            F.count_distinct("aircraftid").alias("aircraft"),
        )
        .select("month", "rows", "positives", _rate("positives", "rows").alias("positive_rate"), "aircraft")
    )


def interruption_counts(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Events and delay minutes by subsystem, kind and start month, as recorded."""
    qualifying = (F.col("subsystem") == F.lit(rule.subsystem)) & F.col("kind").isin(list(rule.kinds))
    return (
        interruptions.groupBy("subsystem", "kind", month_text("starttime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.col("delay_minutes").cast("bigint")).alias("delay_minutes"),
        )
        .withColumn("qualifying", F.coalesce(qualifying, F.lit(False)))
    )


def top_interruption_aircraft(interruptions: DataFrame, n: int = 10, rule: LabelRule = LabelRule()) -> DataFrame:
    """The ``n`` aircraft with the most qualifying events, ranked.

    Ties break by registration in code-point order. The top ``n`` comes from
    a per-partition take-ordered, so only ``n`` rows per partition meet;
    the final rank runs over those ``n`` rows.
    """
    counts = (
        qualifying_events(interruptions, rule)
        .where(F.col("aircraftid").isNotNull())
        .groupBy("aircraftid")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counts.orderBy(F.col("events").desc(), F.col("aircraftid").asc()).limit(n)
    order = Window.orderBy(F.col("events").desc(), F.col("aircraftid").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "aircraftid", "events")


def days_to_next_event(training: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Per training row: days to the aircraft's first qualifying event on or after its day.

    Distinct training days and distinct event days of each aircraft are
    merged into one day-ordered sequence; a reverse running minimum gives
    the next event day. The result joins back to the training rows on the
    key, so repeated rows each get the distance.
    """
    days = training.select(*KEY).distinct().select(*KEY, F.lit(None).cast("date").alias("event_day"))
    events = (
        qualifying_events(interruptions, rule)
        .where(F.col("aircraftid").isNotNull())
        .select(*KEY)
        .distinct()
        .select(*KEY, F.col("timeid").alias("event_day"))
    )
    ahead = (
        Window.partitionBy("aircraftid")
        .orderBy(F.col("timeid").asc(), F.col("event_day").asc_nulls_first())
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    nxt = (
        days.unionByName(events)
        .withColumn("next_event", F.min("event_day").over(ahead))
        .where(F.col("event_day").isNull())
        .select(*KEY, F.datediff("next_event", "timeid").alias("days_to_event"))
    )
    return training.join(nxt, list(KEY), "left")


def days_to_next_interruption(training: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Training rows with ``days_to_event``: a survival-style target (null when no later event)."""
    return days_to_next_event(training, interruptions, rule).select(
        "aircraftid", "timeid", "label", F.col("days_to_event").cast("int").alias("days_to_event")
    )


def horizon_sensitivity(
    training: DataFrame, interruptions: DataFrame, max_horizon: int = 14, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Positive rows for each look-ahead horizon from 0 to ``max_horizon`` days.

    The distance to the next event is computed once per row and reduced to
    at most ``max_horizon + 2`` distinct values before the horizons are
    expanded, so the expansion never touches the training rows.
    """
    capped = F.least(F.coalesce(F.col("days_to_event"), F.lit(max_horizon + 1)), F.lit(max_horizon + 1))
    dist = (
        days_to_next_event(training, interruptions, rule)
        .groupBy(capped.alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        dist.select(F.explode(F.sequence(F.lit(0), F.lit(max_horizon))).alias("horizon_days"), "d", "n")
        .groupBy("horizon_days")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("d") <= F.col("horizon_days"), F.col("n")).otherwise(F.lit(0))).alias("positives"),
        )
        .select(F.col("horizon_days").cast("int"), F.col("rows").cast("bigint"), F.col("positives").cast("bigint"))
    )


def censored_label_days(training: DataFrame, interruptions: DataFrame, horizon: int = LabelRule.horizon_days) -> DataFrame:
    """Rows whose horizon runs past the end of the interruption log, against the rest.

    The log end is a scalar subquery, evaluated once and inlined, so no
    join or single-partition step is needed.
    """
    log_end = interruptions.select(F.max(F.to_date("starttime"))).scalar()
    flagged = training.select(
        (F.date_add(F.col("timeid"), horizon) > log_end).alias("censored"), _positive().alias("positive")
    )
    counts = flagged.groupBy("censored").agg(F.count(F.lit(1)).alias("rows"), F.count_if("positive").alias("positives"))
    both = flagged.sparkSession.createDataFrame([(True,), (False,)], "censored boolean")
    return both.join(counts, "censored", "left").select(
        "censored",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        _rate("positives", "rows").alias("positive_rate"),
    )


def interruption_episodes(interruptions: DataFrame, gap_days: int = 7, rule: LabelRule = LabelRule()) -> DataFrame:
    """Chains of qualifying events, each within ``gap_days`` of the one before.

    Events are counted per day first, so the windows hold one row per aircraft-day.
    """
    events = qualifying_events(interruptions, rule).where(F.col("aircraftid").isNotNull())
    days = events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("events"))
    by_day = Window.partitionBy("aircraftid").orderBy("timeid")
    starts = days.withColumn(
        "new_episode",
        F.coalesce((F.datediff("timeid", F.lag("timeid").over(by_day)) > gap_days).cast("int"), F.lit(1)),
    )
    numbered = starts.withColumn(
        "episode", F.sum("new_episode").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("aircraftid", "episode").agg(
        F.min("timeid").alias("episode_start"),
        F.max("timeid").alias("episode_end"),
        F.sum("events").alias("events"),
    ).drop("episode")


def positive_runs(training: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days labelled Maintenance, per aircraft (gaps and islands)."""
    days = training.where(_positive()).select(*KEY).distinct()
    by_day = Window.partitionBy("aircraftid").orderBy("timeid")
    island = F.unix_date("timeid") - F.row_number().over(by_day)
    return (
        days.withColumn("island", island)
        .groupBy("aircraftid", "island")
        .agg(F.min("timeid").alias("run_start"), F.max("timeid").alias("run_end"))
        .select(
            "aircraftid",
            "run_start",
            "run_end",
            (F.datediff("run_end", "run_start") + 1).cast("int").alias("days"),
        )
    )


def mean_days_between_interruptions(interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Mean gap between distinct qualifying event days, for aircraft with two or more."""
    return (
        qualifying_events(interruptions, rule)
        .where(F.col("aircraftid").isNotNull())
        .groupBy("aircraftid")
        .agg(
            F.count_distinct("timeid").alias("event_days"),
            F.min("timeid").alias("first"),
            F.max("timeid").alias("last"),
        )
        .where(F.col("event_days") >= 2)
        .select(
            "aircraftid",
            "event_days",
            (F.datediff("last", "first") / (F.col("event_days") - 1)).alias("mean_gap_days"),
        )
    )


def fleet_daily_summary(utilization: DataFrame) -> DataFrame:
    """Fleet totals per day straight from the warehouse rows, repeats included."""
    return utilization.groupBy("timeid").agg(
        F.count_distinct("aircraftid").alias("aircraft"),
        F.sum("flighthours").alias("flighthours"),
        F.sum("flightcycles").cast("decimal(20,1)").alias("flightcycles"),
        F.sum("delays").cast("decimal(20,1)").alias("delays"),
    )


def aircraft_monthly_utilization(utilization: DataFrame) -> DataFrame:
    """Monthly hours, integer cycles and delays, and hours per cycle, per aircraft."""
    return (
        utilization.groupBy("aircraftid", month_text("timeid").alias("month"))
        .agg(
            F.count_distinct("timeid").alias("days"),
            F.sum("flighthours").alias("flighthours"),
            F.sum(truncate_to_int("flightcycles").cast("bigint")).alias("flightcycles"),
            F.sum(truncate_to_int("delays").cast("bigint")).alias("delays"),
        )
        .withColumn(
            "hours_per_cycle",
            F.when(F.col("flightcycles") != 0, F.col("flighthours") / F.col("flightcycles")),
        )
    )


def sensor_series_daily_stats(lines: DataFrame) -> DataFrame:
    """Line count, readable values, mean, min and max per aircraft, day and channel."""
    return (
        parse_sensor_lines(accepted_lines(lines), keep=())
        .where(F.col("timeid").isNotNull())
        .groupBy(*KEY, "series")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("value").alias("values"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def sensor_rolling_mean_7d(lines: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of pooled readings per aircraft-day.

    Lines are first reduced to per-day sums and counts, then a range window
    over the day number adds up the ``days`` calendar days ending on each
    day; missing days are simply absent.
    """
    daily = (
        sensor_projection(lines)
        .where(F.col("timeid").isNotNull())
        .groupBy(*KEY)
        .agg(F.count("value").alias("n"), F.sum("value").alias("s"))
    )
    trailing = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid")).rangeBetween(-(days - 1), 0)
    return daily.select(
        *KEY,
        F.sum("n").over(trailing).alias("readings_7d"),
        F.sum("s").over(trailing).alias("s_7d"),
    ).select(*KEY, "readings_7d", F.when(F.col("readings_7d") > 0, F.col("s_7d") / F.col("readings_7d")).alias("mean_7d"))


def kpi_rolling_sums_7d(utilization: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums of hours, integer cycles and integer delays per aircraft-day."""
    daily = utilization.groupBy(*KEY).agg(
        F.sum("flighthours").alias("h"),
        F.sum(truncate_to_int("flightcycles").cast("bigint")).alias("c"),
        F.sum(truncate_to_int("delays").cast("bigint")).alias("d"),
    )
    trailing = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid")).rangeBetween(-(days - 1), 0)
    return daily.select(
        *KEY,
        F.sum("h").over(trailing).alias("hours_7d"),
        F.sum("c").over(trailing).alias("cycles_7d"),
        F.sum("d").over(trailing).alias("delays_7d"),
    )


def sensor_day_zscore_anomalies(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Aircraft-days whose mean lies more than ``threshold`` population deviations from the aircraft's level.

    ``daily`` is the daily-mean table. The per-aircraft level is one row per
    aircraft, joined back on the aircraft id.
    """
    valid = daily.where(F.col("timeid").isNotNull() & F.col("avg_sensor_val").isNotNull())
    level = valid.groupBy("aircraftid").agg(
        F.avg("avg_sensor_val").alias("mu"), F.stddev_pop("avg_sensor_val").alias("sigma")
    )
    z = (F.col("avg_sensor_val") - F.col("mu")) / F.col("sigma")
    return (
        valid.join(level, "aircraftid")
        .where((F.col("sigma") > 0) & (F.abs(F.col("avg_sensor_val") - F.col("mu")) > threshold * F.col("sigma")))
        .select(*KEY, "avg_sensor_val", z.alias("z"))
    )


def _feature_long(training: DataFrame) -> DataFrame:
    """One row per (training row, feature) with the feature as a double."""
    pairs = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in FEATURES)
    return training.selectExpr("label", f"stack({len(FEATURES)}, {pairs}) AS (feature, x)")


def feature_summary_by_label(training: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of each feature for each label."""
    return (
        _feature_long(training)
        .where(F.col("x").isNotNull())
        .groupBy("label", "feature")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"))
        .withColumn("stddev", F.when(F.col("rows") >= 2, F.col("stddev")))
    )


def feature_label_correlation(training: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the 0/1 label, null under zero variance."""
    long = _feature_long(training).where(F.col("x").isNotNull()).withColumn("y", label_encode().cast("double"))
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(
            (F.stddev_pop("x") > 0) & (F.stddev_pop("y") > 0), F.corr("x", "y")
        ).alias("correlation"),
    )


def landing_lag_report(lines: DataFrame) -> DataFrame:
    """Lines per landing day by how many days after their reading day they landed."""
    parsed = parse_sensor_lines(accepted_lines(lines), keep=("landed_at",)).where(F.col("timeid").isNotNull())
    lag = F.datediff(F.to_date("landed_at"), F.col("timeid"))
    bucket = (
        F.when(lag < 0, F.lit("negative"))
        .when(lag == 0, F.lit("0"))
        .when(lag == 1, F.lit("1"))
        .when(lag <= 7, F.lit("2-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit("over_30"))
    )
    return parsed.groupBy(F.to_date("landed_at").alias("landing_day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def late_label_flips(training: DataFrame, interruptions: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Training rows whose label differs when only timely-reported events count.

    An event counts for day ``d`` early when it was reported before midnight
    at the start of ``d + h + 1``. Both labels come from the same expansion
    of events to the days they cover.
    """
    events = interruptions.where(
        F.col("starttime").isNotNull()
        & (F.col("subsystem") == F.lit(rule.subsystem))
        & F.col("kind").isin(list(rule.kinds))
    ).select(
        F.col("aircraftregistration").alias("aircraftid"), F.to_date("starttime").alias("timeid"), "reported_at"
    )
    covered = events.select(
        "aircraftid",
        "reported_at",
        F.explode(F.sequence(F.date_sub("timeid", rule.horizon_days), F.col("timeid"))).alias("timeid"),
    )
    known = F.col("reported_at") < F.date_add(F.col("timeid"), rule.horizon_days + 1).cast("timestamp_ntz")
    early = covered.groupBy(*KEY).agg(F.bool_or(known).alias("early_covered"))
    early_label = F.when(F.coalesce(F.col("early_covered"), F.lit(False)), F.lit(POSITIVE_LABEL)).otherwise(
        F.lit(NEGATIVE_LABEL)
    )
    return (
        training.join(early, list(KEY), "left")
        .select("aircraftid", "timeid", "label", early_label.alias("early_label"))
        .where(F.col("label") != F.col("early_label"))
    )


def sensor_day_readings(lines: DataFrame, day_text: str) -> DataFrame:
    """Readings of accepted files on one day, the day given as typed text.

    A readable day starts with the typed text, so a prefix test on the raw
    field goes to the scan first; the full parse then decides.
    """
    day = validate_day_text(day_text)
    candidates = accepted_lines(lines).where(F.col("date").startswith(day_text))
    return (
        parse_sensor_lines(candidates, keep=())
        .where(F.col("timeid") == F.lit(day))
        .select("aircraftid", "timeid", "series", "value")
    )



# DuckDB statements of the reports.
_TRAINING = f"({TRAINING_SET_SQL})"
_QUALIFYING = f"({QUALIFYING_EVENTS_SQL})"

LABEL_RATE_BY_AIRCRAFT_SQL = f"""
SELECT aircraftid, count(*) AS rows, count(*) FILTER (WHERE label = 'Maintenance') AS positives,
       count(*) FILTER (WHERE label = 'Maintenance') / count(*) AS positive_rate
FROM {_TRAINING} GROUP BY aircraftid
"""

LABEL_RATE_BY_MONTH_SQL = f"""
SELECT strftime(timeid, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE label = 'Maintenance') AS positives,
       count(*) FILTER (WHERE label = 'Maintenance') / count(*) AS positive_rate,
       count(DISTINCT aircraftid) AS aircraft
FROM {_TRAINING} GROUP BY 1
"""

INTERRUPTION_COUNTS_SQL = """
SELECT subsystem, kind, strftime(starttime, '%Y-%m') AS month, count(*) AS events,
       CAST(sum(delay_minutes) AS BIGINT) AS delay_minutes,
       coalesce(subsystem = '3453' AND kind IN ('Safety', 'Delay', 'AircraftOnGround'), false) AS qualifying
FROM interruptions GROUP BY 1, 2, 3
"""

TOP_INTERRUPTION_AIRCRAFT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, aircraftid ASC) AS INTEGER) AS rank,
         aircraftid, count(*) AS events
  FROM {_QUALIFYING} WHERE aircraftid IS NOT NULL GROUP BY aircraftid)
WHERE rank <= 10
"""

HORIZON_SENSITIVITY_SQL = f"""
SELECT CAST(h AS INTEGER) AS horizon_days, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM {_QUALIFYING} q
         WHERE q.aircraftid = f.aircraftid AND q.timeid BETWEEN f.timeid AND f.timeid + CAST(h AS INTEGER))) AS positives
FROM ({AIRCRAFT_DAY_FEATURES_SQL}) f, range(0, 15) AS r(h)
GROUP BY h
"""

DAYS_TO_NEXT_INTERRUPTION_SQL = f"""
SELECT t.aircraftid, t.timeid, t.label,
       CAST((SELECT min(q.timeid) FROM {_QUALIFYING} q
             WHERE q.aircraftid = t.aircraftid AND q.timeid >= t.timeid) - t.timeid AS INTEGER) AS days_to_event
FROM {_TRAINING} t
"""

CENSORED_LABEL_DAYS_SQL = f"""
WITH e AS (SELECT max(CAST(starttime AS DATE)) AS log_end FROM interruptions),
c AS (SELECT t.timeid + 7 > e.log_end AS censored, t.label FROM {_TRAINING} t, e),
g AS (SELECT censored, count(*) AS rows, count(*) FILTER (WHERE label = 'Maintenance') AS positives
      FROM c GROUP BY censored)
SELECT v.censored, coalesce(g.rows, 0) AS rows, coalesce(g.positives, 0) AS positives,
       CASE WHEN g.rows > 0 THEN g.positives / g.rows END AS positive_rate
FROM (VALUES (true), (false)) AS v(censored) LEFT JOIN g ON g.censored = v.censored
"""

INTERRUPTION_EPISODES_SQL = f"""
WITH q AS (SELECT aircraftid, timeid FROM {_QUALIFYING} WHERE aircraftid IS NOT NULL),
s AS (SELECT *, CASE WHEN timeid - lag(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) <= 7 THEN 0 ELSE 1 END AS new_ep
      FROM q),
n AS (SELECT *, sum(new_ep) OVER (PARTITION BY aircraftid ORDER BY timeid ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT aircraftid, min(timeid) AS episode_start, max(timeid) AS episode_end, count(*) AS events
FROM n GROUP BY aircraftid, ep
"""

POSITIVE_RUNS_SQL = f"""
WITH d AS (SELECT DISTINCT aircraftid, timeid FROM {_TRAINING} WHERE label = 'Maintenance'),
i AS (SELECT *, date_diff('day', DATE '1970-01-01', timeid)
                 - row_number() OVER (PARTITION BY aircraftid ORDER BY timeid) AS island FROM d)
SELECT aircraftid, min(timeid) AS run_start, max(timeid) AS run_end,
       CAST(max(timeid) - min(timeid) + 1 AS INTEGER) AS days
FROM i GROUP BY aircraftid, island
"""

MEAN_DAYS_BETWEEN_INTERRUPTIONS_SQL = f"""
SELECT aircraftid, count(DISTINCT timeid) AS event_days,
       (max(timeid) - min(timeid)) / (count(DISTINCT timeid) - 1) AS mean_gap_days
FROM {_QUALIFYING} WHERE aircraftid IS NOT NULL
GROUP BY aircraftid HAVING count(DISTINCT timeid) >= 2
"""

FLEET_DAILY_SUMMARY_SQL = """
SELECT timeid, count(DISTINCT aircraftid) AS aircraft, sum(flighthours) AS flighthours,
       CAST(sum(flightcycles) AS DECIMAL(20, 1)) AS flightcycles, CAST(sum(delays) AS DECIMAL(20, 1)) AS delays
FROM utilization GROUP BY timeid
"""

AIRCRAFT_MONTHLY_UTILIZATION_SQL = """
WITH g AS (
  SELECT aircraftid, strftime(timeid, '%Y-%m') AS month, count(DISTINCT timeid) AS days,
         sum(flighthours) AS flighthours,
         CAST(sum(CAST(trunc(flightcycles) AS BIGINT)) AS BIGINT) AS flightcycles,
         CAST(sum(CAST(trunc(delays) AS BIGINT)) AS BIGINT) AS delays
  FROM utilization GROUP BY 1, 2)
SELECT *, CASE WHEN flightcycles <> 0 THEN flighthours / flightcycles END AS hours_per_cycle FROM g
"""

SENSOR_SERIES_DAILY_STATS_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT aircraftid, timeid, series, count(*) AS lines, count(value) AS "values",
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM parsed WHERE timeid IS NOT NULL GROUP BY aircraftid, timeid, series
"""

SENSOR_ROLLING_MEAN_7D_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
d AS (SELECT aircraftid, timeid, count(value) AS n, sum(value) AS s FROM parsed
      WHERE timeid IS NOT NULL GROUP BY 1, 2)
SELECT a.aircraftid, a.timeid, CAST(sum(b.n) AS BIGINT) AS readings_7d,
       CASE WHEN sum(b.n) > 0 THEN sum(b.s) / sum(b.n) END AS mean_7d
FROM d a JOIN d b ON b.aircraftid = a.aircraftid AND b.timeid BETWEEN a.timeid - 6 AND a.timeid
GROUP BY a.aircraftid, a.timeid
"""

KPI_ROLLING_SUMS_7D_SQL = """
WITH k AS (SELECT DISTINCT aircraftid, timeid FROM utilization)
SELECT k.aircraftid, k.timeid, sum(u.flighthours) AS hours_7d,
       CAST(sum(CAST(trunc(u.flightcycles) AS BIGINT)) AS BIGINT) AS cycles_7d,
       CAST(sum(CAST(trunc(u.delays) AS BIGINT)) AS BIGINT) AS delays_7d
FROM k JOIN utilization u ON u.aircraftid = k.aircraftid AND u.timeid BETWEEN k.timeid - 6 AND k.timeid
GROUP BY k.aircraftid, k.timeid
"""

SENSOR_DAY_ZSCORE_ANOMALIES_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SENSOR_AVG_SQL}) WHERE timeid IS NOT NULL AND avg_sensor_val IS NOT NULL),
l AS (SELECT aircraftid, avg(avg_sensor_val) AS mu, stddev_pop(avg_sensor_val) AS sigma FROM d GROUP BY aircraftid)
SELECT d.aircraftid, d.timeid, d.avg_sensor_val, (d.avg_sensor_val - l.mu) / l.sigma AS z
FROM d JOIN l USING (aircraftid)
WHERE l.sigma > 0 AND abs(d.avg_sensor_val - l.mu) > 3 * l.sigma
"""

_LONG = f"""
WITH t AS {_TRAINING}
SELECT label, 'flighthours' AS feature, CAST(flighthours AS DOUBLE) AS x FROM t
UNION ALL SELECT label, 'flightcycles', CAST(flightcycles AS DOUBLE) FROM t
UNION ALL SELECT label, 'delays', CAST(delays AS DOUBLE) FROM t
UNION ALL SELECT label, 'avg_sensor_val', avg_sensor_val FROM t
"""

FEATURE_SUMMARY_BY_LABEL_SQL = f"""
SELECT label, feature, count(*) AS rows, avg(x) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(x) END AS stddev
FROM ({_LONG}) WHERE x IS NOT NULL GROUP BY label, feature
"""

FEATURE_LABEL_CORRELATION_SQL = f"""
WITH l AS (SELECT feature, x, CASE WHEN label = 'Maintenance' THEN 1.0 ELSE 0.0 END AS y
           FROM ({_LONG}) WHERE x IS NOT NULL)
SELECT feature, count(*) AS rows,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM l GROUP BY feature
"""

LANDING_LAG_REPORT_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
l AS (SELECT CAST(landed_at AS DATE) AS landing_day,
             date_diff('day', timeid, CAST(landed_at AS DATE)) AS lag FROM parsed WHERE timeid IS NOT NULL)
SELECT landing_day,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
            WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE 'over_30' END AS bucket,
       count(*) AS lines
FROM l GROUP BY 1, 2
"""

LATE_LABEL_FLIPS_SQL = f"""
WITH t AS {_TRAINING},
e AS (
  SELECT t.aircraftid, t.timeid, t.label,
         CASE WHEN EXISTS (
           SELECT 1 FROM interruptions i
           WHERE i.aircraftregistration = t.aircraftid AND i.subsystem = '3453'
             AND i.kind IN ('Safety', 'Delay', 'AircraftOnGround') AND i.starttime IS NOT NULL
             AND CAST(i.starttime AS DATE) BETWEEN t.timeid AND t.timeid + 7
             AND i.reported_at < CAST(t.timeid + 8 AS TIMESTAMP)
         ) THEN 'Maintenance' ELSE 'NonMaintenance' END AS early_label
  FROM t)
SELECT * FROM e WHERE label <> early_label
"""

SENSOR_DAY_READINGS_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT aircraftid, timeid, series, value FROM parsed WHERE timeid = DATE '2024-06-14'
"""
