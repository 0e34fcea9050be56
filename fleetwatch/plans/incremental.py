"""Keeping stored tables current as data arrives, without rebuilding them.

A run counts what each source holds per day of arrival and takes the days whose
rows are not those it took before. So nothing is lost that arrives late, also
on a day or at an instant already taken, and rows that were replaced or removed
are followed. Where nothing changed, a run changes nothing.

Sensor files are told apart by path, landing time and number of lines: they are
expected not to change once landed. The other tables are compared by all columns used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import KEY, LabelRule
from fleetwatch.operators.features import daily_sensor_sums_by, kpi_projection
from fleetwatch.operators.labels import horizon_expand, label_assign, qualifying_events
from fleetwatch.plans.prepare import TRAINING_COLUMNS
from fleetwatch.plans.storage import ArrivalLog, Arrivals, arrival_day, arrivals, arrived_on, month_of
from fleetwatch.streaming.sinks import latest_per_key

UTILIZATION_COLUMNS = (
    "aircraftid",
    "timeid",
    "flighthours",
    "flightcycles",
    "delays",
    "delayedminutes",
    "cancellations",
    "loaded_at",
)

# The arrival time of each source, and the columns that tell its rows apart.
ARRIVAL_COLUMNS = {
    "lines": ("landed_at", ("file_path", "landed_at")),
    "utilization": ("loaded_at", UTILIZATION_COLUMNS),
    "interruptions": ("reported_at", ("interruption_id", "aircraftregistration", "subsystem", "starttime", "kind", "reported_at")),
}

# Increments, and days taken again, after which the stored tables are merged into one.
COMPACT_AFTER = 12
COMPACT_REPLACED = 500


def latest_rows(rows: DataFrame, *extra: str) -> DataFrame:
    """One row per aircraft-day (and ``extra`` columns): the latest load, ties broken by the greatest figures (nulls lowest).

    ``max`` over a struct compares field by field with nulls lowest, so the
    whole choice is one aggregate per key and does not depend on the order
    or grouping of batches.
    """
    order = F.struct(
        "loaded_at", "flighthours", "flightcycles", "delays", "delayedminutes", "cancellations"
    )
    best = rows.groupBy(*extra, *KEY).agg(F.max(order).alias("_w"))
    return best.select(
        *extra,
        *KEY,
        "_w.flighthours",
        "_w.flightcycles",
        "_w.delays",
        "_w.delayedminutes",
        "_w.cancellations",
        "_w.loaded_at",
    )


def increments(log: ArrivalLog, now: dict[str, Arrivals], first_end: dt.date) -> list[dict[str, set[dt.date]]]:
    """The changed days of each source: those before ``first_end`` as one increment, and later ones as another."""
    changed = {source: log.changed(source, seen) for source, seen in now.items()}
    early = {source: {day for day in days if day < first_end} for source, days in changed.items()}
    late = {source: days - early[source] for source, days in changed.items()}
    return [days for days in (early, late) if any(days.values())]


def _seen(sources: dict[str, DataFrame]) -> dict[str, Arrivals]:
    return {source: arrivals(df, *ARRIVAL_COLUMNS[source]) for source, df in sources.items()}


def _needs_merging(log: ArrivalLog) -> bool:
    return len(log.state()["increments"]) > COMPACT_AFTER or max(map(len, log.state()["replaced"].values()), default=0) > COMPACT_REPLACED


class UtilizationUpsert:
    """Current utilization rows, one per aircraft-day.

    An increment stores its own best row per aircraft-day and day of arrival; the
    current table takes the best of them all. As the choice is a maximum, loads
    may be taken in any grouping and order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = ArrivalLog(spark, root)

    def apply(self, utilization: DataFrame, days: set[dt.date], now: Arrivals) -> None:
        """Take the rows that arrived on ``days``, in place of those taken from these days before."""
        number = self.log.next_number()
        rows = arrived_on(utilization, "loaded_at", days, now).select(*UTILIZATION_COLUMNS)
        self.log.write("utilization", number, latest_rows(rows.withColumn("arrived", arrival_day("loaded_at")), "arrived"))
        self.log.commit(self.log.after(number, {"utilization": days}, {"utilization": now}))

    def compact(self) -> None:
        """Merge the stored increments into one with the same current rows."""
        self.log.compact({"utilization": lambda rows: rows.drop("inc", "month")})

    def current(self) -> DataFrame | None:
        rows = self.log.read("utilization")
        return None if rows is None else latest_rows(rows)


class IncrementalTrainingSet:
    """The labelled training set, kept current by rebuilding changed aircraft-days.

    Every increment appends its own rows to four tables: per-day sensor
    sums, KPI rows and qualifying events (all at aircraft-day grain or
    smaller than the sensor feed), and the rebuilt training rows of the days
    it changed. An aircraft-day changes when it gains or loses sensor lines, a KPI
    row, or a covering event. The current training set holds, for each aircraft-day,
    the rows of the latest increment that rebuilt it; a day left without any is
    marked by a row that is not ``kept``. The tables are partitioned by month, and
    an increment reads only the months of the days it changed.
    """

    def __init__(self, spark: SparkSession, root: str, rule: LabelRule = LabelRule()):
        self.spark = spark
        self.rule = rule
        self.log = ArrivalLog(spark, root)

    def apply(self, sources: dict[str, DataFrame], days: dict[str, set[dt.date]], now: dict[str, Arrivals]) -> None:
        """Take what arrived on ``days`` from each source, in place of what was taken from these days before."""
        n = self.log.next_number()
        state = self.log.after(n, days, now)
        new = {}
        for source, df in sources.items():
            column, _ = ARRIVAL_COLUMNS[source]
            new[source] = arrived_on(df, column, days[source], now[source]).withColumn("arrived", arrival_day(column))
        written = {
            "lines": self.log.write("lines", n, daily_sensor_sums_by(new["lines"], "arrived")),
            "utilization": self.log.write("utilization", n, kpi_projection(new["utilization"], "arrived")),
            "interruptions": self.log.write("interruptions", n, qualifying_events(new["interruptions"], self.rule, "arrived")),
        }
        touched = []
        for source, rows in written.items():
            again = {day for day in days[source] if day.isoformat() in self.log.state()["taken"].get(source, {})}
            before = self.log.read(source) if again else None
            for part in (rows, before.where(F.col("arrived").isin(again)) if before is not None else None):
                if part is not None:
                    touched.append(horizon_expand(part, self.rule.horizon_days) if source == "interruptions" else part.select(*KEY))
        changed = touched[0]
        for keys in touched[1:]:
            changed = changed.unionByName(keys)
        changed = self.log.write("changed", n, changed.where(F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()).distinct())
        self.log.write("training", n, self._rebuilt(changed, state))
        self.log.commit(state)

    def _rebuilt(self, changed: DataFrame, state: dict) -> DataFrame:
        """The training rows of the changed aircraft-days, and a row that is not ``kept`` for those without any."""
        covering = F.explode(F.sequence("timeid", F.date_add("timeid", self.rule.horizon_days))).alias("day")
        month = month_of("timeid")
        event_months = changed.select("timeid").distinct().select(month, covering).select("month", month_of("day").alias("event_month")).distinct().collect()
        months = sorted({r.month for r in event_months})
        sums = self.log.read("lines", state, months).join(changed, list(KEY), "left_semi")
        daily = sums.groupBy(*KEY).agg(F.sum("values").alias("values"), F.sum("value_sum").alias("value_sum"))
        daily = daily.select(*KEY, F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")).alias("avg_sensor_val"))
        kpis = self.log.read("utilization", state, months).drop("inc", "month", "arrived").join(changed, list(KEY), "left_semi")
        events = self.log.read("interruptions", state, sorted({r.event_month for r in event_months})).select(*KEY)
        horizon = horizon_expand(events, self.rule.horizon_days).join(changed, list(KEY), "left_semi").distinct()
        rows = label_assign(kpis.join(daily, list(KEY)), horizon).select(*TRAINING_COLUMNS, F.lit(True).alias("kept"))
        return changed.join(rows, list(KEY), "left")

    def compact(self) -> None:
        """Merge the stored increments into one with the same training set."""
        sums = [F.sum(c).alias(c) for c in ("lines", "values", "value_sum")]
        self.log.compact(
            {
                "lines": lambda rows: rows.groupBy("arrived", *KEY).agg(*sums),
                "utilization": lambda rows: rows.drop("inc", "month"),
                "interruptions": lambda rows: rows.drop("inc", "month"),
                "training": lambda rows: latest_per_key(rows.drop("month"), KEY, "inc").where("kept"),
            }
        )

    def current(self) -> DataFrame | None:
        rows = self.log.read("training")
        if rows is None:
            return None
        return latest_per_key(rows, KEY, "inc").where("kept").select(*TRAINING_COLUMNS)


def refresh_training_set(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    first_end: dt.date,
    rule: LabelRule = LabelRule(),
) -> DataFrame | None:
    """Take everything that changed since the last run and return the stored training set.

    What arrived before ``first_end`` is one increment and the rest another, so a
    first run starts from the state at that day. The result is null as long as no
    source has had a row.
    """
    store = IncrementalTrainingSet(spark, root, rule)
    sources = {"lines": lines, "utilization": utilization, "interruptions": interruptions}
    now = _seen(sources)
    for days in increments(store.log, now, first_end):
        store.apply(sources, days, now)
    if _needs_merging(store.log):
        store.compact()
    return store.current()


def upsert_utilization(spark: SparkSession, root: str, utilization: DataFrame, first_end: dt.date) -> DataFrame | None:
    """Merge the utilization rows that changed since the last run into the current-row table."""
    store = UtilizationUpsert(spark, root)
    now = _seen({"utilization": utilization})
    for days in increments(store.log, now, first_end):
        store.apply(utilization, days["utilization"], now["utilization"])
    if _needs_merging(store.log):
        store.compact()
    return store.current()


# DuckDB statement of the current-row table.
UTILIZATION_UPSERT_LATEST_SQL = """
SELECT aircraftid, timeid, flighthours, flightcycles, delays, delayedminutes, cancellations, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY aircraftid, timeid
    ORDER BY loaded_at DESC NULLS LAST, flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST,
             delays DESC NULLS LAST, delayedminutes DESC NULLS LAST, cancellations DESC NULLS LAST) AS rn
  FROM utilization)
WHERE rn = 1
"""
