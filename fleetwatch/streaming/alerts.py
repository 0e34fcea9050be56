"""Risk alerts per aircraft, raised and cleared as scored days arrive.

A day is risky when the tree predicts maintenance on it. The third risky day in a row raises an
alert, and the seventh quiet day in a row clears it. Days without rows are quiet too, so an aircraft
that sends nothing more is cleared by a timer, once the days of other aircraft have gone far enough.

The state of an aircraft is four numbers. Alerts go to a keyed table that holds each of them once, also
when a micro-batch is repeated after a stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatch.streaming.sinks import KeyedTable, run_until_done

ALERT_KEY = ("aircraftid", "raised_on")
ALERT_SCHEMA = "aircraftid string, raised_on date, cleared_on date, risky_days bigint"
RISKY_TO_RAISE = 3
QUIET_TO_CLEAR = 7

DAY_MS = 86_400_000
# Last risky day, risky days in a row up to it, day of the open alert (or -1), and risky days since.
STATE_SCHEMA = "last bigint, run bigint, raised bigint, risky bigint"
NOTHING_YET = (-(10**6), 0, -1, 0)


def follow_days(state: tuple[int, int, int, int], risky: Iterable[int], today: int) -> tuple[tuple[int, int, int, int], list[tuple[int, int | None, int]]]:
    """Take an aircraft's new risky days, numbered from 1970, up to ``today``.

    Returns the new state and the alerts that were open or raised meanwhile, as day raised, day cleared
    (None while open) and risky days. Days up to the last risky one were taken before and change nothing.
    """
    last, run, raised, days = state
    alerts = []
    for day in [*sorted(d for d in set(risky) if d > last), None]:
        clears = last + QUIET_TO_CLEAR
        if raised >= 0 and (clears <= today if day is None else clears < day):
            alerts.append((raised, clears, days))
            raised, days = -1, 0
        if day is None:
            break
        run = run + 1 if day == last + 1 else 1
        last = day
        if raised < 0 and run >= RISKY_TO_RAISE:
            raised = day
        days += raised >= 0
    if raised >= 0:
        alerts.append((raised, None, days))
    return (last, run, raised, days), alerts


def _date(day: int | None) -> dt.date | None:
    return None if day is None else dt.date(1970, 1, 1) + dt.timedelta(days=day)


def _update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    risky, today = set(), state.getCurrentWatermarkMs() // DAY_MS
    if not state.hasTimedOut:
        for rows in batches:
            risky.update(rows.loc[rows["risky"], "day"].tolist())
            today = max(today, int(rows["day"].max()))
    now, alerts = follow_days(state.get if state.exists else NOTHING_YET, risky, today)
    state.update(now)
    if now[2] >= 0:
        # A timer goes off once the watermark has passed it, so it is set just before the day.
        state.setTimeoutTimestamp((now[0] + QUIET_TO_CLEAR) * DAY_MS - 1)
    if alerts:
        yield pd.DataFrame(
            [(key[0], _date(raised), _date(cleared), days) for raised, cleared, days in alerts],
            columns=["aircraftid", "raised_on", "cleared_on", "risky_days"],
        )


def start_risk_alerts(history_stream: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None):
    """Follow scored aircraft-days (``aircraftid, timeid, prediction``) that arrive in order of ``timeid``.

    A day may be spread over micro-batches. Rows of days before the latest one of earlier micro-batches are left out.
    """
    day = F.unix_date("timeid").cast("bigint")
    # Rows count as events of their day's end: those of the latest day are then never late.
    days = history_stream.select(
        "aircraftid", day.alias("day"), (F.col("prediction") != 0).alias("risky"), F.timestamp_seconds((day + 1) * 86_400).alias("day_end")
    ).withWatermark("day_end", "1 day")
    # Quiet days only move the watermark, which clears alerts. The second condition never holds: as it names the
    # watermark's column, Spark applies the filter after the watermark has seen all rows.
    risky = days.where(F.col("risky") | (F.col("day_end") < F.lit("0001-01-01").cast("timestamp")))
    alerts = risky.groupBy("aircraftid").applyInPandasWithState(
        _update, ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout
    )
    sink = KeyedTable(table_root, ALERT_KEY)
    return run_until_done(alerts.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint, trigger)


def risk_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """All alerts so far, one row each; ``cleared_on`` is null while an alert is open."""
    return KeyedTable(table_root, ALERT_KEY).current(spark).select("aircraftid", "raised_on", "cleared_on", "risky_days")
