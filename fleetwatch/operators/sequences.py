"""Orders of subsystem faults that often come before a qualifying interruption.

An event's history is what the aircraft reported in the month before it. Frequent
orders are mined with MLlib's PrefixSpan, which grows them code by code and goes on
only with those that enough histories contain.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import KEY, LabelRule
from fleetwatch.operators.labels import QUALIFYING_EVENTS_SQL, qualifying_events


def fault_histories(interruptions: DataFrame, days: int = 30, rule: LabelRule = LabelRule()) -> DataFrame:
    """One row per aircraft and day with a qualifying event: ``history``, the codes of each earlier instant, in time order.

    The ``days`` days before the event count, not its own. Codes reported at the same instant
    stand together, each once. An event with nothing before it has an empty history.
    """
    events = qualifying_events(interruptions, rule).where(F.col("aircraftid").isNotNull()).select(*KEY).distinct()
    known = F.col("subsystem").isNotNull() & F.col("starttime").isNotNull()
    instants = interruptions.where(known).groupBy(F.col("aircraftregistration").alias("aircraftid"), "starttime").agg(
        F.collect_set("subsystem").alias("codes")
    )
    before = F.explode(F.sequence(F.date_sub("timeid", days), F.date_sub("timeid", 1)))
    reported = events.select(*KEY, before.alias("day")).join(
        instants.withColumn("day", F.to_date("starttime")), ["aircraftid", "day"]
    )
    histories = reported.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("starttime", "codes"))).alias("instants"))
    history = F.coalesce(F.col("instants.codes"), F.array().cast("array<array<string>>"))
    return events.join(histories, list(KEY), "left").select(*KEY, history.alias("history"))


def frequent_sequences(histories: DataFrame, one_in: int = 20, at_least: int = 2) -> DataFrame:
    """``sequence, events, share`` of each order of codes found in one in ``one_in`` histories, and in ``at_least``.

    Other codes may lie between those of a sequence, which may be of any length. Pass a
    stored table, as it is read several times.
    """
    total, longest = histories.agg(F.count(F.lit(1)), F.max(F.size("history"))).first()
    needed = max(at_least, -(-total // one_in))
    # Half an event below the least count, so that no rounding of the share can lose a sequence.
    miner = PrefixSpan(
        minSupport=min(1.0, (needed - 0.5) / max(total, 1)), maxPatternLength=max(longest or 0, 1), sequenceCol="history"
    )
    found = miner.findFrequentSequentialPatterns(histories.select("history"))
    # The miner also reports codes of one instant as a group; an order has one code at a time.
    ordered = (F.col("freq") >= needed) & F.forall("sequence", lambda codes: F.size(codes) == 1)
    return found.where(ordered).select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("events"), (F.col("freq") / F.lit(total)).alias("share")
    )


# DuckDB statement of the same result, listing every order that each history contains.
INTERRUPTION_SEQUENCES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT aircraftid, timeid FROM ({QUALIFYING_EVENTS_SQL}) WHERE aircraftid IS NOT NULL),
h AS (
  SELECT DISTINCT aircraftid, timeid, starttime, i.subsystem
  FROM e JOIN interruptions i ON i.aircraftregistration = aircraftid AND i.subsystem IS NOT NULL
    AND CAST(starttime AS DATE) BETWEEN timeid - 30 AND timeid - 1),
s AS (
  SELECT aircraftid, timeid, starttime, [subsystem] AS sequence FROM h
  UNION
  SELECT s.aircraftid, s.timeid, h.starttime, list_append(s.sequence, h.subsystem)
  FROM s JOIN h ON h.aircraftid = s.aircraftid AND h.timeid = s.timeid AND h.starttime > s.starttime),
c AS (SELECT sequence, count(DISTINCT (aircraftid, timeid)) AS events FROM s GROUP BY sequence)
SELECT sequence, events, events / (SELECT count(*) FROM e) AS share
FROM c WHERE events >= 2 AND events * 20 >= (SELECT count(*) FROM e)
"""
