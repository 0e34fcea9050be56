"""How many interruptions are open at once, by a sweep over their starts and ends.

Each start adds one and each end takes one away. Running sums over the instants
give the open interruptions. The same sums per aircraft tell when an aircraft goes from
none to some and back, which counts every aircraft once however many events it has open.
Running sums are distributed, so neither the log nor one busy aircraft has to fit into a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.ranking import running_totals


def _micros(moment: str) -> Column:
    """A local time as whole microseconds: a number to cut ranges from, exact also as a double.

    It is put together from its parts, as no time zone may shift it.
    """
    minutes = F.unix_date(F.to_date(moment)).cast("long") * 1440 + F.hour(moment) * 60 + F.minute(moment)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), moment) * 1_000_000).cast("long")


def _moment(micros: str) -> Column:
    """The local time that :func:`_micros` was given."""
    seconds = F.make_dt_interval(secs=(F.col(micros).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + seconds


def concurrent_interruptions(interruptions: DataFrame) -> DataFrame:
    """``open_interruptions`` and ``open_aircraft`` from each instant at which an interruption starts or ends.

    An interruption without an end stays open for good. Those without a start, or that
    end no later than they start, do not count. Interruptions without a registration
    count as interruptions only.
    """
    counted = interruptions.where(F.col("starttime").isNotNull() & (F.col("endtime").isNull() | (F.col("endtime") > F.col("starttime"))))
    step = F.explode(F.array(F.struct(F.col("starttime").alias("at"), F.lit(1).alias("step")), F.struct(F.col("endtime").alias("at"), F.lit(-1).alias("step"))))
    steps = counted.select(F.col("aircraftregistration").alias("aircraft"), step.alias("s")).where("s.at is not null")
    by_aircraft = steps.groupBy("aircraft", _micros("s.at").alias("at")).agg(F.sum("s.step").alias("step"))

    known = running_totals(by_aircraft.where(F.col("aircraft").isNotNull()), "at", ["step"], ["aircraft"], descending=False)
    is_open, was_open = F.col("cum_step") > 0, F.col("cum_step") - F.col("step") > 0
    known = known.select("at", "step", (is_open.cast("int") - was_open.cast("int")).alias("aircraft_step"))
    unknown = by_aircraft.where(F.col("aircraft").isNull()).select("at", "step", F.lit(0).alias("aircraft_step"))
    instants = known.unionByName(unknown).groupBy("at").agg(F.sum("step").alias("step"), F.sum("aircraft_step").alias("aircraft_step"))
    totals = running_totals(instants, "at", ["step", "aircraft_step"], descending=False)
    return totals.select(
        _moment("at").alias("changed_at"),
        F.col("cum_step").alias("open_interruptions"),
        F.col("cum_aircraft_step").alias("open_aircraft"),
    )


# DuckDB statement of the same result, looking at every interruption from every instant.
CONCURRENT_INTERRUPTIONS_SQL = """
WITH c AS (SELECT * FROM interruptions WHERE starttime IS NOT NULL AND (endtime IS NULL OR endtime > starttime)),
i AS (SELECT starttime AS changed_at FROM c UNION SELECT endtime FROM c WHERE endtime IS NOT NULL)
SELECT i.changed_at, count(c.starttime) AS open_interruptions, count(DISTINCT c.aircraftregistration) AS open_aircraft
FROM i LEFT JOIN c ON c.starttime <= i.changed_at AND (c.endtime IS NULL OR c.endtime > i.changed_at)
GROUP BY i.changed_at
"""
