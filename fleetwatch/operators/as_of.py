"""Features as they were known when a request was made.

Sensor lines and loads are reduced to one row per aircraft-day and arrival time
before anything is joined. A day is available from the moment its first line and
its first load had both arrived. The available days of an aircraft, a list no longer
than its calendar, meet the requests in an equi-join on the aircraft; all that follows
are equi-joins on the aircraft-day that was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import KEY
from fleetwatch.functions.parsing import PARSED_LINES_SQL, truncate_to_int
from fleetwatch.operators.features import daily_sensor_sums_by
from fleetwatch.plans.storage import write_table

ASKED = ("aircraftid", "asked_day", "requested_at")


def available_days(landings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Per aircraft, its days with sensor lines and KPIs, each with the time from which both were there."""
    sensed = landings.groupBy(*KEY).agg(F.min("landed_at").alias("_landed"))
    loaded = utilization.groupBy(*KEY).agg(F.min("loaded_at").alias("_loaded"))
    both = sensed.join(loaded, list(KEY)).select(*KEY, F.greatest("_landed", "_loaded").alias("available_at"))
    return both.groupBy("aircraftid").agg(F.collect_list(F.struct("timeid", "available_at")).alias("days"))


def features_as_of_request(requests: DataFrame, lines: DataFrame, utilization: DataFrame, folder: str) -> DataFrame:
    """Each request with the features of the latest day known by then, not after the day asked for.

    Only lines landed and KPI rows loaded at or before ``requested_at`` count. Of several
    loads of a day, the latest counts, then the greatest figures. Requests without such a day
    keep null features; those for the same aircraft, day and time are looked up once. The
    feed is read once and its sums per arrival are stored in ``folder``.
    """
    landed = daily_sensor_sums_by(lines, "landed_at").where(F.col("timeid").isNotNull() & F.col("landed_at").isNotNull())
    landings = write_table(landed.drop("lines"), f"{folder}/landings")
    loads = utilization.where(F.col("loaded_at").isNotNull())

    asked = requests.select("aircraftid", F.col("timeid").alias("asked_day"), "requested_at").distinct()
    known = F.filter("days", lambda d: (d["timeid"] <= F.col("asked_day")) & (d["available_at"] <= F.col("requested_at")))
    latest = F.array_max(F.transform(known, lambda d: d["timeid"]))
    found = asked.join(available_days(landings, loads), "aircraftid").select(*ASKED, latest.alias("timeid"))
    found = write_table(found.where(F.col("timeid").isNotNull()), f"{folder}/feature_days")

    sums = found.join(landings, list(KEY)).where(F.col("landed_at") <= F.col("requested_at")).groupBy(*ASKED).agg(
        F.sum("values").alias("_values"), F.sum("value_sum").alias("_sum")
    )
    best = F.max(F.struct("loaded_at", "flighthours", "flightcycles", "delays", "delayedminutes", "cancellations"))
    kpis = found.join(loads, list(KEY)).where(F.col("loaded_at") <= F.col("requested_at")).groupBy(*ASKED, "timeid").agg(best.alias("_kpi"))
    features = kpis.join(sums, list(ASKED)).select(
        *(F.col(c).alias(f"_{c}") for c in ASKED),
        F.col("timeid").alias("feature_day"),
        F.col("_kpi.flighthours").cast("double").alias("flighthours"),
        truncate_to_int("_kpi.flightcycles").alias("flightcycles"),
        truncate_to_int("_kpi.delays").alias("delays"),
        F.when(F.col("_values") > 0, F.col("_sum") / F.col("_values")).alias("avg_sensor_val"),
    )
    same = (F.col("aircraftid") == F.col("_aircraftid")) & (F.col("timeid") == F.col("_asked_day")) & (F.col("requested_at") == F.col("_requested_at"))
    return requests.join(features, same, "left").select(
        "request_id", *KEY, "requested_at", "feature_day", "flighthours", "flightcycles", "delays", "avg_sensor_val"
    )


# DuckDB statement of the same result, looking back from every request.
FEATURES_AS_OF_REQUEST_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
available AS (
  SELECT aircraftid, timeid, greatest(landed, loaded) AS available_at
  FROM (SELECT aircraftid, timeid, min(landed_at) AS landed FROM parsed GROUP BY 1, 2)
  JOIN (SELECT aircraftid, timeid, min(loaded_at) AS loaded FROM utilization GROUP BY 1, 2) USING (aircraftid, timeid)),
found AS (
  SELECT r.request_id, max(a.timeid) AS feature_day
  FROM scoring_requests r JOIN available a
    ON a.aircraftid = r.aircraftid AND a.timeid <= r.timeid AND a.available_at <= r.requested_at
  GROUP BY 1),
means AS (
  SELECT r.request_id, avg(p.value) AS avg_sensor_val
  FROM scoring_requests r JOIN found f USING (request_id)
  JOIN parsed p ON p.aircraftid = r.aircraftid AND p.timeid = f.feature_day AND p.landed_at <= r.requested_at
  GROUP BY 1),
kpis AS (
  SELECT r.request_id, u.flighthours, u.flightcycles, u.delays, row_number() OVER (
    PARTITION BY r.request_id
    ORDER BY u.loaded_at DESC, u.flighthours DESC NULLS LAST, u.flightcycles DESC NULLS LAST, u.delays DESC NULLS LAST,
             u.delayedminutes DESC NULLS LAST, u.cancellations DESC NULLS LAST) AS rn
  FROM scoring_requests r JOIN found f USING (request_id)
  JOIN utilization u ON u.aircraftid = r.aircraftid AND u.timeid = f.feature_day AND u.loaded_at <= r.requested_at)
SELECT r.request_id, r.aircraftid, r.timeid, r.requested_at, f.feature_day, k.flighthours,
       CAST(trunc(k.flightcycles) AS INTEGER) AS flightcycles, CAST(trunc(k.delays) AS INTEGER) AS delays, m.avg_sensor_val
FROM scoring_requests r
LEFT JOIN found f USING (request_id) LEFT JOIN means m USING (request_id)
LEFT JOIN (SELECT * FROM kpis WHERE rn = 1) k USING (request_id)
"""
