"""Jobs that follow time: flights, open interruptions, and features as known at a request."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.as_of import features_as_of_request
from fleetwatch.operators.flights import sensor_flights
from fleetwatch.operators.workload import concurrent_interruptions
from fleetwatch.streaming.flights import current_flights, start_flights
from tests.conftest import data_dir

LINES = "file_path string, landed_at timestamp_ntz, date string, series string, value string"


def _at(minutes, seconds=0):
    return dt.datetime(2024, 3, 31, 0, 0) + dt.timedelta(minutes=minutes, seconds=seconds)


def _line(aircraft, at, value="1", landed=dt.datetime(2024, 4, 2)):
    return (f"landing/fdr-1-{aircraft}.csv", landed, at if isinstance(at, str) else at.strftime("%Y-%m-%d %H:%M:%S"), "egt", value)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_flights_equal_a_plain_loop(spark, scratch_dir, zone):
    """Readings around midnight and a change of the clocks; a pause of exactly an hour does not end a flight."""
    rng = random.Random(4)
    times = {"QA-AAA": [_at(0), _at(60), _at(120, 1), _at(1380), _at(1439), _at(1499)]}
    times["QB-BBB"] = [_at(rng.choice([59, 60, 61]) * i + rng.randrange(40) * (i % 3), rng.randrange(60)) for i in range(300)]
    lines = [_line(a, t, rng.choice(["1.5", "2", "ERR"])) for a, ts in times.items() for t in ts for _ in range(rng.choice([1, 1, 3]))]
    expected = []
    for aircraft in times:
        rows = sorted((t, v) for p, _, t, _, v in lines if aircraft in p)
        flights = []
        for t, v in rows:
            if not flights or dt.datetime.fromisoformat(t) - dt.datetime.fromisoformat(flights[-1][-1][0]) > dt.timedelta(hours=1):
                flights.append([])
            flights[-1].append((t, v))
        for flight in flights:
            values = [float(v) for _, v in flight if v != "ERR"]
            mean = round(sum(values) / len(values), 9) if values else None
            expected.append((aircraft, *(dt.datetime.fromisoformat(flight[i][0]) for i in (0, -1)), len(flight), mean))
    lines += [_line("QA-AAA", "2024-03-31"), _line("QA-AAA", "2024-03-31 25:00:00"), ("x.tmp", None, "2024-03-31 10:00:00", None, "1")]
    table = spark.createDataFrame(rng.sample(lines, len(lines)), LINES).repartition(5)

    def rows(df):
        return sorted((r.aircraftid, r.flight_start, r.flight_end, r.readings, None if r.avg_sensor_val is None else round(r.avg_sensor_val, 9)) for r in df.collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(sensor_flights(table)) == sorted(expected)
        for part in range(3):
            table.where(F.pmod(F.xxhash64("date"), F.lit(3)) == part).write.mode("append").parquet(f"{scratch_dir}/landing")
            start_flights(spark.readStream.schema(LINES).parquet(f"{scratch_dir}/landing"), f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
        assert rows(current_flights(spark, f"{scratch_dir}/table")) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_open_interruptions_equal_all_pairs(spark):
    rng = random.Random(9)
    events = []
    for _ in range(300):
        start = _at(rng.randrange(2_000)) + dt.timedelta(microseconds=rng.randrange(3)) if rng.random() < 0.95 else None
        end = start + dt.timedelta(minutes=rng.randrange(-5, 400)) if start and rng.random() < 0.9 else None
        events.append((rng.choice(["QA-AAA", "QA-AAA", "QB-BBB", "QC-CCC", None]), start, end))
    table = spark.createDataFrame(events, "aircraftregistration string, starttime timestamp_ntz, endtime timestamp_ntz").repartition(4)
    counted = [(a, s, e) for a, s, e in events if s and (e is None or e > s)]
    expected = set()
    for t in {s for _, s, _ in counted} | {e for _, _, e in counted if e}:
        still_open = [a for a, s, e in counted if s <= t and (e is None or e > t)]
        expected.add((t, len(still_open), len({a for a in still_open if a})))
    found = concurrent_interruptions(table).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert concurrent_interruptions(table.limit(0)).count() == 0


def test_later_arrivals_change_no_earlier_request(spark, scratch_dir):
    d = data_dir("sf0.001")
    lines, util, requests = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("sensor_readings", "utilization", "scoring_requests"))
    moment = F.lit(dt.datetime(2024, 8, 1)).cast("timestamp_ntz")
    early = requests.where(F.col("requested_at") <= moment)
    known = features_as_of_request(early, lines.where(F.col("landed_at") <= moment), util.where(F.col("loaded_at") <= moment), f"{scratch_dir}/a")
    whole = features_as_of_request(requests, lines, util, f"{scratch_dir}/b").where(F.col("requested_at") <= moment)
    known, whole = (sorted(map(tuple, df.collect()), key=repr) for df in (known, whole))
    assert [r[:8] for r in known] == [r[:8] for r in whole] and any(r[4] for r in known)
    assert all(a[8] == pytest.approx(b[8]) for a, b in zip(known, whole) if a[8] is not None)
