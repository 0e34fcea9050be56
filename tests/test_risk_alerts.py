"""Risk alerts from a stream against a plain walk over all days."""

from __future__ import annotations

import datetime as dt
import random

from fleetwatch.sources.streams import table_stream
from fleetwatch.streaming.alerts import NOTHING_YET, follow_days, risk_alerts, start_risk_alerts

FIRST = dt.date(2024, 1, 1)
SCHEMA = "aircraftid string, timeid date, prediction double"


def plain_alerts(risky: set[int], end: int) -> list[tuple[int, int | None, int]]:
    """Walk over every day of the calendar and count risky and quiet days in a row."""
    alerts, open_alert, run, quiet = [], None, 0, 0
    for day in range(end + 1):
        run, quiet = (run + 1, 0) if day in risky else (0, quiet + 1)
        if open_alert:
            open_alert[2] += day in risky
            if quiet == 7:
                open_alert[1] = day
                open_alert = None
        elif run >= 3:
            open_alert = [day, None, 1]
            alerts.append(open_alert)
    return [tuple(a) for a in alerts]


def test_any_cut_into_batches_gives_the_alerts_of_a_plain_walk():
    rng = random.Random(3)
    cleared = 0
    for _ in range(400):
        end, chance = rng.randint(5, 90), rng.choice([0.2, 0.4, 0.7])
        risky = {d for d in range(end + 1) if rng.random() < chance and d % 40 < 25}
        state, found, start = NOTHING_YET, {}, 0
        while start <= end:
            stop = min(end, start + rng.randint(0, 20))
            # The last day of a batch comes again with the next one.
            state, alerts = follow_days(state, {d for d in risky if start - 1 <= d <= stop}, stop)
            found.update({a[0]: a for a in alerts})
            start = stop + 1
        assert sorted(found.values()) == plain_alerts(risky, end)
        cleared += sum(a[1] is not None for a in found.values())
    assert cleared > 100


def test_stream_equals_the_walk_and_clears_silent_aircraft(spark, scratch_dir):
    rng = random.Random(5)
    end = 120
    # QA-AAA falls silent with an alert open, and QB-BBB has one open at the end.
    risky = {
        "QA-AAA": {20, 21, 22, 24},
        "QB-BBB": {3, 4, 5, 60, 61, end - 2, end - 1, end},
        "QC-CCC": {d for d in range(end) if rng.random() < 0.5 and d % 30 < 18},
        "QD-DDD": {end - 9, end - 8, end - 7},
    }
    rows = [(a, d, 1.0) for a, days in risky.items() for d in days for _ in range(2)]
    rows += [(a, d, 0.0) for a in ("QC-CCC", "QE-EEE") for d in range(end + 1)]
    table, checkpoint, landing = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", f"{scratch_dir}/landing"
    for part, (low, high) in enumerate([(0, 22), (23, 70), (71, 71), (72, end)]):
        some = [(a, FIRST + dt.timedelta(days=d), p) for a, d, p in rows if low <= d <= high]
        frame = spark.createDataFrame(some, SCHEMA)
        frame.write.parquet(f"{landing}/part{part}")
        query = start_risk_alerts(table_stream(spark, landing, frame.schema, 1000), table, checkpoint)
    found = sorted((r.aircraftid, (r.raised_on - FIRST).days, r.cleared_on and (r.cleared_on - FIRST).days, r.risky_days) for r in risk_alerts(spark, table).collect())
    assert found == sorted((a, *alert) for a, days in risky.items() for alert in plain_alerts(days, end))
    assert ("QA-AAA", 22, 31, 2) in found and ("QB-BBB", end, None, 1) in found and ("QD-DDD", end - 7, end, 1) in found
    # QE-EEE has only quiet days, which need no state.
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(risky)
