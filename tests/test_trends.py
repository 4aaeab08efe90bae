"""Outage episodes across hour boundaries, against a plain loop over each station."""

from __future__ import annotations

import datetime as dt

from dockflow.plans.trends import outage_episodes

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 10, 22, 30, tzinfo=UTC)


def brute_force(rows):
    out = []
    by_station = {}
    for sid, ts, op in rows:
        by_station.setdefault(sid, []).append((ts, op))
    for sid, seq in by_station.items():
        seq.sort()
        i = 0
        while i < len(seq):
            if seq[i][1] is True:
                i += 1
                continue
            j = i
            while j + 1 < len(seq) and seq[j + 1][1] is not True:
                j += 1
            recovered = seq[j + 1][0] if j + 1 < len(seq) else None
            end = recovered or seq[j][0]
            out.append((sid, seq[i][0], seq[j][0], recovered, j - i + 1, (end - seq[i][0]).total_seconds() / 60))
            i = j + 1
    return sorted(out, key=lambda r: (r[0] or "", r[1]))


def test_episodes_match_a_loop_over_each_station(spark):
    step = dt.timedelta(minutes=15)
    states = {
        "a": [True, False, False, None, False, False, False, True, True, False],  # spans 23:00 and midnight
        "b": [False, False, True, True, False, None],                          # still down at the end
        None: [True, False, True],                                              # NULL id is one station
        "c": [True, True, True],                                                # never down
    }
    rows = [(sid, T0 + k * step, op) for sid, seq in states.items() for k, op in enumerate(seq)]
    facts = spark.createDataFrame(rows, "station_id string, captured_at timestamp, is_operational boolean")
    got = sorted(
        ((r[0], r[1].replace(tzinfo=UTC), r[2].replace(tzinfo=UTC), r[3] and r[3].replace(tzinfo=UTC), r[4], r[5])
         for r in outage_episodes(facts).collect()),
        key=lambda r: (r[0] or "", r[1]),
    )
    assert got == brute_force(rows)
