"""Type 2 history: the capture-by-capture rules, bulk build versus one capture at a time."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from dockflow.plans.catalog import dim_station, station_history
from dockflow.plans.marts import fct_station_availability
from dockflow.sources.tables import CATALOG_SCHEMA, REGION_SCHEMA, RAW_STATUS_SCHEMA
from dockflow.plans.status import silver_station_status

UTC = dt.timezone.utc
C1, C2, C3, C4 = (dt.datetime(2024, 1, d, 5, tzinfo=UTC) for d in (5, 15, 25, 30))


def station(sid, name="A", capacity=10, region="1", lat=40.0):
    return (sid, name, f"S{sid}", lat, -74.0, capacity, region, "classic", True)


def captures(spark, by_capture):
    rows = [(ts, *s, ts) for ts, stations in by_capture for s in stations]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


SCENARIO = [
    (C1, [station("same"), station("rename"), station("gap"), station("retire"), station("nullreg", region=None)]),
    (C2, [station("same"), station("rename", name="A (moved)"), station("retire"), station("nullreg", region=None), station("late")]),
    (C3, [station("same"), station("rename"), station("gap"), station("nullreg", region=None), station("late", lat=40.000000000001)]),
]


def _versions(df):
    return sorted(
        (r["station_id"], r["station_name"], r["valid_from"].replace(tzinfo=UTC), r["valid_to"] and r["valid_to"].replace(tzinfo=UTC))
        for r in df.collect()
    )


def test_rules_of_the_history(spark):
    got = _versions(station_history(captures(spark, SCENARIO)))
    assert got == sorted([
        ("same", "A", C1, None),
        ("rename", "A", C1, C2), ("rename", "A (moved)", C2, C3), ("rename", "A", C3, None),
        ("gap", "A", C1, C2), ("gap", "A", C3, None),
        ("retire", "A", C1, C3),
        ("nullreg", "A", C1, None),
        ("late", "A", C2, C3), ("late", "A", C3, None),
    ])


def test_point_in_time_join_takes_the_version_valid_at_capture(spark):
    cat = captures(spark, SCENARIO)
    regions = spark.createDataFrame([(C3, "1", "North", C3)], REGION_SCHEMA)
    dim = dim_station(station_history(cat), regions)
    by_key = {r["station_key"]: r for r in dim.collect()}
    assert by_key["UNKNOWN"]["version_number"] == 0 and by_key["UNKNOWN"]["is_current"] is False
    nullreg = [r for r in by_key.values() if r["station_id"] == "nullreg"][0]
    assert (nullreg["region_id"], nullreg["region_name"]) == ("-1", "Unknown")
    early = dt.datetime(2023, 6, 1, tzinfo=UTC)
    stamps = [("rename", early), ("rename", C2), ("rename", C2 + dt.timedelta(days=1)), ("retire", C3),
              ("gap", C2 + dt.timedelta(hours=1)), ("never", C2), (None, C2)]
    raw = spark.createDataFrame(
        [(ts, sid, 1, 0, 0, 1, 0, 1, 1, 1, int(ts.timestamp()), None, "f", ts) for sid, ts in stamps],
        RAW_STATUS_SCHEMA,
    )
    facts = fct_station_availability(silver_station_status(raw), dim).collect()
    assert len(facts) == len(stamps)
    got = {(r["station_id"], r["captured_at"].replace(tzinfo=UTC)): by_key[r["station_key"]] for r in facts}
    assert got[("rename", early)]["version_number"] == 1
    assert got[("rename", C2)]["station_name"] == "A (moved)"
    assert got[("rename", C2 + dt.timedelta(days=1))]["station_name"] == "A (moved)"
    for key in [("retire", C3), ("gap", C2 + dt.timedelta(hours=1)), ("never", C2), (None, C2)]:
        assert got[key]["station_key"] == "UNKNOWN", key


def test_point_in_time_join_gives_the_same_rows_without_broadcast(spark):
    from dockflow.operators.joins import fits_broadcast
    from dockflow.plans.build import StationTables
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    t = StationTables.from_source(spark, data_dir("sf0.001"))
    assert fits_broadcast(t.dim_station, 10_000) and not fits_broadcast(t.dim_station, 3)
    broadcast = fct_station_availability(t.silver, t.dim_station).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fct_station_availability(t.silver, t.dim_station, max_broadcast_rows=0)
        text = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "NestedLoopJoin" not in text
        assert_same_rows(shuffled.collect(), broadcast)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_salted_join_for_hot_stations_gives_the_same_rows(spark):
    from dockflow.operators.joins import hot_keys
    from dockflow.plans.build import StationTables
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    t = StationTables.from_source(spark, data_dir("sf0.001"))
    hot = hot_keys(t.silver, "station_id", min_share=0.05)
    assert hot and len(hot) <= 20
    expected = fct_station_availability(t.silver, t.dim_station).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = fct_station_availability(t.silver, t.dim_station, max_broadcast_rows=0, hot=hot[:3])
        assert_same_rows(salted.collect(), expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
