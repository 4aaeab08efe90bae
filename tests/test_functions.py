"""Status expressions and rates on hand-made rows (flags, totals, states, events, health)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.functions import health_status, ratio_half_up
from dockflow.plans.marts import fct_station_availability, station_counts, station_sums
from dockflow.plans.status import silver_station_status, station_events
from dockflow.sources.tables import RAW_STATUS_SCHEMA

T0 = dt.datetime(2024, 1, 10, 8, 0, 0, 250000, tzinfo=dt.timezone.utc)

# (case, flags installed/renting/returning, counters bikes/bikes_disabled/docks/docks_disabled,
#  total_docks, operational, empty, full, fill rate, event)
CASES = [
    ("normal", (1, 1, 1), (5, 1, 13, 1), 20, True, False, False, 0.25, None),
    ("empty", (1, 1, 1), (0, 0, 20, 0), 20, True, True, False, 0.0, "NO_BIKES"),
    ("full", (1, 1, 1), (20, 0, 0, 0), 20, True, False, True, 1.0, "NO_DOCKS"),
    ("empty and full", (1, 1, 1), (0, 2, 0, 3), 5, True, True, True, 0.0, "NO_BIKES"),
    ("no docks", (1, 1, 1), (0, 0, 0, 0), 0, True, True, True, None, "NO_BIKES"),
    ("switched off", (0, 0, 0), (0, 0, 0, 0), 0, False, None, None, None, "OUT_OF_SERVICE"),
    ("disabled", (1, 0, 0), (0, 0, 20, 0), 20, False, None, None, None, "DISABLED"),
    ("not renting", (1, 0, 1), (0, 0, 20, 0), 20, False, None, None, None, "NOT_RENTING"),
    ("not returning", (1, 1, 0), (3, 0, 0, 0), 3, False, None, None, None, "NOT_RETURNING"),
    ("missing flag", (None, 1, 1), (0, 0, 20, 0), 20, None, None, None, None, "NO_BIKES"),
    ("missing counter", (1, 1, 1), (5, None, 15, 0), None, True, False, False, None, None),
    ("flag two", (2, 1, 1), (4, 0, 4, 0), 8, True, False, False, 0.5, None),
]


def _raw(spark, cases):
    rows = []
    for i, (name, flags, counters, *_rest) in enumerate(cases):
        bikes, bikes_dis, docks, docks_dis = counters
        rows.append(
            (T0, f"s{i}", bikes, 0 if bikes is not None else None, bikes_dis, docks, docks_dis, *flags,
             int(T0.timestamp()) - 30, None, f"file{i}", T0)
        )
    return spark.createDataFrame(rows, RAW_STATUS_SCHEMA)


def test_status_rows_follow_the_rules(spark):
    raw = _raw(spark, CASES)
    silver = {r["station_id"]: r for r in silver_station_status(raw).collect()}
    events = {r["station_id"]: r["event_type"] for r in station_events(raw).collect()}
    empty_dim = spark.createDataFrame(
        [], "station_key string, station_id string, region_id string, region_name string, capacity bigint, "
        "valid_from timestamp, valid_to timestamp, version_number int"
    )
    facts = {r["station_id"]: r for r in fct_station_availability(silver_station_status(raw), empty_dim).collect()}
    for i, (name, _f, _c, total, op, empty, full, rate, event) in enumerate(CASES):
        sid = f"s{i}"
        row = silver[sid]
        assert row["total_docks"] == total, name
        assert row["is_operational"] == op, name
        assert row["is_empty"] == empty, name
        assert row["is_full"] == full, name
        assert row["report_lag_seconds"] == 30, name
        assert facts[sid]["bike_fill_rate"] == rate, name
        assert facts[sid]["station_key"] == "UNKNOWN" and facts[sid]["region_id"] == "-1", name
        assert events.get(sid) == event, name


# (observations, operational, empty, full, downtime, empty rate, full rate, status)
HEALTH = [
    (20, 10, 10, 0, 0.5, 1.0, 0.0, "CHRONIC_OUTAGE"),
    (20, 0, 0, 0, 1.0, None, None, "CHRONIC_OUTAGE"),
    (20, 20, 10, 10, 0.0, 0.5, 0.5, "CHRONICALLY_EMPTY"),
    (20, 20, 3, 10, 0.0, 0.15, 0.5, "CHRONICALLY_FULL"),
    (20, 20, 3, 3, 0.0, 0.15, 0.15, "EPISODICALLY_EMPTY"),
    (20, 20, 2, 3, 0.0, 0.1, 0.15, "EPISODICALLY_FULL"),
    (20, 11, 0, 0, 0.45, 0.0, 0.0, "HEALTHY"),
    (20000, 20000, 2999, 0, 0.0, 0.15, 0.0, "EPISODICALLY_EMPTY"),
]


@pytest.mark.parametrize("obs,op,empty,full,downtime,empty_rate,full_rate,status", HEALTH)
def test_health_boundaries(spark, obs, op, empty, full, downtime, empty_rate, full_rate, status):
    facts = spark.range(obs).select(
        F.lit("s").alias("station_id"),
        F.lit(T0).cast("timestamp").alias("captured_at"),
        (F.col("id") < op).alias("is_operational"),
        F.when(F.col("id") < op, F.col("id") < empty).alias("is_empty"),
        F.when(F.col("id") < op, (F.col("id") >= op - full)).alias("is_full"),
        F.lit(None).cast("double").alias("bike_fill_rate"),
    )
    r = station_counts(station_sums(facts)).withColumn("health_status", health_status()).first()
    assert (r["downtime_rate"], r["empty_rate"], r["full_rate"]) == (downtime, empty_rate, full_rate)
    assert r["health_status"] == status


def test_rates_round_the_exact_quotient_half_up(spark):
    r = spark.range(1).select(
        ratio_half_up(F.lit(57), F.lit(800), 4).alias("a"),
        ratio_half_up(F.lit(-57), F.lit(800), 4).alias("b"),
        ratio_half_up(F.lit(1), F.lit(0), 4).alias("c"),
        ratio_half_up(F.lit(1), F.lit(3), 1).alias("d"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (0.0713, -0.0713, None, 0.3)
