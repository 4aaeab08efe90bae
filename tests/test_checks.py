"""Each check catches its planted fault; the gate keeps the marts on an error."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from dockflow.plans import quality
from dockflow.plans.build import StationTables
from dockflow.plans.runs import blocking_errors, current_marts, gated_publish
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_freshness_and_stall_thresholds(spark):
    newest = dt.datetime(2024, 1, 10, 12, tzinfo=UTC)
    df = spark.createDataFrame([(newest, newest)], "captured_at timestamp, _ingested_at timestamp")
    for hours, status in [(1, "pass"), (2, "pass"), (3, "warn"), (6, "warn"), (7, "error")]:
        r = quality.source_freshness(df, quality.STATUS_FRESHNESS, newest + dt.timedelta(hours=hours)).first()
        assert r["status"] == status, hours
    empty = df.limit(0)
    assert quality.source_freshness(empty, quality.STATUS_FRESHNESS, newest).first()["status"] == "error"
    assert quality.capture_stall(df, newest + dt.timedelta(minutes=150)).first()["stalled"] is False
    assert quality.capture_stall(df, newest + dt.timedelta(minutes=151)).first()["stalled"] is True
    assert quality.capture_stall(empty, newest).first()["stalled"] is True


def test_suite_has_44_checks_and_catches_planted_faults(spark):
    tables = StationTables.from_source(spark, data_dir("sf0.001")).as_dict()
    report = {r["check_name"]: r for r in quality.quality_report(tables).collect()}
    assert len(report) == 44
    assert len(quality.quality_report(tables, include_events=False).collect()) == 40
    dim = tables["dim_station"]
    doubled = dim.unionByName(dim.where("is_current").limit(1))
    planted = dict(tables, dim_station=doubled, fct_station_availability=tables["fct_station_availability"].withColumn(
        "bike_fill_rate", F.lit(2.0)).withColumn("station_key", F.lit("missing")))
    bad = {r["check_name"]: r for r in quality.quality_report(planted).collect()}
    assert bad["assert_one_current_station_version"]["status"] == "error"
    assert bad["unique_dim_station_station_key"]["failures"] == 1
    assert bad["range_fct_station_availability_bike_fill_rate"]["status"] == "error"
    assert bad["relationship_fct_station_availability_station_key"]["status"] == "error"


def test_gate_keeps_the_last_good_marts(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"gate-{uuid.uuid4().hex}")
    t = StationTables.from_source(spark, data_dir("sf0.001"))
    # Facts without a station id would make the new marts fail their own checks, first publish or not.
    assert {r[2:4] for r in gated_publish(spark, t.facts, t.dim_station, root, [])} == {("kept", None)}
    log = gated_publish(spark, t.facts.where("station_id is not null"), t.dim_station, root, [])
    assert {r[2] for r in log} == {"rebuilt"}
    before = current_marts(spark, root)["mart_station_health"].count()
    log = gated_publish(spark, t.facts.limit(10), t.dim_station, root, ["not_null_x"])
    assert {r[2] for r in log} == {"kept"}
    assert current_marts(spark, root)["mart_station_health"].count() == before
    report = spark.createDataFrame([("a", "error"), ("b", "warn")], "check_name string, status string")
    assert blocking_errors(report) == ["a"]


def test_repeated_keys_are_found_by_hash_and_then_counted(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), (None, 2), (None, 2), ("a", 2), ("b", None), ("b", None), ("c", None)]
    found = quality.repeated_keys(spark.createDataFrame(rows, "station_id string, captured_at long"), "t", ("station_id", "captured_at"))
    assert found.first()["repeated_keys"] == 3
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan  # only keys whose hash repeats are dealt by their values


def test_only_captures_that_may_repeat_a_key_are_compared_across_tasks(spark):
    rows = [("a", 1), ("b", 1), ("a", 2), ("a", 2), (None, None), ("a", 3), ("b", 3), ("b", 4), ("b", 4)]
    df = spark.createDataFrame(rows, "station_id string, captured_at long")
    keys = ("station_id", "captured_at")
    assert {r[0] for r in quality.undecided_captures(df.coalesce(1), keys).collect()} == {2, 4}
    apart = df.repartitionByRange(2, "station_id")
    assert {r[0] for r in quality.undecided_captures(apart, keys).collect()} == {1, 2, 3, 4}
    twice = df.coalesce(1).union(df.where("station_id is null").coalesce(1))
    assert quality.repeated_keys(twice, "t", keys).first()["repeated_keys"] == 3
