"""Upsert, lookback refresh and the replay of the hourly schedule."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import duckdb
import pandas as pd

from dockflow.operators import dedup
from dockflow.plans.marts import fct_station_availability
from dockflow.plans.status import SILVER_COLUMNS, silver_station_status, time_ordered_status
from dockflow.sources import sinks
from dockflow.sources.tables import RAW_STATUS_SCHEMA

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 10, tzinfo=UTC)


def at(h, m=0, s=0):
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def raw_rows(spark, rows):
    """rows: (station_id, captured_at, ingested_at, bikes)."""
    return spark.createDataFrame(
        [(ts, sid, bikes, 0, 0, 10 - bikes, 0, 1, 1, 1, int(ts.timestamp()), None, f"f-{ts:%H%M%S}", ing)
         for sid, ts, ing, bikes in rows],
        RAW_STATUS_SCHEMA,
    )


def scratch(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"refresh-{uuid.uuid4().hex}")


def _brute_force(raw_df: pd.DataFrame) -> dict:
    """Run the schedule literally: one full build, then one lookback upsert per load."""
    raw_df = raw_df.assign(sid=raw_df.station_id.fillna("\0null"))
    target, newest = {}, None
    for i, v in enumerate(sorted(raw_df._ingested_at.unique())):
        visible = raw_df[raw_df._ingested_at <= v]
        if i:
            visible = visible[visible.captured_at > newest - pd.Timedelta(hours=3)]
        for key, ing in visible.groupby(["sid", "captured_at"])._ingested_at.max().items():
            target[key] = ing
        m = max(k[1] for k in target)
        newest = m if newest is None else max(newest, m)
    return target


def test_reported_rows_are_the_stored_rows(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "timestamp'2026-03-05 12:00:00Z' + make_dt_interval(0, 0, 0, id) AS captured_at")
    for name, cluster in (("plain", ()), ("clustered", ("captured_at",))):
        assert sinks.replace_table(rows, str(tmp_path / name), cluster_by=cluster) == 1000


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    """A task reads as many rows as its files hold, too many to sort in memory; it only sorts those of its own keys."""
    raw = raw_rows(spark, [("a", at(1), at(1, 5), 1)])
    plan = silver_station_status(raw)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "Exchange" in plan and "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_status_is_dealt_to_as_many_tasks_as_can_sort_it_in_memory(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SORTED_ROWS", 1)
    raw = raw_rows(spark, [("a", at(i), at(i, 5), 1) for i in range(40)])
    for clustered in (True, False):
        status = silver_station_status(raw, date_clustered=clustered)
        assert status.rdd.getNumPartitions() == 40 and status.count() == 40


def test_facts_are_written_in_the_order_of_their_status_rows(spark):
    """A second sort would hold all rows of a task twice."""
    dim = spark.createDataFrame([], (
        "station_key string, station_id string, region_id string, region_name string, capacity bigint, "
        "valid_from timestamp, valid_to timestamp, version_number int"
    ))
    status = time_ordered_status(raw_rows(spark, [("a", at(1), at(1, 5), 1)]))
    facts = fct_station_availability(status, dim).sortWithinPartitions("capture_date", "captured_at")
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
