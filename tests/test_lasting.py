"""Tables that last: switching generations, full refreshes, repairs and gated marts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.plans import marts, runs, station_days
from dockflow.plans.status import silver_station_status
from dockflow.sources import day_results, sinks
from dockflow.sources import tables as src

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 5, 2, 12, 30, tzinfo=UTC)
STATIONS = ("north", "south")


def status_row(station: str, at: dt.datetime, bikes: int, loaded: dt.datetime | None = None) -> tuple:
    loaded = loaded or at + dt.timedelta(minutes=1)
    return (at, station, bikes, 0, 0, 10 - bikes, 0, 1, 1, 1, int(at.timestamp()) - 30, None, f"{at:%d%H}.json", loaded)


@pytest.fixture
def clean_source(spark, tmp_path) -> str:
    """Made-up landed tables without any fault: two stations over a day and a half, and one new status document."""
    hours = [NOW.replace(minute=0) - dt.timedelta(hours=h) for h in range(36)]
    day = NOW - dt.timedelta(days=2)
    new = NOW.replace(minute=15)
    record = {"num_bikes_available": 4, "num_ebikes_available": 1, "num_bikes_disabled": 0, "num_docks_available": 6, "num_docks_disabled": 0,
              "is_installed": 1, "is_renting": 1, "is_returning": 1, "last_reported": int(new.timestamp())}
    made = {
        src.STATUS_RAW: ([status_row(s, h, h.hour % 10) for s in STATIONS for h in hours], src.RAW_STATUS_SCHEMA),
        src.CATALOG_CAPTURES: ([(d, s, s.title(), s[0], 1.0, 2.0, 10, "71", "classic", True, d) for d in (day, NOW) for s in STATIONS], src.CATALOG_SCHEMA),
        src.REGION_CAPTURES: ([(day, "71", "Centre", day)], src.REGION_SCHEMA),
        src.FEED_RECORDS: ([("station_status", new.isoformat(), "feed", 1, 60, json.dumps({"station_id": s, **record})) for s in STATIONS], src.FEED_RECORD_SCHEMA),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(src.table_path(str(tmp_path / "landed"), name))
    return str(tmp_path / "landed")


def test_gated_marts_are_rebuilt_kept_and_kept_again(spark, tmp_path, clean_source, monkeypatch):
    root = str(tmp_path / "gated")
    log = jobs.gated_mart_publish(spark, clean_source, now=NOW, root=root).collect()
    assert [(r.table_name, r.status) for r in log] == [("agg_system_hourly", "rebuilt"), ("mart_station_health", "rebuilt")]
    good = {n: sorted(map(repr, d.collect())) for n, d in runs.current_marts(spark, f"{root}/marts").items()}
    assert len(good["mart_station_health"]) == 2

    def marts_now():
        return {n: sorted(map(repr, d.collect())) for n, d in runs.current_marts(spark, f"{root}/marts").items()}

    stale = jobs.gated_mart_publish(spark, clean_source, now=NOW + dt.timedelta(days=9), root=root).collect()
    assert {r.status for r in stale} == {"kept"} and stale[1].row_count == 2 and "freshness" in stale[1].detail
    assert marts_now() == good
    # A fault that only shows in the new marts.
    monkeypatch.setattr(marts, "mart_station_health", lambda facts, dim, f=marts.mart_station_health: f(facts, dim).withColumn("health_status", F.lit("FINE")))
    kept = jobs.gated_mart_publish(spark, clean_source, now=NOW, root=root).collect()
    assert {r.status for r in kept} == {"kept"} and "accepted_values" in kept[0].detail and marts_now() == good
    monkeypatch.setattr(marts, "mart_station_health", lambda facts, dim: facts.select(F.raise_error(F.lit("no space left")).alias("x")))
    with pytest.raises(Exception, match="no space left"):
        jobs.gated_mart_publish(spark, clean_source, now=NOW, root=root)
    assert marts_now() == good


def test_the_hourly_run_gets_through_to_rebuilt_marts(spark, tmp_path, clean_source):
    root = str(tmp_path / "hourly")
    log = {(r.step, r.table_name): r for r in jobs.hourly_status_run(spark, clean_source, now=NOW, root=root).collect()}
    assert log["publish", "mart_station_health"].status == "rebuilt"
    facts = sinks.read_table(spark, f"{root}/fct_station_availability")
    assert facts.count() == 74 and facts.where("station_key = 'UNKNOWN'").count() == 0
    health = runs.current_marts(spark, f"{root}/marts")["mart_station_health"]
    assert {r.observations for r in health.collect()} == {37}
    assert marts_equal(health, marts.mart_station_health(facts, sinks.read_table(spark, f"{root}/dim_station")))


def marts_equal(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_the_scorecard_reads_only_days_that_changed(spark, tmp_path, clean_source):
    facts_path, sums_path = f"{tmp_path}/facts", f"{tmp_path}/station_days"
    dim = jobs.build_dim_station(spark, clean_source)
    facts = jobs.build_fct_station_availability(spark, clean_source)
    sinks.write_time_clustered(facts, facts_path, "captured_at")
    sums = station_days.refresh_station_days(spark, facts_path, sums_path)
    assert marts_equal(marts.health_from_sums(sums, dim), marts.mart_station_health(facts, dim))
    assert day_results.changed_days(spark, sinks.read_table(spark, facts_path), sums_path) == {}
    newest = facts.where("captured_at > '2026-05-02 11:00:00'").withColumn("is_operational", F.lit(False))
    sinks.upsert(spark, facts_path, newest, ["station_id", "captured_at"], "captured_at")
    after = sinks.read_table(spark, facts_path)
    assert list(day_results.changed_days(spark, after, sums_path)) == ["2026-05-02"]
    kept = {f for f in sums.inputFiles() if "2026-05-02" not in f}
    sums = station_days.refresh_station_days(spark, facts_path, sums_path)
    assert kept and kept == {f for f in sums.inputFiles() if "2026-05-02" not in f}
    health = marts.health_from_sums(sums, dim)
    assert marts_equal(health, marts.mart_station_health(after, dim)) and health.where("downtime_rate > 0").count() == 2
