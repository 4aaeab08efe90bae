"""Changed rules: the event log is relabelled and goes on by the new rule; tables are compared column by column."""

from __future__ import annotations

import datetime as dt
from dockflow.plans.relabel import EventLog, demand_first_event_type, label_changes
from dockflow.sources.tables import RAW_STATUS_SCHEMA

NOON = dt.datetime(2026, 3, 1, 12)


def land(spark, path: str, *stations: tuple) -> None:
    """Append raw rows (station, bikes, docks, installed) that are made up for the test."""
    rows = [
        {"captured_at": NOON, "_ingested_at": NOON, "station_id": station, "num_bikes_available": bikes,
         "num_docks_available": docks, "is_installed": installed, "is_renting": installed, "is_returning": installed}
        for station, bikes, docks, installed in stations
    ]
    full = [tuple(row.get(name) for name in RAW_STATUS_SCHEMA.fieldNames()) for row in rows]
    spark.createDataFrame(full, RAW_STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_relabelled_log_goes_on_by_the_new_rule(spark, tmp_path):
    raw = str(tmp_path / "raw")
    land(spark, raw, ("a", 0, 5, 0), ("a", 0, 5, 0), ("a", 0, 5, 1), (None, 3, 0, 0), ("b", 3, 3, 1))
    log = EventLog(spark, raw, str(tmp_path / "log"))
    log.refresh(demand_first_event_type)
    old = log.events
    log.rebuild()
    found = {tuple(r) for r in label_changes(old, log.events).collect()}
    assert found == {("a", "NO_BIKES", "OUT_OF_SERVICE", 2), ("a", "NO_BIKES", "NO_BIKES", 1), (None, "NO_DOCKS", "OUT_OF_SERVICE", 1)}

    land(spark, raw, ("late", 0, 0, 0))
    log.refresh()
    log.refresh()
    assert [r.event_type for r in log.events.where("station_id = 'late'").collect()] == ["OUT_OF_SERVICE"]
    assert (old.count(), log.events.count()) == (4, 5)
