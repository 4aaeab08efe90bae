"""Scheduled runs: the gated mart publish, the hourly status run and the CI build."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans import build, marts, quality
from dockflow.plans.build import StationTables
from dockflow.plans.publish import publish_tables
from dockflow.sources import sinks
from dockflow.sources.generations import TableHome

UPSTREAM = ("silver_station_status", "dim_region", "dim_station", "fct_station_availability")
MARTS = ("agg_system_hourly", "mart_station_health")

LOG_SCHEMA = "step string, table_name string, status string, row_count bigint, detail string"


def blocking_errors(report: DataFrame | None, freshness: DataFrame | None = None) -> list[str]:
    """Names of error-level check failures and stale sources (warnings pass).

    The report and freshness tables hold one row per check or source, so
    collecting their failures is bounded by the size of the suite.
    """
    failed = []
    if report is not None:
        failed = [r["check_name"] for r in report.where(F.col("status") == "error").select("check_name").collect()]
    if freshness is not None:
        failed += [
            f"freshness_{r['source']}"
            for r in freshness.where(F.col("status") == "error").select("source").collect()
        ]
    return failed


class MartChecksFailed(RuntimeError):
    """Newly written marts did not pass their checks."""


def gated_publish(
    spark: SparkSession,
    facts: DataFrame,
    dim: DataFrame,
    target_root: str,
    blockers: list[str],
    station_days: Callable[[], DataFrame] | None = None,
) -> list[tuple]:
    """Rebuild both marts under ``target_root`` unless ``blockers`` is non-empty.

    ``station_days`` brings stored sums per station and day up to date and returns
    them; the scorecard then adds these up instead of reading all facts.

    The new marts are written beside the current ones, checked, and made current
    together. When blocked, or when a check of the new marts fails, the last good
    ones stay; so they do when a write fails, which raises its error. Read them
    through :func:`current_marts`. Returns log rows (step, table, status, rows, detail).
    """
    home, log = TableHome(spark, target_root), []

    def build(folder: str) -> None:
        health = marts.health_from_sums(station_days(), dim) if station_days else marts.mart_station_health(facts, dim)
        written = {
            "agg_system_hourly": sinks.replace_table(marts.agg_system_hourly(facts), f"{folder}/agg_system_hourly"),
            "mart_station_health": sinks.replace_table(health, f"{folder}/mart_station_health"),
        }
        errors = blocking_errors(quality.quality_report({name: sinks.read_table(spark, f"{folder}/{name}") for name in MARTS}))
        if errors:
            raise MartChecksFailed(", ".join(sorted(errors)))
        log.extend(("publish", name, "rebuilt", written[name], None) for name in MARTS)

    reason = "blocked by " + ", ".join(sorted(blockers)) if blockers else None
    if reason is None:
        try:
            home.replace(build)
        except MartChecksFailed as error:
            reason = f"new marts failed {error}"
    if reason is not None:
        kept = current_marts(spark, target_root)
        log = [("publish", name, "kept", kept[name].count() if kept else None, reason) for name in MARTS]
    return log


def current_marts(spark: SparkSession, target_root: str) -> dict[str, DataFrame]:
    """The last good marts by name; empty before the first publish."""
    folder = TableHome(spark, target_root).current()
    return {name: sinks.read_table(spark, f"{folder}/{name}") for name in MARTS} if folder else {}


def run_gated_marts(spark: SparkSession, tables: StationTables, root: str, now: dt.datetime) -> DataFrame:
    """Build upstream tables, check them and freshness, then rebuild or keep the marts."""
    upstream = build.materialize(tables, root, UPSTREAM)
    report = quality.quality_report(upstream, include_events=False)
    fresh = quality.source_freshness(tables.raw, quality.STATUS_FRESHNESS, now).unionByName(
        quality.source_freshness(tables.catalog_captures, quality.CATALOG_FRESHNESS, now)
    )
    blockers = blocking_errors(report, fresh)
    log = gated_publish(
        spark, upstream["fct_station_availability"], upstream["dim_station"], f"{root}/marts", blockers
    )
    return spark.createDataFrame(log, LOG_SCHEMA)


def ci_build(spark: SparkSession, tables: StationTables, root: str) -> DataFrame:
    """Rebuild every table except the event log into ``ci_`` namespaces; return the 40-check report."""
    names = tuple(n for n in build.BUILT_TABLES if n != "silver_station_events")
    built = build.materialize(tables, f"{root}/build", names)
    publish_tables(spark, f"{root}/build", names, "ci")
    return quality.quality_report(built, include_events=False)
