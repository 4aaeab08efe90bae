"""The hourly status run, end to end, as plain calls in one Spark application."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans import catalog, quality
from dockflow.plans.build import write_built_table
from dockflow.plans.marts import fct_station_availability
from dockflow.plans.refresh import incremental_refresh
from dockflow.plans.runs import LOG_SCHEMA, blocking_errors, gated_publish
from dockflow.plans.station_days import refresh_station_days
from dockflow.plans.status import time_ordered_status
from dockflow.sources import sinks
from dockflow.sources import tables as src
from dockflow.sources.landing import feed_documents, land_documents
from dockflow.sources.tables import RAW_STATUS_SCHEMA
from dockflow.streaming.ingest import StreamTable, ingest_status


def run_hourly(spark: SparkSession, source_dir: str, root: str, now: dt.datetime) -> DataFrame:
    """Ingest, freshness, clean status (checked), dimensions, facts (checked), gated marts.

    The raw table is the loaded history plus the rows streamed in from the
    landing zone by this run. Each table is checked after it is written and
    an error holds back everything downstream of it. Returns a log with one
    row per step.
    """
    log: list[tuple] = []
    records = src.feed_records(spark, source_dir).where(F.col("feed") == "station_status")
    landed = land_documents(feed_documents(records), f"{root}/landing")
    log.append(("land", "landing", "done", landed.count(), None))
    unit = StreamTable.under(f"{root}/station_status_raw_new")
    new_rows = ingest_status(spark, f"{root}/landing/station_status", unit)
    log.append(("ingest", "station_status_raw", "done", new_rows.count(), None))
    raw = src.status_raw(spark, source_dir).unionByName(new_rows.select(*RAW_STATUS_SCHEMA.fieldNames()))

    captures = src.catalog_captures(spark, source_dir)
    fresh = quality.source_freshness(raw, quality.STATUS_FRESHNESS, now).unionByName(
        quality.source_freshness(captures, quality.CATALOG_FRESHNESS, now)
    )
    for r in fresh.collect():
        log.append(("freshness", r["source"], r["status"], None, f"age_hours={r['age_hours']}"))
    blockers = blocking_errors(None, fresh)

    silver_path = f"{root}/silver_station_status"
    written = incremental_refresh(spark, raw, silver_path, time_ordered_status, clustered=True)
    silver = sinks.read_table(spark, silver_path)
    silver_errors = blocking_errors(quality.report_by_day(spark, silver_path, f"{root}/check_days/silver", "silver_station_status"))
    log.append(("refresh", "silver_station_status", "error" if silver_errors else "done", written, ", ".join(silver_errors) or None))
    blockers += silver_errors

    history = catalog.station_history(captures)
    regions = catalog.newest_regions(src.region_captures(spark, source_dir))
    dim = write_built_table(spark, catalog.dim_station(history, regions), root, "dim_station")
    dim_errors = blocking_errors(quality.quality_report({"dim_station": dim}))
    log.append(("rebuild", "dim_station", "error" if dim_errors else "done", dim.count(), ", ".join(dim_errors) or None))
    blockers += dim_errors

    facts_path = f"{root}/fct_station_availability"
    if silver_errors or dim_errors:
        log.append(("refresh", "fct_station_availability", "skipped", None, "upstream error"))
        facts = sinks.read_table(spark, facts_path) if sinks.table_exists(spark, facts_path) else None
    else:
        n = incremental_refresh(spark, silver, facts_path, lambda s: fct_station_availability(s, dim))
        facts = sinks.read_table(spark, facts_path)
        fact_errors = blocking_errors(quality.report_by_day(spark, facts_path, f"{root}/check_days/facts", "fct_station_availability"))
        if not quality.fact_key_orphans(facts, dim).isEmpty():  # the dimension may have changed for facts of any day
            fact_errors.append("relationship_fct_station_availability_station_key")
        log.append(("refresh", "fct_station_availability", "error" if fact_errors else "done", n, ", ".join(fact_errors) or None))
        blockers += fact_errors
    if facts is None:
        log.append(("publish", "marts", "kept", None, "no facts yet"))
    else:
        log += gated_publish(
            spark, facts, dim, f"{root}/marts", sorted(set(blockers)),
            station_days=lambda: refresh_station_days(spark, facts_path, f"{root}/station_days"),
        )
    return spark.createDataFrame(log, LOG_SCHEMA)
