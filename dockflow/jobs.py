"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the tables of ``source_dir`` (see ``dockflow.sources.tables``)
and returns a DataFrame. Jobs that maintain tables write them under a fresh
folder inside the cluster's shared ``spark.checkpoint.dir`` and return the
table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans import build, quality, serving
from dockflow.plans.build import StationTables
from dockflow.session import new_workspace, use_small_scans, use_utc
from dockflow.sources import sinks
from dockflow.sources import tables as src
from dockflow.sources.generations import TableHome


def _tables(spark: SparkSession, source_dir: str) -> StationTables:
    use_utc(spark)
    use_small_scans(spark)
    return StationTables.from_source(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, label: str, names) -> dict[str, DataFrame]:
    t = _tables(spark, source_dir)
    return build.materialize(t, new_workspace(spark, label), names)


# ------------------------------------------------------------- build jobs


def build_silver_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean status table (partitioned by capture date) and return it."""
    t = _tables(spark, source_dir)
    root = new_workspace(spark, "silver")
    return build.write_built_table(spark, t.silver_for_write(), root, "silver_station_status", clustered=True)


def build_station_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event log of notable raw rows (batch)."""
    return _tables(spark, source_dir).events


def snapshot_station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the type 2 history of the catalog and return it."""
    from dockflow.plans.history import build_history_table

    use_utc(spark)
    root = new_workspace(spark, "history")
    return build_history_table(spark, src.catalog_captures(spark, source_dir), f"{root}/snap_station_information")


def build_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the region dimension table and return it."""
    t = _tables(spark, source_dir)
    return build.write_built_table(spark, t.dim_region, new_workspace(spark, "dim-region"), "dim_region")


def build_dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the station dimension table and return it."""
    t = _tables(spark, source_dir)
    return build.write_built_table(spark, t.dim_station, new_workspace(spark, "dim-station"), "dim_station")


def build_fct_station_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table (partitioned by capture date) and return it."""
    return _written(spark, source_dir, "facts", ("fct_station_availability",))["fct_station_availability"]


def build_agg_system_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the hourly occupancy table and return it."""
    return _written(spark, source_dir, "hourly", ("agg_system_hourly",))["agg_system_hourly"]


def build_mart_station_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the station scorecard table and return it."""
    return _written(spark, source_dir, "health", ("mart_station_health",))["mart_station_health"]


# ------------------------------------------------------------ raw audits


def raw_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.raw_profile(src.status_raw(spark, source_dir))


def capture_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.capture_audit(src.status_raw(spark, source_dir))


def rescued_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.rescued_row_count(src.status_raw(spark, source_dir))


def latest_catalog_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    from dockflow.operators.latest import latest_capture

    use_utc(spark)
    return latest_capture(src.catalog_captures(spark, source_dir), "captured_at")


def source_freshness(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness of the status and catalog loads at ``now`` (default: the current time)."""
    use_utc(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    return quality.source_freshness(
        src.status_raw(spark, source_dir), quality.STATUS_FRESHNESS, now
    ).unionByName(
        quality.source_freshness(src.catalog_captures(spark, source_dir), quality.CATALOG_FRESHNESS, now)
    )


def capture_stall_alert(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Whether status captures stalled for over 150 minutes at ``now`` (default: current time)."""
    use_utc(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    return quality.capture_stall(src.status_raw(spark, source_dir), now)


# --------------------------------------------------------- clean-status checks


def schema_drift_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.schema_drift_rows(_tables(spark, source_dir).silver)


def status_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clean row and required column that is NULL there."""
    silver = _tables(spark, source_dir).silver
    cols = quality.NOT_NULL["silver_station_status"]
    flagged = silver.select(
        "station_id",
        "captured_at",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                lambda x: x.isNotNull(),
            )
        ).alias("column_name"),
    )
    return flagged.select("column_name", "station_id", "captured_at")


def status_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clean row and failed range check, with the checked value."""
    silver = _tables(spark, source_dir).silver
    names = {
        "num_bikes_available": "bikes_nonnegative",
        "num_docks_available": "docks_nonnegative",
        "total_docks": "total_docks_range",
        "report_lag_seconds": "report_lag_range",
    }
    fails = []
    for t, c, lo, hi, scope, sev in quality.RANGES:
        if t != "silver_station_status":
            continue
        fails.append(
            F.when(
                quality._range_failing(c, lo, hi, scope),
                F.struct(
                    F.lit(names[c]).alias("check_name"),
                    F.lit(sev).alias("severity"),
                    F.col(c).cast("long").alias("value"),
                ),
            )
        )
    flagged = silver.select(
        "station_id",
        "captured_at",
        F.explode(F.filter(F.array(*fails), lambda x: x.isNotNull())).alias("f"),
    )
    return flagged.select("f.check_name", "f.severity", "station_id", "captured_at", "f.value")


# ----------------------------------------------------------- gold checks


def one_current_version_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.one_current_version(_tables(spark, source_dir).dim_station)


def orphan_station_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_facts(_tables(spark, source_dir).facts)


def capacity_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.implausible_capacity(_tables(spark, source_dir).facts)


def fact_key_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.fact_key_orphans(t.facts, t.dim_station)


def not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_checks(_written(spark, source_dir, "checks", build.BUILT_TABLES))


def unique_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_key_checks(_written(spark, source_dir, "checks", build.BUILT_TABLES))


def accepted_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_value_checks(_written(spark, source_dir, "checks", ("silver_station_events", "mart_station_health")))


def gold_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.gold_range_checks(_written(spark, source_dir, "checks", ("fct_station_availability", "agg_system_hourly")))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 44 checks over freshly built tables."""
    return quality.quality_report(_written(spark, source_dir, "checks", build.BUILT_TABLES))


# --------------------------------------------------------------- serving


def fleet_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.fleet_kpis(_tables(spark, source_dir).health)


def station_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.station_map(_tables(spark, source_dir).health)


def hourly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.hourly_series(_tables(spark, source_dir).hourly)


def health_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.health_mix(_tables(spark, source_dir).health)


def region_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.region_list(_tables(spark, source_dir).dim_region)


def stations_needing_attention(
    spark: SparkSession, source_dir: str, metric: str = "empty_rate", k: int = 10
) -> DataFrame:
    return serving.stations_needing_attention(_tables(spark, source_dir).health, metric, k)


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.peak_hours(_tables(spark, source_dir).hourly)


def station_state_at(
    spark: SparkSession,
    source_dir: str,
    station_id: str | None = None,
    at: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """A station's last fact at or before ``at``.

    Defaults: the smallest station id with facts, at the newest capture time.
    With ``root``, the facts that :class:`StatusTables` keeps there are searched
    from the newest day backwards; else they are derived from the raw rows.
    """
    t = _tables(spark, source_dir)
    if station_id is None or at is None:
        r = t.raw.agg(F.min("station_id").alias("s"), F.unix_micros(F.max("captured_at")).alias("a")).first()
        station_id = station_id if station_id is not None else r["s"]
        if at is None and r["a"] is not None:
            at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r["a"])
    if station_id is None or at is None:
        return t.facts.limit(0)
    if root:
        from dockflow.plans.lasting import StatusTables

        return serving.newest_station_state(StatusTables(spark, root).facts, station_id, at)
    return serving.station_state_at(t.facts, station_id, at)


def system_fullness(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Fill rate by region for the hour that starts ``at``; by default the newest hour.

    Only that hour's raw rows are read past the scan: deduplication and facts
    never cross capture times.
    """
    t = _tables(spark, source_dir)
    if at is None:
        newest = t.raw.agg(F.unix_micros(F.date_trunc("hour", F.max("captured_at"))).alias("m")).first()["m"]
        if newest is None:
            return serving.system_fullness(t.hourly)
        at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)
    start, end = (F.lit(x).cast("timestamp") for x in (at, at + dt.timedelta(hours=1)))
    t.raw = t.raw.where((F.col("captured_at") >= start) & (F.col("captured_at") < end))
    return serving.system_fullness(t.hourly, at)


# ------------------------------------------------------- landing and feeds

LANDING = "landing"
STATUS_FEED = "station_status"


def _documents(spark: SparkSession, source_dir: str, feed: str | None = None) -> DataFrame:
    from dockflow.sources.landing import feed_documents

    records = src.feed_records(spark, source_dir)
    if feed is not None:
        records = records.where(F.col("feed") == F.lit(feed))
    return feed_documents(records)


def land_feed_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write every landed feed document as one JSON file under ``root``.

    ``root`` defaults to a fresh landing folder in the shared folder. Returns
    feed, captured_at, path (relative to the root) and record_count.
    """
    from dockflow.sources.landing import land_documents

    use_utc(spark)
    root = root or f"{new_workspace(spark, 'landing')}/{LANDING}"
    return land_documents(_documents(spark, source_dir), root)


def landing_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed document, its record list key and length."""
    from dockflow.sources.landing import landing_record_counts as counts

    use_utc(spark)
    return counts(src.feed_records(spark, source_dir))


def _land_status(spark: SparkSession, source_dir: str, workspace: str) -> str:
    from dockflow.sources.landing import land_documents

    land_documents(_documents(spark, source_dir, STATUS_FEED), f"{workspace}/{LANDING}")
    return f"{workspace}/{LANDING}/{STATUS_FEED}"


def ingest_status_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the status documents, then stream them into a new raw status table."""
    from dockflow.streaming.ingest import StreamTable, ingest_status

    use_utc(spark)
    ws = new_workspace(spark, "ingest")
    landing = _land_status(spark, source_dir, ws)
    return ingest_status(spark, landing, StreamTable.under(f"{ws}/station_status_raw"))


def reingest_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload every landed status file into a new table and checkpoint pair.

    The previous unit (here: a first load, then a second run that found
    nothing new) is left as it is; the reload starts a fresh unit, so every
    file is read exactly once into it.
    """
    from dockflow.streaming.ingest import StreamTable, ingest_status

    use_utc(spark)
    ws = new_workspace(spark, "reingest")
    landing = _land_status(spark, source_dir, ws)
    old = StreamTable.under(f"{ws}/station_status_raw/previous")
    ingest_status(spark, landing, old)
    ingest_status(spark, landing, old)
    return ingest_status(spark, landing, StreamTable.fresh(f"{ws}/station_status_raw"))


def landing_day_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed status files -> raw table (stream) -> event log (stream)."""
    from dockflow.streaming.ingest import StreamTable, ingest_status, stream_events

    use_utc(spark)
    ws = new_workspace(spark, "landing-events")
    landing = _land_status(spark, source_dir, ws)
    raw = StreamTable.under(f"{ws}/station_status_raw")
    ingest_status(spark, landing, raw)
    return stream_events(spark, raw.table, StreamTable.under(f"{ws}/silver_station_events"))


def stream_station_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw status table into the event log (drain, stop, return the log)."""
    from dockflow.streaming.ingest import StreamTable, stream_events

    use_utc(spark)
    ws = new_workspace(spark, "events")
    return stream_events(spark, src.table_path(source_dir, src.STATUS_RAW), StreamTable.under(f"{ws}/silver_station_events"))


def relabel_station_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the event log after its labelling rule was corrected; per station, old labels against new ones.

    The log under ``root`` (by default a fresh folder) is first filled by the
    former rule, then replaced together with its checkpoint. Later rows get the new labels.
    """
    from dockflow.plans.relabel import EventLog, demand_first_event_type, label_changes

    use_utc(spark)
    log = EventLog(spark, src.table_path(source_dir, src.STATUS_RAW), root or new_workspace(spark, "relabel"))
    log.refresh(demand_first_event_type)
    old = log.events
    log.rebuild()
    new = log.events
    log.refresh()
    return label_changes(old, new)


def drift_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per status document: unknown record fields and known fields with a wrong JSON type."""
    from dockflow.sources.drift import drift_fields

    use_utc(spark)
    records = src.feed_records(spark, source_dir).where(F.col("feed") == F.lit(STATUS_FEED))
    return drift_fields(records)


def _load_catalog(spark: SparkSession, source_dir: str, feed: str, fields, root: str, name: str) -> DataFrame:
    from dockflow.sources.feed import load_newest_catalog

    path = f"{root}/{name}"
    load_newest_catalog(src.feed_records(spark, source_dir), feed, fields, path)
    return sinks.read_table(spark, path)


def load_station_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw station catalog with the newest landed station_information document."""
    from dockflow.sources.feed import STATION_INFORMATION_FIELDS

    use_utc(spark)
    return _load_catalog(
        spark, source_dir, "station_information", STATION_INFORMATION_FIELDS,
        new_workspace(spark, "catalog"), "station_information_raw",
    )


def load_region_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw region table with the newest landed system_regions document."""
    from dockflow.sources.feed import REGION_FIELDS

    use_utc(spark)
    return _load_catalog(
        spark, source_dir, "system_regions", REGION_FIELDS,
        new_workspace(spark, "regions"), "system_regions_raw",
    )


def daily_catalog_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the newest catalogs, apply them to the station history, rebuild both dimensions."""
    from dockflow.plans.daily import run_daily_catalog

    use_utc(spark)
    from dockflow.plans.history import build_history_table

    ws = new_workspace(spark, "daily")
    history = f"{ws}/snap_station_information"
    build_history_table(spark, src.catalog_captures(spark, source_dir), history)
    return run_daily_catalog(spark, src.feed_records(spark, source_dir), ws, history)["dim_station"]


# ------------------------------------------------------ incremental refresh

RUN1_LOAD_CUTOFF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
RUN1_FACT_CUTOFF = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def _two_run_silver(spark: SparkSession, source_dir: str, first_load_before: dt.datetime, path: str) -> DataFrame:
    from dockflow.plans.refresh import incremental_refresh, read_keyed
    from dockflow.plans.status import SILVER_COLUMNS, time_ordered_status

    raw = _tables(spark, source_dir).raw
    first = raw.where(F.col("_ingested_at") < F.lit(first_load_before).cast("timestamp"))
    incremental_refresh(spark, first, path, time_ordered_status, clustered=True)
    incremental_refresh(spark, raw, path, time_ordered_status, clustered=True)
    return read_keyed(spark, path, SILVER_COLUMNS)


def refresh_silver_station_status(
    spark: SparkSession, source_dir: str, first_load_before: dt.datetime = RUN1_LOAD_CUTOFF
) -> DataFrame:
    """Two incremental runs: one over loads before ``first_load_before``, one over all."""
    use_utc(spark)
    path = f"{new_workspace(spark, 'refresh-silver')}/silver_station_status"
    return _two_run_silver(spark, source_dir, first_load_before, path)


def lookback_missed_rows(
    spark: SparkSession, source_dir: str, first_load_before: dt.datetime = RUN1_LOAD_CUTOFF
) -> DataFrame:
    """Keys where the two-run incremental target and a full build disagree."""
    from dockflow.plans.refresh import keyed_differences, newest_loads

    use_utc(spark)
    path = f"{new_workspace(spark, 'lookback')}/silver_station_status"
    refreshed = _two_run_silver(spark, source_dir, first_load_before, path)
    return keyed_differences(refreshed, newest_loads(_tables(spark, source_dir).raw))


def hourly_silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean status as left by the hourly incremental schedule over every load; written."""
    from dockflow.plans.refresh import replay_incremental_schedule

    use_utc(spark)
    root = new_workspace(spark, "hourly-replay")
    replayed = replay_incremental_schedule(_tables(spark, source_dir).raw)
    return build.write_built_table(spark, replayed, root, "silver_station_status", clustered=True)


def full_refresh_silver_status(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild clean status from every raw row, in place of the table that ``root`` holds.

    By default ``root`` is a fresh folder, where two incremental runs come first.
    """
    from dockflow.plans.refresh import TABLE, full_refresh, read_keyed
    from dockflow.plans.status import SILVER_COLUMNS, time_ordered_status

    use_utc(spark)
    home = TableHome(spark, root or new_workspace(spark, "full-silver"))
    if home.current() is None:
        home.replace(lambda folder: _two_run_silver(spark, source_dir, RUN1_LOAD_CUTOFF, f"{folder}/{TABLE}"))
    path = full_refresh(spark, src.status_raw(spark, source_dir), home, time_ordered_status, clustered=True)
    return read_keyed(spark, path, SILVER_COLUMNS)


def refresh_fct_station_availability(
    spark: SparkSession, source_dir: str, first_capture_before: dt.datetime = RUN1_FACT_CUTOFF
) -> DataFrame:
    """Two fact runs: first with captures (and catalogs) before the cutoff, then all."""
    from dockflow.plans.facts import two_run_facts

    use_utc(spark)
    return two_run_facts(spark, _tables(spark, source_dir), new_workspace(spark, "refresh-facts"), first_capture_before)


def full_refresh_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the facts from all clean status and the whole dimension, in place of the table that ``root`` holds.

    By default ``root`` is a fresh folder, where two incremental runs come first.
    """
    from dockflow.plans.facts import rebuild_facts, two_run_facts

    use_utc(spark)
    t = _tables(spark, source_dir)
    home = TableHome(spark, root or new_workspace(spark, "full-facts"))
    if home.current() is None:
        home.replace(lambda folder: two_run_facts(spark, t, folder, RUN1_FACT_CUTOFF))
    return rebuild_facts(spark, t, home)


def _midnight(day: int) -> dt.datetime:
    return dt.datetime(2026, 4, day, tzinfo=dt.timezone.utc)


def resume_after_full_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    before: tuple[dt.datetime, ...] = (_midnight(2), _midnight(4)),
    rebuild: dt.datetime = _midnight(5),
    after: tuple[dt.datetime, ...] = (_midnight(6),),
) -> DataFrame:
    """Facts of a landing zone after refreshes, one full refresh and further refreshes.

    Each run sees the documents that landed before it. The tables last under
    ``root`` (by default a fresh folder). The full refresh replaces clean status
    and facts together, and the runs after it go on from the rebuilt tables.
    """
    from dockflow.plans.lasting import LandedFeeds, StatusTables

    use_utc(spark)
    root = root or new_workspace(spark, "resume")
    tables, feeds = StatusTables(spark, f"{root}/status"), LandedFeeds(spark, src.landing_days(spark, source_dir), f"{root}/station_status_raw")
    for run in before:
        tables.refresh(feeds.status(run), feeds.dim_station(run))
    tables.rebuild(feeds.status(rebuild), feeds.dim_station(rebuild))
    for run in after:
        tables.refresh(feeds.status(run), feeds.dim_station(run))
    return tables.facts


def backfill_late_days(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    runs: tuple[dt.datetime, ...] = (_midnight(2), _midnight(4), _midnight(5), _midnight(6)),
) -> DataFrame:
    """Facts of a landing zone after refreshes and a repair of the days that late files left incomplete.

    The repair finds those capture days from the data and rebuilds them, and no
    others, in clean status and facts.
    """
    from dockflow.plans.lasting import LandedFeeds, StatusTables

    use_utc(spark)
    root = root or new_workspace(spark, "backfill")
    tables, feeds = StatusTables(spark, f"{root}/status"), LandedFeeds(spark, src.landing_days(spark, source_dir), f"{root}/station_status_raw")
    for run in runs:
        raw, dim = feeds.status(run), feeds.dim_station(run)
        tables.refresh(raw, dim)
    tables.repair(raw, dim)
    return tables.facts


# ------------------------------------------------------------ scheduled runs


def gated_mart_publish(
    spark: SparkSession, source_dir: str, now: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild the marts only if upstream checks and freshness have no error; log the decision.

    ``root`` keeps the tables from run to run, and so the last good marts; by
    default it is a fresh folder.
    """
    from dockflow.plans.runs import run_gated_marts

    now = now or dt.datetime.now(dt.timezone.utc)
    return run_gated_marts(spark, _tables(spark, source_dir), root or new_workspace(spark, "gated"), now)


def ci_pull_request_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table but the event log into ci_ namespaces; return the 40-check report."""
    from dockflow.plans.runs import ci_build

    return ci_build(spark, _tables(spark, source_dir), new_workspace(spark, "ci"))


def pull_request_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What merging a rule change would alter in facts and marts, column by column."""
    from dockflow.plans.pull_request import pull_request_changes

    return pull_request_changes(spark, _tables(spark, source_dir), new_workspace(spark, "pull-request"))


def publish_layer_tables(
    spark: SparkSession, source_dir: str, env: str = "prod", default_namespace: str = "default"
) -> DataFrame:
    """Build and publish every table in its layer namespace with comments."""
    from dockflow.plans.publish import publish_tables

    ws = new_workspace(spark, "publish")
    built = build.materialize(_tables(spark, source_dir), ws)
    return publish_tables(spark, ws, list(built), env, default_namespace)


def hourly_status_run(
    spark: SparkSession, source_dir: str, now: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Ingest new status files, check freshness, refresh status and facts, gate the marts.

    ``root`` keeps all tables from run to run; by default it is a fresh folder.
    """
    from dockflow.plans.hourly import run_hourly

    use_utc(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    return run_hourly(spark, source_dir, root or new_workspace(spark, "hourly"), now)


# ------------------------------------------------------------------ trends


def station_daily_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and UTC day: observations and availability rates."""
    from dockflow.plans.trends import station_daily_availability as daily

    return daily(_tables(spark, source_dir).facts)


def load_latency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw load batch: rows, capture window and delay behind capture."""
    from dockflow.plans.trends import load_latency

    use_utc(spark)
    return load_latency(src.status_raw(spark, source_dir))


def station_outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, each run of consecutive non-operational captures and its recovery."""
    from dockflow.plans.trends import outage_episodes

    return outage_episodes(_tables(spark, source_dir).facts)


def station_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing, delisting and changed value of the station catalog."""
    from dockflow.plans.change_log import station_change_log as change_log

    return change_log(_tables(spark, source_dir).history)


# --------------------------------------------------------------- operations


def redistribution_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of the day, every station that runs empty and the nearest one that runs full."""
    from dockflow.plans.redistribution import redistribution_pairs as pairs
    from dockflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    t = _tables(spark, source_dir)
    return pairs(t.facts, t.dim_station)


def dashboard_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the marts once, then write the dashboard's datasets from the stored tables.

    ``root`` keeps both from run to run; by default it is a fresh folder.
    """
    from dockflow.plans.dashboard import write_datasets

    root = root or new_workspace(spark, "dashboard")
    stored = build.materialize(
        _tables(spark, source_dir), f"{root}/marts", ("agg_system_hourly", "mart_station_health", "dim_region")
    )
    return write_datasets(spark, stored, f"{root}/datasets")
