"""The check suite over the built tables, freshness and raw-table audits.

The 44 checks: 23 not-null, 6 uniqueness, 8 range, 2 accepted-value lists,
1 relationship and 4 table-specific assertions. Row-level checks of a table
share one aggregate pass; grouped checks are one aggregate each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import EVENT_TYPES, HEALTH_STATUSES
from dockflow.operators.checks import (
    ERROR,
    WARN,
    RowCheck,
    check_relationship,
    not_accepted,
    out_of_range,
    summarize_row_checks,
    verdict,
)
from dockflow.operators.dedup import sort_tasks
from dockflow.operators.joins import maybe_broadcast
from dockflow.plans.catalog import UNKNOWN_KEY
from dockflow.session import ensure_checkpoint_dir
from dockflow.sources.day_results import refresh_days

# ---------------------------------------------------------------- raw audits


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct captures, distinct non-NULL stations, first and latest capture."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("captured_at").alias("captures"),
        F.countDistinct("station_id").alias("stations"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("latest_capture"),
    )


def capture_audit(raw: DataFrame) -> DataFrame:
    """Rows against distinct stations per capture; a gap means repeats or NULL ids."""
    return (
        raw.groupBy("captured_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("station_id").alias("stations"))
        .orderBy("captured_at")
    )


def rescued_row_count(raw: DataFrame) -> DataFrame:
    """Rows carrying rescued data (an empty string counts)."""
    return raw.agg(F.count("_rescued_data").alias("rescued_rows"))


# ---------------------------------------------------------- freshness, stall


@dataclass(frozen=True)
class Freshness:
    source: str
    warn_after_hours: int
    error_after_hours: int


STATUS_FRESHNESS = Freshness("station_status_raw", 2, 6)
CATALOG_FRESHNESS = Freshness("station_information_captures", 36, 72)


def source_freshness(df: DataFrame, rule: Freshness, now: dt.datetime) -> DataFrame:
    """Age of the newest load against warn and error thresholds.

    An age exactly at a threshold does not trip it; an empty table is an error.
    """
    newest = df.agg(F.max("_ingested_at").alias("newest_ingested_at"))
    age = (
        F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("newest_ingested_at"))
    ) / F.lit(3_600_000_000.0)
    return newest.select(
        F.lit(rule.source).alias("source"),
        "newest_ingested_at",
        age.alias("age_hours"),
        F.lit(rule.warn_after_hours).alias("warn_after_hours"),
        F.lit(rule.error_after_hours).alias("error_after_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), F.lit("error"))
        .when(F.col("age_hours") > F.col("error_after_hours"), F.lit("error"))
        .when(F.col("age_hours") > F.col("warn_after_hours"), F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


def capture_stall(raw: DataFrame, now: dt.datetime, minutes: float = 150) -> DataFrame:
    """Alert when more than ``minutes`` passed since the newest capture (empty: stalled)."""
    latest = raw.agg(F.max("captured_at").alias("latest_capture"))
    since = (
        F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("latest_capture"))
    ) / F.lit(60_000_000.0)
    return latest.select(
        "latest_capture",
        since.alias("minutes_since"),
        F.coalesce(since > F.lit(minutes), F.lit(True)).alias("stalled"),
    )


# ------------------------------------------------------- table assertions


def schema_drift_rows(silver: DataFrame) -> DataFrame:
    """Clean rows still carrying rescued data (error when any)."""
    return silver.where(F.col("_rescued_data").isNotNull()).select(
        "captured_at", "station_id", "_rescued_data"
    )


def one_current_version(dim: DataFrame) -> DataFrame:
    """Stations whose open-version count is not 1 among current rows (error)."""
    return (
        dim.where(F.col("is_current"))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .where("open_versions <> 1")
    )


def orphan_facts(facts: DataFrame) -> DataFrame:
    """Per station, facts that fell to the unknown member (warn)."""
    return (
        facts.where(F.col("station_key") == F.lit(UNKNOWN_KEY))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("orphan_facts"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )


def implausible_capacity(facts: DataFrame) -> DataFrame:
    """Stations whose catalog capacity is under half the docks they report (warn)."""
    return (
        facts.where(
            F.col("is_operational")
            & F.col("capacity").isNotNull()
            & (F.col("capacity") < F.col("total_docks") / F.lit(2))
        )
        .groupBy("station_id")
        .agg(
            F.max("capacity").alias("catalog_capacity"),
            F.max("total_docks").alias("docks_reported"),
            F.count(F.lit(1)).alias("affected_captures"),
        )
    )


def fact_key_orphans(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose non-NULL station key is missing from the dimension (error)."""
    return check_relationship(facts, "station_key", dim, "station_key").select(
        "station_id", "captured_at", "station_key"
    )


# ------------------------------------------------------------ the suite

NOT_NULL = {
    "silver_station_status": (
        "station_id",
        "captured_at",
        "num_bikes_available",
        "num_docks_available",
        "is_operational",
    ),
    "silver_station_events": ("station_id", "captured_at", "event_type"),
    "dim_region": ("region_id", "region_name"),
    "dim_station": ("station_key", "station_id", "valid_from", "region_name"),
    "fct_station_availability": ("captured_at", "station_id", "station_key"),
    "agg_system_hourly": ("hour_start", "region_name"),
    "mart_station_health": ("station_id", "station_name", "health_status", "is_chronic"),
}

UNIQUE = {
    "silver_station_status": ("station_id", "captured_at"),
    "fct_station_availability": ("station_id", "captured_at"),
    "agg_system_hourly": ("hour_start", "region_id"),
    "dim_region": ("region_id",),
    "dim_station": ("station_key",),
    "mart_station_health": ("station_id",),
}

ACCEPTED = {
    "silver_station_events": ("event_type", EVENT_TYPES),
    "mart_station_health": ("health_status", HEALTH_STATUSES),
}

# (table, column, low, high, scope, severity)
RANGES = (
    ("silver_station_status", "num_bikes_available", 0, None, None, ERROR),
    ("silver_station_status", "num_docks_available", 0, None, None, ERROR),
    ("silver_station_status", "total_docks", 1, 200, "is_operational", ERROR),
    ("silver_station_status", "report_lag_seconds", -60, 86400, "is_operational", WARN),
    ("fct_station_availability", "bike_fill_rate", 0, 1, None, ERROR),
    ("agg_system_hourly", "avg_fill_rate", 0, 1, None, ERROR),
    ("agg_system_hourly", "empty_rate", 0, 1, None, ERROR),
    ("agg_system_hourly", "downtime_rate", 0, 1, None, ERROR),
)


def _range_failing(column: str, lo, hi, scope: str | None):
    cond = out_of_range(column, lo, hi)
    if scope is not None:
        cond = F.coalesce(F.col(scope), F.lit(False)) & cond
    return cond


def row_checks(table: str, include_not_null=True, include_range=True, include_accepted=True) -> list[RowCheck]:
    """The row-level checks of one table, evaluated together in one pass."""
    checks: list[RowCheck] = []
    if include_not_null:
        for c in NOT_NULL.get(table, ()):
            checks.append(RowCheck(f"not_null_{table}_{c}", table, c, F.col(c).isNull()))
    if include_range:
        for t, c, lo, hi, scope, sev in RANGES:
            if t == table:
                checks.append(RowCheck(f"range_{t}_{c}", t, c, _range_failing(c, lo, hi, scope), sev))
    if include_accepted and table in ACCEPTED:
        c, values = ACCEPTED[table]
        checks.append(RowCheck(f"accepted_values_{table}_{c}", table, c, not_accepted(c, values)))
    return checks


# Rows whose keys a task compares at a time.
COMPARED_ROWS = 1_000_000


def undecided_captures(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The values of ``captured_at``, one of ``keys``, whose rows may repeat a key.

    A table stored in order of time has nearly all its captures in one task each, and there
    hashes of their keys show that none repeats. Those of several tasks, or with
    equal hashes, remain.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0

        def compared() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            alike = rows.group_by(["captured_at", "_hash"]).aggregate([([], "count_all")])
            found = alike.group_by("captured_at").aggregate([("count_all", "max")])
            return found.select(["captured_at", "count_all_max"]).rename_columns(["captured_at", "most"]).combine_chunks().to_batches()[0]

        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= COMPARED_ROWS:
                yield compared()
                held, count = [], 0
        if count:
            yield compared()

    kind = df.schema["captured_at"].dataType.simpleString()
    parts = df.select("captured_at", F.xxhash64(*keys).alias("_hash")).mapInArrow(run, f"captured_at {kind}, most long")
    found = parts.groupBy("captured_at").agg(F.count("*").alias("parts"), F.max("most").alias("most"))
    return found.where("parts > 1 or most > 1").select("captured_at")


def repeated_keys(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Distinct key values held by more than one row (single column: NULLs ignored).

    Keys of several columns may be as many as the rows of a time series. Captures that
    one task finds free of repeats are left out. Of the others' keys
    only hashes are dealt to the tasks, and keys whose hash repeats are then counted.
    """
    scoped = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    if len(keys) > 1:
        ensure_checkpoint_dir(df.sparkSession)
        if "captured_at" in keys:
            undecided = undecided_captures(df, keys).withColumnRenamed("captured_at", "_at").checkpoint(eager=True)
            df = df.join(maybe_broadcast(undecided), F.col("captured_at").eqNullSafe(F.col("_at")), "left_semi")
        hashed = df.withColumn("_hash", F.xxhash64(*keys))
        # Dealt before they are counted: counting first in every task would hold all of its hashes and save none.
        dealt = hashed.select("_hash").repartition(*sort_tasks(df), "_hash")
        again = dealt.groupBy("_hash").count().where("count > 1").select("_hash").checkpoint(eager=True)
        scoped = hashed.join(maybe_broadcast(again), "_hash", "left_semi")
    return (
        scoped.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.col("repeated_keys").cast("long").alias("repeated_keys"),
        )
    )


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The 23 not-null checks: NULL row count and verdict per table column."""
    parts = [
        summarize_row_checks(tables[t], row_checks(t, include_range=False, include_accepted=False))
        for t in NOT_NULL
    ]
    out = _union(parts)
    return out.select(
        "table_name",
        "column_name",
        F.col("failures").alias("null_rows"),
        verdict("failures", "severity").alias("status"),
    )


def unique_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The six uniqueness checks: repeated key values and verdict."""
    out = _union([repeated_keys(tables[t], t, k) for t, k in UNIQUE.items()])
    return out.withColumn("status", verdict("repeated_keys", F.lit(ERROR)))


def accepted_value_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Event types and health statuses within their six labels."""
    parts = []
    for t, (c, values) in ACCEPTED.items():
        parts.append(summarize_row_checks(tables[t], [RowCheck(f"accepted_{t}_{c}", t, c, not_accepted(c, values))]))
    return _union(parts).select(
        "table_name",
        "column_name",
        F.col("failures").alias("violations"),
        verdict("failures", "severity").alias("status"),
    )


def gold_range_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Fill and availability rates within 0..1 on the fact and hourly tables."""
    parts = []
    for table in ("fct_station_availability", "agg_system_hourly"):
        checks = [
            RowCheck(f"range_{t}_{c}", t, c, _range_failing(c, lo, hi, scope), sev)
            for t, c, lo, hi, scope, sev in RANGES
            if t == table
        ]
        parts.append(summarize_row_checks(tables[table], checks))
    return _union(parts).select(
        "table_name",
        "column_name",
        F.col("failures").alias("violations"),
        verdict("failures", "severity").alias("status"),
    )


REPORT_COLUMNS = ("check_name", "table_name", "column_name", "severity", "failures", "status")


def quality_report(tables: dict[str, DataFrame], include_events: bool = True) -> DataFrame:
    """One row per check of the suite: failures and pass, warn or error.

    Row-level checks share one pass per table; uniqueness and the table
    assertions are one aggregate each. Checks run only for the tables given
    (an upstream gate passes a subset). With ``include_events=False`` the
    event log's four checks are left out (40 checks over all tables).
    """
    present = {k: v for k, v in tables.items() if not (k == "silver_station_events" and not include_events)}
    parts = []
    for t in NOT_NULL:
        if t in present:
            parts.append(summarize_row_checks(present[t], row_checks(t)))
    for t, k in UNIQUE.items():
        if t not in present:
            continue
        parts.append(
            repeated_keys(present[t], t, k).select(
                F.lit(f"unique_{t}_{'_'.join(k)}").alias("check_name"),
                "table_name",
                F.col("key_columns").alias("column_name"),
                F.lit(ERROR).alias("severity"),
                F.col("repeated_keys").alias("failures"),
            )
        )
    facts = present.get("fct_station_availability")
    dim = present.get("dim_station")
    silver = present.get("silver_station_status")
    assertions = []
    if facts is not None and dim is not None:
        assertions.append(("relationship_fct_station_availability_station_key", "fct_station_availability", "station_key", ERROR, lambda: fact_key_orphans(facts, dim)))
    if silver is not None:
        assertions.append(("assert_no_schema_drift", "silver_station_status", "_rescued_data", ERROR, lambda: schema_drift_rows(silver)))
    if dim is not None:
        assertions.append(("assert_one_current_station_version", "dim_station", "is_current", ERROR, lambda: one_current_version(dim)))
    if facts is not None:
        assertions.append(("assert_no_unknown_station_facts", "fct_station_availability", "station_key", WARN, lambda: orphan_facts(facts)))
        assertions.append(("assert_catalog_capacity_is_plausible", "fct_station_availability", "capacity", WARN, lambda: implausible_capacity(facts)))
    for name, table, column, sev, make in assertions:
        parts.append(
            make().agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(name).alias("check_name"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(sev).alias("severity"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    report = _union(parts)
    return report.withColumn("status", verdict("failures", "severity")).select(*REPORT_COLUMNS)


def day_failures(rows: DataFrame, table: str) -> DataFrame:
    """Failures of a time series by ``capture_date``, for the checks whose counts can be added up over days.

    These are the row checks, unique keys (they hold the capture time, so a key
    never repeats across days) and, for clean status, rescued rows.
    """
    checks = row_checks(table)
    if table == "silver_station_status":
        checks.append(RowCheck("assert_no_schema_drift", table, "_rescued_data", F.col("_rescued_data").isNotNull()))
    parts = [summarize_row_checks(rows, checks, by=["capture_date"])]
    if table in UNIQUE:
        keys = UNIQUE[table]
        repeated = rows.groupBy("capture_date", *keys).agg(F.count("*").alias("_n"))
        found = RowCheck(f"unique_{table}_{'_'.join(keys)}", table, ",".join(keys), F.col("_n") > 1)
        parts.append(summarize_row_checks(repeated, [found], by=["capture_date"]))
    return _union(parts)


def report_by_day(spark: SparkSession, table_path: str, results_path: str, table: str) -> DataFrame:
    """The checks of :func:`day_failures` over all of a stored table, of which only changed days are read.

    Results are kept per day at ``results_path``. Columns as in :func:`quality_report`.
    """
    days = refresh_days(spark, table_path, results_path, lambda rows: day_failures(rows, table))
    total = days.groupBy("check_name", "table_name", "column_name", "severity").agg(F.sum("failures").alias("failures"))
    return total.withColumn("status", verdict("failures", "severity")).select(*REPORT_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
