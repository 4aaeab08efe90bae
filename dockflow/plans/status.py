"""Clean station status and the station event log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import (
    availability_flags,
    event_type,
    flag_is_true,
    is_notable,
    last_reported_at,
    report_lag_seconds,
    total_docks,
)
from dockflow.operators.dedup import dedup_latest, sort_tasks
from dockflow.operators.packed import pack_small, unpack_small
from dockflow.sources.tables import STATUS_COUNTERS

STATUS_KEY = ("station_id", "captured_at")

# Copies loaded at the same instant are told apart by file, rescued data,
# then readings, so reruns always keep the same whole row.
TIE_BREAKS = (
    "_source_file",
    "_rescued_data",
    *STATUS_COUNTERS,
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
)

# Bits that hold the usual readings while raw rows are shuffled; rows with others are shuffled as they are.
READING_BITS = {**dict.fromkeys(STATUS_COUNTERS, 10), "is_installed": 1, "is_renting": 1, "is_returning": 1}

SILVER_COLUMNS = (
    "station_id",
    "captured_at",
    *STATUS_COUNTERS,
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported_at",
    "report_lag_seconds",
    "total_docks",
    "is_operational",
    "is_empty",
    "is_full",
    "_rescued_data",
    "_source_file",
    "_ingested_at",
)

EVENT_COLUMNS = (
    "station_id",
    "captured_at",
    "event_type",
    "num_bikes_available",
    "num_docks_available",
    "_ingested_at",
)


def type_status(deduped: DataFrame) -> DataFrame:
    """Typed observation columns from raw status rows (flags, clocks, totals, states)."""
    flags = {c: flag_is_true(c) for c in ("is_installed", "is_renting", "is_returning")}
    typed = deduped.select(
        "station_id",
        "captured_at",
        *STATUS_COUNTERS,
        *[v.alias(k) for k, v in flags.items()],
        last_reported_at("last_reported").alias("last_reported_at"),
        report_lag_seconds("captured_at", "last_reported").alias("report_lag_seconds"),
        total_docks().alias("total_docks"),
        "_rescued_data",
        "_source_file",
        "_ingested_at",
        *[c for c in deduped.columns if c not in _RAW_COLUMNS],
    )
    states = availability_flags("is_installed", "is_renting", "is_returning")
    typed = typed.select("*", *[v.alias(k) for k, v in states.items()])
    extra = [c for c in typed.columns if c not in SILVER_COLUMNS]
    return typed.select(*SILVER_COLUMNS, *extra)


_RAW_COLUMNS = {
    "captured_at",
    "station_id",
    *STATUS_COUNTERS,
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
    "_rescued_data",
    "_source_file",
    "_ingested_at",
}


def silver_station_status(raw: DataFrame, date_clustered: bool = False, tasks: tuple[int, ...] | None = None) -> DataFrame:
    """One typed row per station and capture: the newest load wins.

    A NULL station id is one key value. Columns added to the raw table later
    (schema evolution) are carried through after the standard columns.

    With ``date_clustered``, the rows are range-partitioned once on the
    table's time partitions, capture time and station (so a capture of a large
    fleet can be split), and carry those partition columns: the deduplication window then needs no shuffle of its own (a key
    never spans two ranges) and its output is already ordered for the
    partitioned, time-sorted write, so building the table costs one shuffle
    and one sort. ``tasks`` is what :func:`sort_tasks` gives for ``raw``, where counting it would take long.
    """
    tasks = sort_tasks(raw) if tasks is None else tasks
    if not date_clustered:
        # Dealt by key first: else each task would sort all rows that it reads, and well-packed files hold very many.
        dealt = unpack_small(pack_small(raw, READING_BITS).repartition(*tasks, *STATUS_KEY), READING_BITS)
        return type_status(dedup_latest(dealt, list(STATUS_KEY), "_ingested_at", TIE_BREAKS))
    return newest_by_time(ranged_by_time(raw, tasks, "station_id"))


def ranged_by_time(raw: DataFrame, tasks: tuple[int, ...], *then: str) -> DataFrame:
    """Raw rows and their time partition columns, range-partitioned on these, capture time and the columns ``then``."""
    from dockflow.sources.sinks import time_partitions, with_time_partitions

    parts = time_partitions(raw.sparkSession)
    packed = pack_small(with_time_partitions(raw, "captured_at", parts), READING_BITS)
    return unpack_small(packed.repartitionByRange(*tasks, *parts, "captured_at", *then), READING_BITS)


def newest_by_time(ranged: DataFrame) -> DataFrame:
    """Clean status from rows of :func:`ranged_by_time`, in the same tasks."""
    from dockflow.sources.sinks import time_partitions

    keys = [*time_partitions(ranged.sparkSession), "captured_at", "station_id"]
    return type_status(dedup_latest(ranged, keys, "_ingested_at", TIE_BREAKS))


def time_ordered_status(raw: DataFrame) -> DataFrame:
    """Clean status whose tasks hold ranges of capture time, so that a table can be written without another shuffle.

    It keeps its time partition columns: rows are sorted by them, and would be sorted again by new ones.
    """
    return silver_station_status(raw, date_clustered=True)


def station_events(raw: DataFrame, label: Callable[..., Column] = event_type, extra: Sequence[Column] = ()) -> DataFrame:
    """One event per raw row in a notable state, repeats and replays kept.

    A pure per-row filter and projection, so the same function serves the
    batch table and the stream over the raw table. ``label`` gives the event type
    from the three flags; ``extra`` columns over the raw row come last.
    """
    flags = [flag_is_true(c) for c in ("is_installed", "is_renting", "is_returning")]
    return raw.where(is_notable(*flags)).select(
        "station_id",
        "captured_at",
        label(*flags).alias("event_type"),
        "num_bikes_available",
        "num_docks_available",
        "_ingested_at",
        *extra,
    )
