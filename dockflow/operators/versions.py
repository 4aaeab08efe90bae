"""Operators over versioned dimensions: numbering, validity bounds, lookups, defaults."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.joins import BROADCAST_MAX_ROWS, maybe_broadcast


def number_versions(history: DataFrame, key: str, start: str = "valid_from", name: str = "version_number") -> DataFrame:
    """Number each key's versions 1, 2, ... by start time (a window per key)."""
    w = Window.partitionBy(key).orderBy(start)
    return history.withColumn(name, F.row_number().over(w).cast("int"))


def validity_bounds(
    versions: DataFrame,
    back_date_to: dt.datetime,
    number: str = "version_number",
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """Back-date every first version to ``back_date_to``; ``is_current`` when the end is open."""
    return versions.withColumn(
        start, F.when(F.col(number) == 1, F.lit(back_date_to).cast("timestamp")).otherwise(F.col(start))
    ).withColumn("is_current", F.col(end).isNull())


def surrogate_key(*cols: str | Column) -> Column:
    """md5 of the columns joined by '-' (timestamps as epoch microseconds)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.concat_ws("-", *[p.cast("string") for p in parts]))


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left equi join to a lookup table keyed by ``key`` (at most one row per key).

    The lookup side is broadcast only when its size is proven small.
    """
    return df.join(maybe_broadcast(table, max_broadcast_rows), key, "left")


def unknown_defaults(df: DataFrame, defaults: dict[str, Any]) -> DataFrame:
    """Fill NULLs of the given columns with their unknown-member values."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def current_versions(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows of the dimension valid now."""
    return dim.where(F.col(flag))


def current_version_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    columns: list[str],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach today's description of each key; keys without one keep NULLs."""
    current = current_versions(dim).select(key, *columns)
    return df.join(maybe_broadcast(current, max_broadcast_rows), key, "left")
