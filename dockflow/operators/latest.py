"""Rows at a table-wide maximum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_capture(df: DataFrame, ts: str = "captured_at") -> DataFrame:
    """Rows whose ``ts`` equals the maximum ``ts`` of the whole table, ties kept.

    This is the newest capture as a whole, not the newest row per key. The
    maximum is a one-row aggregate joined back by broadcast, so the table is
    scanned twice but never shuffled. An empty table gives no rows.
    """
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(ts) == F.col("_newest")).drop("_newest")
