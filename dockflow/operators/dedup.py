"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rows that one task sorts at most. A status row takes some 300 bytes there, so the sort stays in memory.
SORTED_ROWS = 750_000


def sort_tasks(rows: DataFrame) -> tuple[int, ...]:
    """The number of tasks that ``rows`` need to be sorted in memory, as first argument of a repartition.

    Empty where the session's own number of tasks is enough. Rows of a Parquet
    table are counted from the file footers.
    """
    spark = rows.sparkSession
    needed = ceil(rows.count() / SORTED_ROWS)
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return (needed,) if needed > usual else ()


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "_ingested_at",
    tie_breaks: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` (NULL is a value): the row with the greatest ``order_by``.

    Ties are broken by ``tie_breaks`` descending (default: every other column),
    so reruns keep the same whole row. Spark plans ``row_number() == 1`` as a
    per-task top-1 before the shuffle (``WindowGroupLimit``), so a key repeated
    by replays costs one shuffled row per task, and a key is the pair of
    station and capture time, which no single station can make hot.
    """
    if tie_breaks is None:
        tie_breaks = [c for c in df.columns if c not in keys and c != order_by]
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breaks]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
