"""Joins whose side sizes are checked before anything is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default upper bound of rows for a broadcast side. A dimension row here is a
# few hundred bytes, so this keeps a broadcast table well under 100 MB.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a table
    of any size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small; otherwise ``df`` unchanged.

    Beyond the bound the join falls back to a sort-merge join, where adaptive
    execution splits skewed partitions (``spark.sql.adaptive.skewJoin``).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, sample_rows: int = 1_000_000) -> list:
    """Keys holding at least ``min_share`` of the rows, estimated from a random sample.

    Reads only the key column: one count, then a Bernoulli sample of about
    ``sample_rows`` rows. At most ``1 / min_share`` keys can qualify, so the
    list collected to the driver is bounded whatever the table size. Only the
    join strategy depends on it, never the join's result.
    """
    keys = df.select(key)
    total = keys.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = keys.sample(withReplacement=False, fraction=fraction, seed=17) if fraction < 1.0 else keys
    threshold = max(1, int(min_share * min(total, sample_rows)))
    rows = sample.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= threshold)
    return [r[key] for r in rows.limit(int(1 / min_share) + 1).collect()]


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str = "station_id",
    ts: str = "captured_at",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot: list | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Left interval join: same ``key`` and ``valid_from <= ts < valid_to``.

    A NULL ``valid_to`` is open. A fact on a boundary takes the newer version.
    Facts in a gap, after retirement or with a NULL key keep one row with NULL
    version columns. The version columns other than ``key`` are added to the
    fact columns; ``key`` comes from the facts.

    The equi part on ``key`` lets Spark use a hash or sort-merge join with the
    range as a residual filter, never a nested loop. The version table is
    broadcast only when its row count is proven under ``max_broadcast_rows``.
    Otherwise the join shuffles on ``key``; facts of hot keys (``hot``, or
    keys found by ``hot_keys``) are spread over ``salt_buckets`` salts by
    capture time, and only those keys' versions are copied once per salt.
    """
    v = versions.withColumnRenamed(key, "_v_key")
    cond: Column = (
        (F.col(key) == F.col("_v_key"))
        & (F.col(valid_from) <= F.col(ts))
        & (F.col(valid_to).isNull() | (F.col(ts) < F.col(valid_to)))
    )
    if fits_broadcast(v, max_broadcast_rows):
        return facts.join(F.broadcast(v), cond, "left").drop("_v_key")
    hot = hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(v, cond, "left").drop("_v_key")
    is_hot = F.col(key).isin(hot)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(ts)), F.lit(salt_buckets))).otherwise(F.lit(0))
    )
    salted_versions = v.withColumn(
        "_v_salt",
        F.explode(
            F.when(F.col("_v_key").isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    joined = salted_facts.join(salted_versions, cond & (F.col("_salt") == F.col("_v_salt")), "left")
    return joined.drop("_v_key", "_salt", "_v_salt")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """AND of ``left.k <=> right.k`` over ``keys``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
