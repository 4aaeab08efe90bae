"""Type 2 history: one row per version of a keyed entity with a validity interval.

Two equivalent ways to maintain it:

* ``history_from_captures`` derives the whole history from a table of
  captures in one distributed pass (windows per key), for backfills;
* ``scd2_apply`` applies one new capture to the open versions, for the
  daily run.

Both follow the same rules, per key and capture ``as_of``:

==============  ===================  =========================================
Open version    In the new capture   Result
==============  ===================  =========================================
none            yes                  open a version at ``as_of``
yes             same tracked values  nothing (NULL-safe, exact comparison)
yes             any value differs    close at ``as_of``, open a new one there
yes             no                   close at ``as_of``
==============  ===================  =========================================
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.joins import maybe_broadcast


class CaptureKeyError(ValueError):
    """A capture lists a key twice or has a NULL key."""


class StaleCaptureError(ValueError):
    """A capture is older than the newest version boundary of the history."""


def _same(cols: Sequence[str], pa: str, pb: str) -> Column:
    """NULL-safe equality of every column in ``cols`` between two prefixes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(pa + c).eqNullSafe(F.col(pb + c))
    return cond


def assert_capture_keys(captures: DataFrame, key: str, ts: str) -> None:
    """Fail when any capture lists ``key`` twice or holds a NULL ``key``."""
    bad = (
        captures.groupBy(ts, key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        sample = ", ".join(f"{r[key]!r} at {r[ts]} x{r['count']}" for r in bad)
        raise CaptureKeyError(f"capture keys must be unique and non-NULL: {sample}")


def history_from_captures(
    captures: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "captured_at",
    validate: bool = True,
) -> DataFrame:
    """Type 2 history from every capture, applied in ascending ``ts``.

    A capture is the set of rows sharing ``ts``. A version is a run of
    consecutive captures listing the key with equal tracked values; it starts
    at the first capture of the run and ends at the next capture that lists the
    key differently or not at all (NULL while still open).

    The list of capture times is small (one per poll) and broadcast after a
    size check; everything else is a window per key, so the work spreads over
    keys and no key holds more rows than there are captures.
    """
    if validate:
        assert_capture_keys(captures, key, ts)
    times = captures.select(ts).distinct()
    times = times.withColumn("_next_capture", F.lead(ts).over(Window.orderBy(ts)))
    rows = captures.select(key, ts, *tracked).join(maybe_broadcast(times), ts)
    w = Window.partitionBy(key).orderBy(ts)
    unchanged = F.lit(True)
    for c in tracked:
        unchanged = unchanged & F.col(c).eqNullSafe(F.lag(c).over(w))
    prev_next = F.lag("_next_capture").over(w)
    starts = prev_next.isNull() | (prev_next != F.col(ts)) | ~unchanged
    rows = rows.withColumn("_start", starts.cast("int"))
    rows = rows.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = rows.groupBy(key, "_version").agg(
        F.min_by(F.struct(*tracked), F.col(ts)).alias("_v"),
        F.min(ts).alias("valid_from"),
        F.max_by("_next_capture", F.col(ts)).alias("valid_to"),
    )
    return versions.select(key, *[F.col("_v." + c).alias(c) for c in tracked], "valid_from", "valid_to")


def newest_boundary(history: DataFrame) -> dt.datetime | None:
    """The latest ``valid_from`` or ``valid_to`` in the history."""
    r = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("b")).first()
    return r["b"] if r else None


def scd2_apply(
    open_versions: DataFrame,
    capture: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """Apply one capture to the open versions; return the versions it touches.

    The result holds the versions still open after ``as_of`` (kept or newly
    opened) and the versions closed at ``as_of``. Versions closed earlier are
    not read. One full outer join on ``key``, then one pass that emits up to
    two rows per key.
    """
    o = open_versions.select(key, *tracked, "valid_from").alias("o")
    c = capture.select(key, *tracked).alias("c")
    j = o.join(c, F.col("o." + key) == F.col("c." + key), "full_outer")
    o_here = F.col("o." + key).isNotNull()
    c_here = F.col("c." + key).isNotNull()
    same = o_here & c_here & _same(tracked, "o.", "c.")
    as_of_lit = F.lit(as_of).cast("timestamp")
    null_ts = F.lit(None).cast("timestamp")

    def version(prefix: str, start: Column, end: Column) -> Column:
        return F.struct(
            F.col(prefix + key).alias(key),
            *[F.col(prefix + t).alias(t) for t in tracked],
            start.alias("valid_from"),
            end.alias("valid_to"),
        )

    kept = version("o.", F.col("o.valid_from"), null_ts)
    closed = version("o.", F.col("o.valid_from"), as_of_lit)
    opened = version("c.", as_of_lit, null_ts)
    out = F.when(same, F.array(kept)).otherwise(
        F.filter(
            F.array(F.when(o_here, closed), F.when(c_here, opened)),
            lambda v: v.isNotNull(),
        )
    )
    return j.select(F.explode(out).alias("_v")).select("_v.*")
