"""k-means over whole-number vectors, with distance bounds that outlive a round.

For every vector and centroid the last evaluated distance is stored with the
round it dates from, and the positions of the centroids in all rounds are kept.
A stored distance is then off by at most the way from the centroid's old place
to its new one. That is the norm of its total displacement, which is never more
than the sum of its moves and far less when a centroid wanders back and forth.
Only centroids that these bounds cannot rule out are compared again, exactly,
in whole numbers; so the result equals that of comparing all of them.

Between rounds the vectors and their bounds lie in a table of the shared folder.
A round sends k partial sums per task; the centroids, k vectors a round, are all
that the Spark driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.vectors import digest, drop_stored, lists, matrix, squared_distance, stored, whole_vectors
from dockflow.session import new_workspace

# Allows for the rounding of square roots, relative to the lengths compared.
ROUNDING = 1e-9


@dataclass
class Bounds:
    """Of some vectors: the assigned cluster, and per centroid the last squared distance and its round."""

    cluster: np.ndarray
    seen: np.ndarray
    seen_in: np.ndarray


def reassign(vectors: np.ndarray, bounds: Bounds, history: np.ndarray, distances: bool = False) -> int:
    """Move ``bounds.cluster`` to the nearest centroid of the newest round; return the number of evaluations.

    ``history`` holds the centroids of all rounds, shape (rounds, k, components).
    Ties go to the smaller number. With ``distances``, the distance to the
    assigned centroid is evaluated for every vector.
    """
    newest, now = len(history) - 1, history[-1]
    k, rows = len(now), np.arange(len(vectors))
    moved = np.sqrt(((history - now) ** 2).sum(axis=2).astype(float))[bounds.seen_in, np.arange(k)]
    length = np.sqrt(bounds.seen.astype(float))
    slack = ROUNDING * (length + moved + 1)
    low, high = length - moved - slack, (length + moved + slack)[rows, bounds.cluster]
    low[rows, bounds.cluster] = np.inf
    unsure = rows if distances else rows[low.min(axis=1, initial=np.inf) <= high]
    own = bounds.cluster[unsure]
    best = squared_distance(vectors[unsure], now[own])
    bounds.seen[unsure, own], bounds.seen_in[unsure, own] = best, newest
    evaluated = len(unsure)
    failed = low[unsure] <= np.sqrt(best.astype(float))[:, None] * (1 + ROUNDING)
    for j in range(k):
        at = np.flatnonzero(failed[:, j])
        found = squared_distance(vectors[unsure[at]], now[j])
        bounds.seen[unsure[at], j], bounds.seen_in[unsure[at], j] = found, newest
        nearer = (found < best[at]) | ((found == best[at]) & (j < own[at]))
        best[at[nearer]], own[at[nearer]] = found[nearer], j
        evaluated += len(at)
    bounds.cluster[unsure] = own
    return evaluated


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has the kept rows with ``cluster`` and ``distance`` (squared); ``centroids`` one row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray

    def summary(self) -> DataFrame:
        """Per cluster: cluster, cluster_inertia (its summed distances), inertia (of all) and centroid_sha256."""
        sums = {r.cluster: r.total for r in self.assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
        rows = [(j, sums.get(j, 0), sum(sums.values()), digest(c)) for j, c in enumerate(self.centroids)]
        return self.assigned.sparkSession.createDataFrame(
            rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
        )


def cluster_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 64,
    k: int = 16, rounds: int = 3, scale: int = 64, seed: str = "1",
) -> Clustering:
    """Cluster the vectors of ``rows`` that have exactly ``components`` components, all finite.

    Components become floor(``scale`` * x). The first centroids are the ``k``
    vectors whose ids give the smallest SHA-256 of ``seed:id`` (null ids last;
    repeated ids in order of their vectors). Every round assigns all vectors and
    moves each centroid to the floor of its vectors' mean; a centroid without
    vectors stays. Fewer than ``k`` vectors give fewer clusters, none an empty
    result. Other columns of ``rows`` do not matter.
    """
    spark, folder = rows.sparkSession, new_workspace(rows.sparkSession, "clusters")
    kept = rows.where(F.size(vector_col) == components).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    table = stored(whole_vectors(kept, "vector", scale), f"{folder}/vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = table.orderBy(place.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        empty = table.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clustering(empty.withColumnRenamed("id", id_col), np.zeros((0, components), np.int64))
    history = np.array([[r.vector for r in first]], np.int64)
    k = len(first)
    # A distance of zero in round zero rules nothing out.
    zeros = F.array_repeat(F.lit(0).cast("long"), k)
    table = table.select("*", F.lit(0).alias("cluster"), zeros.alias("seen"), zeros.cast("array<int>").alias("seen_in"))
    path = f"{folder}/vectors"
    for step in range(rounds + 1):
        last = step == rounds
        before, before_path, path = table, path, f"{folder}/{step}"
        table = stored(table.mapInArrow(_assigner(history, last), table.schema), path)
        drop_stored(before, before_path)
        if not last:
            history = np.concatenate([history, _moved(table, history[-1])[None]])
    distance = F.element_at("seen", F.col("cluster") + 1)
    return Clustering(table.select(F.col("id").alias(id_col), "cluster", distance.alias("distance")), history[-1])


def _assigner(history: np.ndarray, distances: bool):
    k, components = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = Bounds(
                np.array(batch.column("cluster"), np.int64), matrix(batch, "seen", k), matrix(batch, "seen_in", k)
            )
            reassign(matrix(batch, "vector", components), bounds, history, distances)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("vector"), pa.array(bounds.cluster.astype(np.int32)),
                    lists(bounds.seen), lists(bounds.seen_in.astype(np.int32)),
                ],
                names=["id", "vector", "cluster", "seen", "seen_in"],
            )

    return run


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after moving to the floor of their vectors' mean."""
    k, components = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, components), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster = np.array(batch.column("cluster"), np.int64)
            np.add.at(sums, cluster, matrix(batch, "vector", components))
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), lists(sums[used])], names=["cluster", "vectors", "sums"]
        )

    parts = table.select("vector", "cluster").mapInArrow(add_up, "cluster long, vectors long, sums array<long>")
    merged = parts.select("cluster", "vectors", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum("col").alias("total"), F.sum("vectors").alias("vectors")
    )
    after = centroids.copy()
    for row in merged.collect():
        after[row.cluster, row.pos] = row.total // row.vectors
    return after
