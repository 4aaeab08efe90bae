"""Vector operators on small made-up vectors, against plain versions in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from dockflow.llm import centroid_clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code string"


def rows(components: int = 64) -> list[tuple]:
    """Vectors around six centres, with copies and ties, and odd rows: null, short, empty, null or non-finite components."""
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(components)] for _ in range(6)]
    out = [(i * 3, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)], i % 4 or None, "taken", "taken") for i in range(400)]
    out += [(2000 + i, out[7][1], 1, "", "") for i in range(150)]  # one vector many times
    odd = [None, [], [0.5], [None] * components, [math.nan] * components, [math.inf] + [0.0] * (components - 1)]
    return out + [(3000 + i, v, None, "", "") for i, v in enumerate(odd)]


def whole(found: list[tuple], scale: int, components: int = 64) -> dict[int, list[int]]:
    sound = [(i, v) for i, v, *_ in found if v and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    return {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in sound}


def nearest(vector: list[int], centres: list[list[int]]) -> tuple[int, int]:
    """(squared distance, number) of the nearest centre."""
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), j) for j, c in enumerate(centres))


def moved(centres: list[list[int]], vectors: list[list[int]]) -> list[list[int]]:
    groups: dict[int, list] = {}
    for v in vectors:
        groups.setdefault(nearest(v, centres)[1], []).append(v)
    return [[sum(x) // len(x) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centres)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def test_clusters_equal_those_of_comparing_all(vectors):
    kept = whole(rows(), 64)
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:16]]
    for _ in range(3):
        centres = moved(centres, list(kept.values()))
    found = centroid_clustering.cluster_vectors(vectors)
    assert found.centroids.tolist() == centres
    assert {r.vec_id: (r.distance, r.cluster) for r in found.assigned.collect()} == {i: nearest(v, centres) for i, v in kept.items()}
    summary = {r.cluster: r for r in found.summary().collect()}
    assert len(summary) == 16 and {r.inertia for r in summary.values()} == {sum(nearest(v, centres)[0] for v in kept.values())}
    assert summary[3].centroid_sha256 == hashlib.sha256(",".join(map(str, centres[3])).encode()).hexdigest()


def test_bounds_spare_evaluations_and_lose_no_vector():
    rng = np.random.default_rng(2)
    places = rng.integers(-200, 200, (8, 5))
    vectors = places[rng.integers(0, 8, 2000)] + rng.integers(-40, 40, (2000, 5))
    history, evaluated = places[None], 0
    bounds = centroid_clustering.Bounds(np.zeros(2000, np.int64), np.zeros((2000, 8), np.int64), np.zeros((2000, 8), np.int64))
    for step in range(12):  # centroids that wander back and forth
        evaluated += centroid_clustering.reassign(vectors, bounds, history)
        apart = ((vectors[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (bounds.cluster == apart.argmin(axis=1)).all()
        history = np.concatenate([history, history[-1:] + rng.integers(-9, 10, (1, 8, 5)) * (-1) ** step])
    assert evaluated < 12 * 2000 * 8 / 3


def test_codes_equal_those_of_comparing_all(vectors):
    kept = whole(rows(), 256)
    cut = {i: [v[p : p + 4] for p in range(0, 64, 4)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(kept)[:64]] for p in range(16)]
    for _ in range(2):
        books = [moved(book, [c[p] for c in cut.values()]) for p, book in enumerate(books)]
    found = vector_codes.encode_vectors(vectors, carry=("label",))
    assert found.codebooks.tolist() == books
    label = {i: x for i, _, x, *_ in rows()}
    for row in found.coded.collect():
        best = [nearest(part, book) for part, book in zip(cut.pop(row.vec_id), books)]
        assert list(row.code) == [j for _, j in best] and row.error == sum(d for d, _ in best) and row.label == label[row.vec_id]
    assert not cut


def test_pivots_spare_evaluations():
    rng = np.random.default_rng(3)
    entries, parts = rng.integers(-99, 99, (64, 4)), rng.integers(-99, 99, (3000, 4))
    pivots = vector_codes.choose_pivots(entries)
    code, best, evaluated = vector_codes.nearest_entries(parts, vector_codes.distances(parts, pivots).astype(np.float32), entries, pivots)
    apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (code == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all() and evaluated < 3000 * 64 / 4


def test_few_or_no_vectors(spark, vectors):
    none, two = vectors.limit(0), vectors.where("vec_id in (0, 3, 3000)")
    assert centroid_clustering.cluster_vectors(none).assigned.count() == 0 and vector_codes.encode_vectors(none).coded.count() == 0
    assert centroid_clustering.cluster_vectors(none).summary().count() == 0
    assert {r.distance for r in centroid_clustering.cluster_vectors(two).assigned.collect()} == {0}
    assert {r.error for r in vector_codes.encode_vectors(two).coded.collect()} == {0}


def test_components_too_large_to_compare_stop_the_job(spark):
    huge = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="too large"):
        centroid_clustering.cluster_vectors(huge)
