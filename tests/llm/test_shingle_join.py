"""The similarity join of shingle sets on small made-up texts, against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from dockflow.llm import shingle_join

WORDS = [a + b + c for a in "bdfklmnprst" for b in "aeiou" for c in ("", "n", "r", "sh")]


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice(WORDS)
    return out


def corpus() -> list[tuple]:
    """Texts of 1 to 400 words with copies and edits, a passage that many share, and odd rows."""
    rng, texts = random.Random(9), []
    passage = rng.choices(WORDS, k=40)
    for size in (1, 2, 3, 5, 9, 11, 12, 13, 14, 15, 18, 20, 22, 25, 30, 45, 60, 90, 200, 400):
        for _ in range(3):
            base = rng.choices(WORDS, k=size)
            texts += [base, base, [*base, "end"], base[1:], edited(base, 1, rng), edited(base, max(1, size // 60), rng), edited(base, max(1, size // 25), rng)]
    texts += [[*passage, *rng.choices(WORDS, k=25)] for _ in range(40)]
    rows = [" ".join(t) for t in texts] + [None, "", " \n\t ", "one", "One", "É b c", "é b c", "a\x0bb\rc", "A b  C"]
    rng.shuffle(rows)
    return [(i * 3 + 1, text, "taken", 7, "taken") for i, text in enumerate(rows)]


def plain_groups(rows: list[tuple], percent: int = 90) -> dict[int, tuple[int, int]]:
    """(set size, smallest id reachable) by comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[p : p + 3]) for p in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("limit", [None, 0, 25])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)  # families of several blocks
    if limit is not None:  # all by lists, and more by subsets than is cheap
        monkeypatch.setattr(shingle_join, "boundary", lambda sizes, percent: limit)
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, node string, size int, component_id string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_set_groups(docs).collect()}
    expected = plain_groups(corpus())
    assert found == expected and sum(i != g for i, (_, g) in expected.items()) > 150


def test_lists_connect_what_all_pairs_connect():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 400, (12, 60))
    sets = [np.unique(np.where(rng.random(60) < 0.03, rng.integers(0, 400, 60), base[i % 12])) for i in range(200)]
    sizes = np.array([len(s) for s in sets])
    a, b = shingle_join.scan_links(np.repeat(np.arange(200), sizes), np.concatenate(sets), sizes, 90)
    assert len(a) < 200
    assert all(100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j])) for i, j in zip(a, b))
    near = {(i, j) for i, j in combinations(range(200), 2) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))}
    group = list(range(200))
    for links in (set(zip(a.tolist(), b.tolist())),):
        for _ in range(200):
            for i, j in links:
                group[i] = group[j] = min(group[i], group[j])
    assert all(group[i] == group[j] for i, j in near)


def test_boundary_depends_on_the_sizes():
    assert shingle_join.boundary({}, 90) == 0
    many_small = shingle_join.boundary({12: 1000, 300: 10}, 90)
    assert 12 <= many_small < shingle_join.MOST_SMALL
    assert shingle_join.boundary({36: 1000}, 90) < 36


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.similar_set_groups(docs).collect()), key=str) == [(4, 2, 4), (5, 2, 4), (None, 2, None)]
    assert shingle_join.similar_set_groups(docs.limit(0)).count() == 0
