"""SimHash near-duplicate groups, found by joining a binary trie with itself.

A document's fingerprint takes each bit from the majority of its shingle
hashes. Distinct fingerprints form a binary trie. Pairs of trie nodes are
walked down together from the root, adding up the bits in which their paths
differ; a pair is dropped as soon as it exceeds the allowed distance. The top
of the trie is cut into subtries, and every pair of subtries within the
distance is one unit of work for the cluster.

A fingerprint enters the trie once, however many documents share it. A unit
returns its links as stars (at most one row per fingerprint), never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import majority_bits, settled, slices, texts
from dockflow.llm.components import connected_components

HASH_SEED = 42
# Fingerprints a subtrie holds on average.
SUBTRIE = 1 << 14


def shingle_hashes(text: str, words: int, seed: int = HASH_SEED) -> list[int]:
    """XXH64 of every run of ``words`` words, lower-cased (A-Z) and joined by one space.

    A text with fewer words gives one shingle, one without words none. Words
    are separated by ASCII white space.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(tokens), seed)] if tokens else []
    line, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    first = [0, *ends[: -words].tolist()]
    last = (ends[words - 1 :] - 1).tolist()
    return [digest(line[i:j], seed) for i, j in zip(first, last)]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(``id_col``, fingerprint): one signed 64-bit fingerprint per row of ``docs``.

    Null, empty and blank texts get fingerprint zero.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = [shingle_hashes(t, words) for t in texts(part, "text")]
                sizes = np.array([len(h) for h in hashes])
                out = np.zeros(len(hashes), np.uint64)
                if sizes.any():
                    flat = np.array([x for h in hashes for x in h], np.uint64)
                    out[sizes > 0] = majority_bits(flat, (np.cumsum(sizes) - sizes)[sizes > 0])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(out.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def trie_links(keys: np.ndarray, other: np.ndarray | None, depth: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two sorted arrays of distinct keys that differ in at most ``distance`` bits.

    Only the bits below the first ``depth`` are walked. With ``other`` None the
    trie is joined with itself and each pair comes once.
    """
    same = other is None
    tries = [_children(keys, depth)]
    tries.append(tries[0] if same else _children(other, depth))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    root = np.zeros(1, np.int64)
    todo = [(0, root, root, np.zeros(1, np.int8))]
    while todo:
        level, a, b, errors = todo.pop()
        if level == 64 - depth:
            found.append((a, b))
            continue
        if len(a) > 1 << 19:  # walk a wide front in two halves, so that memory stays bounded
            half = len(a) // 2
            todo += [(level, a[:half], b[:half], errors[:half]), (level, a[half:], b[half:], errors[half:])]
            continue
        left, right = tries[0][level], tries[1][level]
        nexts = []
        for x in (0, 1):
            for y in (0, 1):
                na, nb, wrong = left[x][a], right[y][b], errors + (x != y)
                keep = (na >= 0) & (nb >= 0) & (wrong <= distance)
                if same:
                    keep &= na <= nb
                nexts.append((na[keep], nb[keep], wrong[keep]))
        a, b, errors = (np.concatenate(parts) for parts in zip(*nexts))
        if len(a):
            todo.append((level + 1, a, b, errors))
    if not found:
        return root[:0], root[:0]
    a, b = (np.concatenate(parts) for parts in zip(*found))
    return (a[a != b], b[a != b]) if same else (a, b)


def _children(keys: np.ndarray, depth: int) -> list[np.ndarray]:
    """Per level, the child of every node for bit 0 and for bit 1 (-1: none); leaves are key indexes."""
    levels, node = [], np.zeros(len(keys), np.int64)
    for level in range(depth, 64):
        prefix = keys >> np.uint64(63 - level)
        fresh = np.append(True, prefix[1:] != prefix[:-1])
        below = np.cumsum(fresh) - 1
        child = np.full((2, node[-1] + 1), -1, np.int64)
        child[(prefix & np.uint64(1)).astype(np.int64)[fresh], node[fresh]] = below[fresh]
        levels.append(child)
        node = below
    return levels


def star_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest index its links (``a``, ``b``) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for end in (a, b):
            np.minimum.at(after, label[end], low)
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def fingerprint_links(nodes: DataFrame, distance: int, count: int, subtrie: int = SUBTRIE) -> DataFrame:
    """Links (a, b) between the ids of ``nodes`` (id, fingerprint) within ``distance`` bits.

    Fingerprints are distinct. The links join the same nodes as all pairs within
    the distance would, but number at most one per fingerprint and subtrie pair.
    """
    depth = max(0, min(40, math.ceil(math.log2(max(count, 1) / subtrie))))
    flips = [sum(1 << i for i in c) for k in range(min(distance, depth) + 1) for c in combinations(range(depth), k)]
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    spread = nodes.select("id", "fingerprint", prefix.alias("own")).withColumn(
        "flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips]))
    )
    partner = F.col("own").bitwiseXOR(F.col("flip"))
    spread = spread.select(
        "id", "fingerprint", (F.col("own") > partner).alias("second"),
        F.least("own", partner).alias("low"), F.greatest("own", partner).alias("high"),
    )

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        keys = np.ascontiguousarray(table.column("fingerprint").to_numpy()).view(np.uint64)
        second = table.column("second").to_numpy().astype(bool)
        order = np.lexsort((keys, second))
        ids, keys, cut = ids[order], keys[order], int((~second).sum())
        differ = (table.column("low")[0].as_py() ^ table.column("high")[0].as_py()).bit_count()
        if not differ:
            a, b = trie_links(keys, None, depth, distance)
        elif 0 < cut < len(keys):
            a, b = trie_links(keys[:cut], keys[cut:], depth, distance - differ)
            b = b + cut
        else:
            a = b = np.zeros(0, np.int64)
        root = star_labels(len(ids), a, b)
        leaf = root != np.arange(len(ids))
        return pa.table({"a": ids[leaf], "b": ids[root[leaf]]})

    return spread.groupBy("low", "high").applyInArrow(join, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row of ``docs``.

    Ids are distinct integers. Documents whose fingerprints differ in at most
    ``distance`` bits are linked; ``component_id`` is the smallest id that links
    reach, the row's own included. Texts without words share fingerprint zero
    and are linked like any others. An empty table gives an empty result.
    """
    marked = settled(fingerprints(docs, id_col, text_col, words).withColumnRenamed(id_col, "id"))
    nodes = settled(marked.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")))
    groups = connected_components(fingerprint_links(nodes, distance, nodes.count()))
    labels = nodes.join(groups, nodes.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
