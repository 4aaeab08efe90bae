"""Groups of documents whose word shingles mostly agree, by an exact similarity join of sets.

Sets with equal shingles count as one from the start. The others are joined in
two ways, by their size:

* Small sets list all their subsets that are as large as the overlap a link
  needs. Two sets that list the same subset are linked, without a further look.
* Large sets would have too many such subsets. They scan inverted lists, which
  hold the sets that contain a shingle, and count how often they meet each other.

The boundary is the size at which both ways together cost least, counted from
the sizes of all sets.

Lists for the whole corpus would make every holder of a common passage meet
every other one. So lists are built within families. A set that links to another
shares all but a few of its shingles, so at least one of its rarest shingles,
that few and one more, is shared as well: these shingles alone decide who meets.
Shingles that no other set has take such a place without a meeting, and most
documents drop out that way. Families with many shingles are cut into blocks
that meet pairwise. A family returns links enough to connect what belongs
together, never all pairs.

Hashes of 63 bits stand for shingles and for sets.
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

from dockflow.llm.common import mixed, run_hashes, settled, slices
from dockflow.llm.components import connected_components
from dockflow.llm.vectors import stored
from dockflow.operators.joins import maybe_broadcast
from dockflow.session import new_workspace

# Sets above this size never list subsets.
MOST_SMALL = 40
# One of so many shingles is counted over the corpus, more where a set has too few.
COUNTED = 4
# Shingles in one block of a family.
BLOCK_SHINGLES = 1 << 20


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: bytes, words: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower case.

    ASCII white space separates words. Fewer words give one run, none an empty set.
    """
    tokens = text.lower().split()
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    if 0 < len(hashes) < words:
        hashes = mixed(hashes + np.uint64(len(hashes)))
    return np.unique(run_hashes(hashes, words) >> np.uint64(1)) if len(hashes) else hashes


def set_hash(shingles: np.ndarray) -> int:
    """One non-negative hash for a set."""
    return int(mixed(mixed(shingles + np.uint64(7)).sum(dtype=np.uint64)[None] + np.uint64(len(shingles)))[0] >> np.uint64(1))


def needed(a: int, b: int, percent: int) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` share at least if they are linked."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def subset_count(size: int, percent: int) -> int:
    """Subsets that a set of ``size`` lists."""
    overlaps = [(other, needed(size, other, percent)) for other in partner_sizes(size, percent)]
    return sum(math.comb(size, c) for other, c in overlaps if c <= min(size, other) and not size == other == c)


def subset_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each subset that a partner may list too, and whether this set is the smaller of the two.

    A key stands for the sizes of both sets and the subset.
    """
    size, marks = len(shingles), mixed(shingles + np.uint64(11))
    keys, smaller = [], []
    for other in partner_sizes(size, percent):
        c = needed(size, other, percent)
        if c > min(size, other) or size == other == c:
            continue
        left_out = np.array(list(combinations(range(size), size - c)), np.int64).reshape(math.comb(size, c), size - c)
        low, high = sorted((size, other))
        rest = marks.sum(dtype=np.uint64) - marks[left_out].sum(axis=1, dtype=np.uint64)
        keys.append(mixed(rest + np.uint64(low << 32 | high)) >> np.uint64(1))
        smaller.append(np.full(len(left_out), size <= other))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    return np.concatenate(keys), np.concatenate(smaller)


def boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size whose sets list subsets, so that the work for all ``sizes`` (size: sets) is least.

    A subset is one row to sort. A large set has the counted shingles sorted
    three times and all its shingles scanned. Sets just below the boundary do both.
    """
    def work(size: int) -> int:
        return 3 * max(size // COUNTED, size - needed(size, size, percent) + 1) + size

    def total(limit: int) -> int:
        listing = sum(n * subset_count(s, percent) for s, n in sizes.items() if s <= limit)
        return listing + sum(n * work(s) for s, n in sizes.items() if s >= percent * (limit + 1) / 100)

    return min(range(MOST_SMALL + 1), key=total)


def _sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, size, node) of every document; ``node`` is equal for equal sets, and null without shingles or id."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            for part in slices(batch, "text"):
                found = [shingle_set(t or b"", words, known) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in found], pa.int64()), pa.array([set_hash(s) if len(s) and known_id else None for s, known_id in zip(found, part.column("id").is_valid().to_pylist())], pa.int64())],
                    names=["id", "size", "node"],
                )

    return source.mapInArrow(run, "id long, size long, node long")


def _shingle_rows(docs: DataFrame, text_col: str, words: int, percent: int, small: int) -> DataFrame:
    """(key, node, size, counted, smaller): subsets of small sets, and counted shingles of the others.

    ``smaller`` is null for shingles. ``counted`` is how many shingles the set
    has sent. Repeats of a set within a task are left out.
    """
    limit = np.uint64((1 << 63) // COUNTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = _Words(), set()
        for batch in batches:
            for part in slices(batch, "text"):
                columns = []
                for text in part.column("text").to_pylist():
                    shingles = shingle_set(text or b"", words, known)
                    size = len(shingles)
                    node = set_hash(shingles) if size else None
                    if node is None or node in seen:
                        continue
                    seen.add(node)
                    if size <= small:
                        keys, smaller = subset_keys(shingles, percent)
                        columns.append((keys, node, size, 0, smaller.astype(np.int8)))
                    if size * 100 >= percent * (small + 1):
                        own = size - -(-percent * size // 100) + 1
                        keys = shingles[: max(own, int(np.searchsorted(shingles, limit)))]
                        columns.append((keys, node, size, len(keys), np.full(len(keys), -1, np.int8)))
                if columns:
                    keys, *rest, smaller = zip(*columns)
                    lengths = [len(k) for k in keys]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).astype(np.int64)), *[pa.array(np.repeat(np.array(r, np.int64), lengths)) for r in rest], pa.array(np.concatenate(smaller))],
                        names=["key", "node", "size", "counted", "smaller"],
                    )

    source = docs.select(F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, "key long, node long, size long, counted long, smaller byte")


def _subset_links(rows: DataFrame) -> DataFrame:
    """Links between small sets that list the same subset.

    All who list a subset link to one of the smaller sets in question, which shares enough with each of them.
    """
    hubs = rows.groupBy("key").agg(F.min(F.when(F.col("smaller") == 1, F.col("node"))).alias("hub"), F.max("node").alias("most"), F.min("node").alias("least"))
    hubs = hubs.where("hub is not null and least < most").select("key", "hub")
    return rows.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _families(rows: DataFrame, percent: int) -> DataFrame:
    """(node, family): large sets that may be linked, directly or through others."""
    counts = rows.groupBy("key").agg(F.count("*").alias("holders"), F.min("node").alias("least"), F.max("node").alias("most"))
    shared = rows.join(counts.where("least < most").select("key", "holders"), "key")
    # Counted shingles come first, the rarest at the front; those beyond follow in order of their hashes.
    beyond = F.col("key") >= F.lit((1 << 63) // COUNTED)
    place = F.struct(beyond.alias("beyond"), F.when(beyond, 0).otherwise(F.col("holders")).alias("holders"), "key")
    own = shared.groupBy("node").agg(F.first("size").alias("size"), F.first("counted").alias("counted"), F.collect_set(place).alias("places"))
    # A linked set lacks at most this many shingles; those without another holder come first of all.
    lacking = F.expr(f"size - (size * {percent} + 99) div 100")
    left = (lacking + 1 - (F.col("counted") - F.size("places"))).cast("int")
    rare = own.where(left > 0).select("node", F.explode(F.slice(F.sort_array("places"), 1, left)).alias("place")).select("node", "place.key")
    rare = settled(rare)
    hubs = rare.groupBy("key").agg(F.min("node").alias("hub"))
    meetings = rare.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(meetings).withColumnRenamed("component", "family")


def scan_links(owners: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets 0, 1, ... as all links at ``percent`` similarity or more do.

    ``owners`` and ``shingles`` list the members of all sets, ordered by owner.
    Starting from one set, each scan of the lists of a set's shingles counts what
    it shares with sets not reached yet; those close enough are scanned next.
    """
    order = np.argsort(shingles, kind="stable")
    _, number, lengths = np.unique(shingles[order], return_inverse=True, return_counts=True)
    lists = owners[order]
    starts = np.cumsum(lengths) - lengths
    own = np.empty(len(shingles), np.int64)
    own[order] = number
    first = np.cumsum(sizes) - sizes
    waiting = np.ones(len(sizes), bool)
    a, b = [], []
    for root in range(len(sizes)):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached and waiting.any():
            at = reached.pop()
            mine = own[first[at] : first[at] + sizes[at]]
            mine = mine[lengths[mine] > 1]
            if not len(mine):
                continue
            run = lengths[mine]
            hits = np.repeat(starts[mine] - np.cumsum(run) + run, run) + np.arange(run.sum())
            common = np.bincount(lists[hits], minlength=len(sizes))
            near = np.flatnonzero(waiting & (common * 100 >= percent * (sizes + sizes[at] - common)))
            waiting[near] = False
            reached += near.tolist()
            a += [at] * len(near)
            b += near.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def _list_links(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Links between large sets; ``members`` has one document per set: id, node, size, family."""
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(maybe_broadcast(blocks), "family")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    chosen = source.join(maybe_broadcast(members.drop("size")), "id").select("family", "node", "blocks", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            for part in slices(batch, "text"):
                found = [shingle_set(t or b"", words, known).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("family", "node", "blocks")], pa.array(found, pa.binary())], names=["family", "node", "blocks", "shingles"])

    def join(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in found], np.int64)
        a, b = scan_links(np.repeat(np.arange(len(nodes)), sizes), np.concatenate(found), sizes, percent)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    # Each set goes to the pairs of blocks that its own block is part of.
    own, other = F.pmod(F.hash("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = chosen.mapInArrow(read, "family long, node long, blocks int, shingles binary").select("family", "node", "shingles", own.alias("own"), other.alias("other"))
    pairs = dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "shingles")
    return pairs.groupBy("family", "low", "high").applyInArrow(join, "a long, b long")


def similar_set_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    Ids are distinct integers. Two documents are linked when the shingles they
    share are at least ``percent`` percent of those that either has. The component
    is the smallest id that links reach, the document's own included. Null, empty
    and blank texts have no shingles and no links. A row with a null id has no
    component and links nothing. An empty table gives an empty result.
    """
    marked = settled(_sets(docs, id_col, text_col, words))
    docs = docs.where(F.col(id_col).isNotNull())
    nodes = settled(marked.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size")))
    small = boundary(dict(nodes.where(F.col("size") <= 2 * MOST_SMALL).groupBy("size").count().collect()), percent)
    rows = stored(_shingle_rows(docs, text_col, words, percent, small), f"{new_workspace(docs.sparkSession, 'sets')}/shingles")
    families = _families(rows.where("smaller < 0"), percent).withColumnRenamed("node", "member")
    members = settled(nodes.join(families, nodes.node == families.member).select("id", "node", "size", "family"))
    links = _list_links(docs, members, id_col, text_col, words, percent).unionByName(_subset_links(rows.where("smaller >= 0")))
    groups = connected_components(links).withColumnRenamed("node", "member")
    labelled = nodes.join(groups, nodes.node == groups.member, "left").select("node", F.coalesce("component", "node").alias("group"), "id")
    least = labelled.groupBy("group").agg(F.min("id").alias("least"))
    labels = labelled.join(least, "group").select(F.col("node").alias("member"), "least")
    return marked.join(labels, marked.node == labels.member, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )
