"""Benchmark decontamination: finds benchmark items copied, even with edits, into documents.

A document is compared with an item through windows of the item's own length
in words. Window and item get SimHash fingerprints. An index over the eight
bytes of the items' fingerprints finds every item within the allowed Hamming
distance: that many differing bits leave at least one byte with at most one
wrong bit. A weighted Jaccard similarity of word shingles then decides, so no
document goes for a fingerprint alone.

An item too short for a shingle is looked up among the document's runs of as
many words as it has. In scripts without spaces each character counts as a word.

Windows without a single shingle of any item have similarity zero; they are
passed over before fingerprinting, which loses nothing.

Items are taken in blocks of bounded size, each matched on its own, so the
benchmark may be of any size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import majority_bits, run_hashes, word_hashes, word_units

DISTANCE = 15  # at most 15: then one of eight bytes has at most one wrong bit
BLOCK_BYTES = 8 << 20  # benchmark text that one pass holds in memory
ONE_WRONG = np.array([[v ^ m for m in (0, *(1 << i for i in range(8)))] for v in range(256)])


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared shingles over all shingles, repeats counted."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared) if shared else 0.0


class Items:
    """One block of benchmark items, indexed by shingle and by fingerprint bytes."""

    def __init__(self, items: list[tuple[int, str]], words: int) -> None:
        hashed: list[tuple[int, np.ndarray]] = []
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # ids by word count and hash
        for i, text in items:
            own = word_hashes(word_units(text))
            if len(own) >= words:
                hashed.append((i, run_hashes(own, words)))
            elif len(own):
                self.short[len(own)][int(run_hashes(own, len(own))[0])].append(i)
        self.short = {size: dict(ids) for size, ids in self.short.items()}
        self.words = words
        self.ids = [i for i, _ in hashed]
        self.counts = [Counter(h.tolist()) for _, h in hashed]
        self.lengths = np.array([len(h) for _, h in hashed], np.int64)
        flat = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in hashed)])
        self.holders: dict[int, set[int]] = defaultdict(set)  # items by shingle
        for item, (_, h) in enumerate(hashed):
            for shingle in h.tolist():
                self.holders[shingle].add(item)
        self.known = np.array(sorted(self.holders), np.uint64)
        self.prints = majority_bits(flat, np.cumsum(self.lengths) - self.lengths) if hashed else flat
        self.by_byte: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(8)]
        for item, own in enumerate(self.prints.view(np.uint8).reshape(-1, 8).tolist()):
            for block, value in enumerate(own):
                self.by_byte[block][value].append(item)

    def near(self, fingerprint: np.uint64, distance: int) -> list[int]:
        """All items whose fingerprints differ from this one in at most ``distance`` bits."""
        own = np.array([fingerprint]).view(np.uint8)
        found = sorted({i for b, v in enumerate(own) for w in ONE_WRONG[v].tolist() for i in self.by_byte[b].get(w, ())})
        return [i for i in found if (int(self.prints[i]) ^ int(fingerprint)).bit_count() <= distance]

    def matches(self, text: str, least: float, distance: int) -> list[int]:
        """Ids of the items that some window of the text resembles."""
        own = word_hashes(word_units(text))
        short = [
            i for size, ids in self.short.items() if len(own) >= size
            for h in ids.keys() & set(run_hashes(own, size).tolist()) for i in ids[h]
        ]
        return sorted(short) + self._long_matches(run_hashes(own, self.words), least, distance)

    def _long_matches(self, hashes: np.ndarray, least: float, distance: int) -> list[int]:
        """Ids of the items with shingles that some window of the text's shingles resembles."""
        if not len(hashes) or not len(self.known):
            return []
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == hashes)
        shared = set().union(*(self.holders[h] for h in set(hashes[hits].tolist())))
        found: set[int] = set()
        for size in sorted({int(self.lengths[i]) for i in shared}):
            width = min(size, len(hashes))
            start = np.arange(len(hashes) - width + 1)
            # A window similar enough has at least this many shingles that items know.
            known = np.searchsorted(hits, start + width) - np.searchsorted(hits, start)
            for first in start[known >= max(1, least * width)].tolist():
                window = hashes[first : first + width]
                for item in self.near(majority_bits(window, np.zeros(1, np.int64))[0], distance):
                    if item not in found and weighted_similarity(self.counts[item], Counter(window.tolist())) >= least:
                        found.add(item)
        return [self.ids[i] for i in sorted(found)]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark rows in lists of about ``limit`` bytes of text."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text or ""))
        size += len(text or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matcher(index: Broadcast, least: float, distance: int) -> Callable[[Column], Column]:
    @F.arrow_udf("array<bigint>")
    def match(column: pa.Array) -> pa.Array:
        return pa.array([index.value.matches(t.as_py() or "", least, distance) for t in column], pa.list_(pa.int64()))

    return match.asNondeterministic()


def with_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    words: int = 5,
    least: float = 0.8,
    distance: int = DISTANCE,
) -> DataFrame:
    """``docs`` with a column ``items``: the ids of the benchmark items each text holds.

    An item counts when a window of the text resembles it with a weighted
    similarity of at least ``least``. Words are compared in lower case without
    punctuation. An item of fewer than ``words`` words counts wherever a text has
    all of them in a row. Null or wordless texts and items never match. Every row of ``docs``
    gives one row, and an empty benchmark matches nothing.
    """
    items = benchmark.select(F.col(item_col).cast("long"), F.col(text_col))
    found = [F.array().cast("array<bigint>")]
    for block in _blocks(items, BLOCK_BYTES):
        index = docs.sparkSession.sparkContext.broadcast(Items(block, words))
        found.append(_matcher(index, least, distance)(F.col(text_col)))
    return docs.drop("items").withColumn("items", F.array_distinct(F.concat(*found)))
