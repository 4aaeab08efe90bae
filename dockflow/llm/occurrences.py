"""Finds which parts of a corpus occur elsewhere in it, block by block.

Documents are dealt into blocks of neighbouring ids and bounded size. A block
asks about the hashes of some of its substrings; each hash goes to one of many
buckets, and a bucket, sorting what it got, answers for every hash whether an
earlier block, or any other block, has it too. Questions travel as packed
arrays, each hash once per block, and answers as bits in the same order. So a
passage that a third of all documents share still loads no bucket with more
than one entry per block, and the text itself is shuffled once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import mixed

BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
ASKED = "bucket int, block int, hashes binary, notes binary"
ANSWERED = "block int, bucket int, earlier binary, elsewhere binary, notes binary"


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, id, text) and the size of all texts in bytes. Smaller ids are in the same or in earlier blocks.

    Ids are integers. Blocks hold equal numbers of documents, ``block_bytes`` on average.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // block_bytes)
    if parts < 2:
        return source.select(F.lit(0).alias("block"), "id", "text"), total
    cuts = source.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    edges = [-float("inf"), *sorted(set(map(float, cuts))), float("inf")]
    dealt = Bucketizer(splits=edges, inputCol="_id", outputCol="_block", handleInvalid="keep").transform(
        source.withColumn("_id", F.col("id").cast("double"))
    )
    return dealt.select(F.col("_block").cast("int").alias("block"), "id", "text"), total


@dataclass
class Block:
    """The documents of a block in order of their ids, their bytes joined."""

    ids: list[int | None]
    data: bytes
    ends: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Block:
        rows = sorted(zip(table.column("id").to_pylist(), table.column("text").to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
        parts = [(text or "").encode("utf-8") for _, text in rows]
        return Block([i for i, _ in rows], b"".join(parts), np.cumsum([len(p) for p in parts], dtype=np.int64))

    @property
    def starts(self) -> np.ndarray:
        return np.append(0, self.ends[:-1])


class Rolling:
    """Hashes of any substrings of some bytes, in constant time each."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _base = 0x9E3779B97F4A7C15

    def __init__(self, data: bytes) -> None:
        n = len(data)
        if len(Rolling._powers) <= n:
            for name, factor in (("_powers", self._base), ("_inverses", pow(self._base, -1, 1 << 64))):
                steps = np.full(n + 1, factor, np.uint64)
                steps[0] = 1
                setattr(Rolling, name, np.multiply.accumulate(steps))
        letters = mixed(np.arange(1, 257, dtype=np.uint64))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[np.frombuffer(data, np.uint8)] * Rolling._powers[:n], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; two halves are hashed apart, which guards against regular text."""
        middle = (start + end) // 2
        first, second = (
            (self._sums[j] - self._sums[i]) * Rolling._inverses[i] for i, j in ((start, middle), (middle, end))
        )
        return mixed(mixed(first) + second)


def bucket_count(hashes: int) -> int:
    return max(1, -(-8 * hashes // BUCKET_BYTES))


def ask(block: int, hashes: np.ndarray, buckets: int, notes: bytes = b"", brief: bool = False) -> pa.Table:
    """Rows that carry a block's hashes to their buckets, and its notes to itself.

    ``brief`` sends half of each hash, for questions where a few wrong yeses do no harm.
    """
    hashes = np.unique(hashes)
    edges = np.searchsorted(hashes, _edges(buckets)).tolist() + [len(hashes)]
    if brief:  # the place within the bucket, to 32 bits
        hashes = ((hashes * np.uint64(buckets)) >> np.uint64(32)).astype(np.uint32)
    parts = [hashes[i:j].tobytes() for i, j in zip(edges, edges[1:])]
    own = block % buckets
    sent = [b for b in range(buckets) if parts[b] or b == own]
    return pa.table(
        [
            pa.array(sent, pa.int32()), pa.array([block] * len(sent), pa.int32()),
            pa.array([parts[b] for b in sent], pa.binary()), pa.array([notes if b == own else None for b in sent], pa.binary()),
        ],
        ["bucket", "block", "hashes", "notes"],
    )


def _edges(buckets: int) -> np.ndarray:
    return np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)


def _answer(asked: pa.Table, kind: type) -> pa.Table:
    """For one bucket: which hashes of each block are also in an earlier, and in any other block."""
    order = np.argsort(asked.column("block").to_numpy(), kind="stable")
    asked = asked.take(pa.array(order))
    parts = [np.frombuffer(h, kind) for h in asked.column("hashes").to_pylist()]
    every = np.concatenate(parts)
    place = np.argsort(every, kind="stable")  # equal hashes stay in the order of their blocks
    ranked = every[place]
    same = ranked[1:] == ranked[:-1]
    earlier, elsewhere = np.zeros(len(every), bool), np.zeros(len(every), bool)
    earlier[place[1:]] = same
    elsewhere[place[1:]] = same
    elsewhere[place[:-1]] |= same
    edges = np.cumsum([0, *map(len, parts)]).tolist()
    packed = [pa.array([np.packbits(bits[i:j]).tobytes() for i, j in zip(edges, edges[1:])], pa.binary()) for bits in (earlier, elsewhere)]
    return pa.table(
        [asked.column("block"), asked.column("bucket"), *packed, asked.column("notes")],
        ["block", "bucket", "earlier", "elsewhere", "notes"],
    )


@dataclass
class Answers:
    """What the buckets said about a block's hashes."""

    earlier: np.ndarray
    elsewhere: np.ndarray
    repeated: np.ndarray
    notes: bytes

    @staticmethod
    def read(table: pa.Table, hashes: np.ndarray, buckets: int) -> Answers:
        """Aligned with ``hashes``, which are those that the block asked about, in any order."""
        distinct, back, count = np.unique(hashes, return_inverse=True, return_counts=True)
        edges = np.searchsorted(distinct, _edges(buckets)).tolist() + [len(distinct)]
        bits, notes = np.zeros((2, len(distinct)), bool), b""
        for bucket, earlier, elsewhere, note in zip(*(table.column(c).to_pylist() for c in ("bucket", "earlier", "elsewhere", "notes"))):
            i, j = edges[bucket], edges[bucket + 1]
            for row, packed in zip(bits, (earlier, elsewhere)):
                row[i:j] = np.unpackbits(np.frombuffer(packed, np.uint8), count=j - i)
            notes = note if note is not None else notes
        return Answers(bits[0][back], bits[1][back], (count > 1)[back], notes)


def answers(asked: DataFrame, brief: bool = False) -> DataFrame:
    """Answers to the questions of all blocks (all ``brief`` or none)."""

    def answer(table: pa.Table) -> pa.Table:
        return _answer(table, np.uint32 if brief else np.uint64)

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def with_answers(blocks: DataFrame, answered: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring the answers back to their blocks."""
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(run, schema)


def packed(flags: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(flags).tobytes(), 1)


def unpacked(notes: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(notes), np.uint8), count=count).astype(bool)


def runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist())
