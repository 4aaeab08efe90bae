"""Cuts byte strings that occur more than once, by blockwise suffix sorting with a difference cover.

Every suffix of every text would be sorted by its first ``length`` bytes;
suffixes that tie start a repeated string. Sorting them all would need many
times the space of the text, so a sample is sorted first, the suffixes at
offsets of a difference cover. Any two suffixes have a pair of cover offsets at
the same small distance behind their starts, so a suffix without a repeated
sample suffix close behind it has no equal and is never sorted. Of those that
are left, long ties are resolved by the cover alone: when a cover suffix ties
with an earlier one far enough, all suffixes between two cover periods tie as
well. Only the rest are sorted in full, in buckets of bounded size.

Order does not matter here, only ties, so buckets sort 64-bit hashes of the
prefixes instead of the prefixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockflow.llm.occurrences import (
    ASKED, Answers, Block, Rolling, answers, ask, bucket_count, in_blocks, packed, runs, unpacked, with_answers,
)

# Every difference modulo 91 is one between two of these offsets.
PERIOD = 91
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)

RESULT = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Suffixes:
    """One block's sample and candidate suffixes."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.block, self.length = Block.of(table), length
        self.hash = Rolling(self.block.data)
        size = len(self.block.data)
        sizes = np.diff(np.append(0, self.block.ends))
        self.room = np.repeat(self.block.ends, sizes) - np.arange(size)  # bytes up to the document's end
        covered = np.zeros(PERIOD, bool)
        covered[list(COVER)] = True
        self.sample = np.flatnonzero(covered[(np.arange(size) - np.repeat(self.block.starts, sizes)) % PERIOD])

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        return self.hash(at, at + length)

    def short(self) -> np.ndarray:
        """Sample suffixes, to be compared as far as every tie between candidates reaches beyond them."""
        return self.sample[self.room[self.sample] >= self.length - PERIOD + 1]

    def long(self, repeated: np.ndarray) -> np.ndarray:
        """Repeated sample suffixes with room for all ties up to the next period."""
        return repeated[self.room[repeated] >= self.length + PERIOD]

    def spread(self, at: np.ndarray, before: int, after: int) -> np.ndarray:
        """Flags on the positions from ``before`` in front of each given one to ``after`` behind it."""
        change = np.zeros(len(self.room) + 1, np.int64)
        np.add.at(change, np.maximum(at - before, 0), 1)
        np.add.at(change, np.minimum(at + after + 1, len(self.room)), -1)
        return np.cumsum(change[:-1]) > 0

    def candidates(self, repeated: np.ndarray, settled: np.ndarray) -> np.ndarray:
        """Suffixes with a repeated sample suffix close behind, but for those that an earlier block stands for."""
        return np.flatnonzero(self.spread(repeated, PERIOD - 1, 0) & ~settled & (self.room >= self.length))


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """(``id_col``, n_bytes, spans, kept) for every row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by strings of ``length``
    bytes (more than 91) that start at two or more places of the corpus, in one
    document or in several; ``kept`` holds the other bytes, joined. Strings are
    judged on the input. Ids are integers; rows with equal ids are separate
    documents. Null texts count as empty; an empty table gives no rows.
    """
    blocks, total = in_blocks(docs, id_col, text_col)
    samples, others = bucket_count(total * len(COVER) // PERIOD), bucket_count(total // 4)

    def ask_short(table: pa.Table) -> pa.Table:
        own = _Suffixes(table, length)
        return ask(table.column("block")[0].as_py(), own.hashes(own.short(), length - PERIOD + 1), samples, brief=True)

    def ask_long(table: pa.Table, answered: pa.Table) -> pa.Table:
        own = _Suffixes(table, length)
        short = own.short()
        said = Answers.read(answered, own.hashes(short, length - PERIOD + 1), samples)
        known = said.elsewhere | said.repeated
        return ask(table.column("block")[0].as_py(), own.hashes(own.long(short[known]), length + PERIOD), samples, packed(known))

    def ask_rest(table: pa.Table, answered: pa.Table) -> pa.Table:
        own = _Suffixes(table, length)
        short = own.short()
        notes = next(n for n in answered.column("notes").to_pylist() if n is not None)
        repeated = short[unpacked(notes, len(short))]
        long = own.long(repeated)
        said = Answers.read(answered, own.hashes(long, length + PERIOD), samples)
        tied = own.spread(long[said.elsewhere | said.repeated], 0, PERIOD)
        rest = own.candidates(repeated, own.spread(long[said.earlier], 0, PERIOD))
        asked = np.zeros(len(tied), bool)
        asked[rest] = True
        return ask(table.column("block")[0].as_py(), own.hashes(rest, length), others, packed(np.concatenate([tied, asked])))

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        own, size = Block.of(table), sum(len((t or "").encode()) for t in table.column("text").to_pylist())
        notes = next(n for n in answered.column("notes").to_pylist() if n is not None)
        tied, asked = np.split(unpacked(notes, 2 * size), 2)
        rest = np.flatnonzero(asked)
        said = Answers.read(answered, Rolling(own.data)(rest, rest + length), others)
        tied[rest] |= said.elsewhere | said.repeated
        change = np.zeros(size + length + 1, np.int64)
        change[: size][tied] += 1
        change[length : size + length][tied] -= 1
        removed = np.cumsum(change)[:size] > 0
        rows = []
        for i, start, end in zip(own.ids, own.starts.tolist(), own.ends.tolist()):
            spans = [{"start": a, "end": b} for a, b in runs(removed[start:end])]
            kept = np.frombuffer(own.data, np.uint8)[start:end][~removed[start:end]].tobytes()
            rows.append({"id": i, "n_bytes": end - start, "spans": spans, "kept": kept})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())]))

    short = answers(blocks.groupBy("block").applyInArrow(ask_short, ASKED), brief=True)
    long = answers(with_answers(blocks, short, ask_long, ASKED))
    rest = answers(with_answers(blocks, long, ask_rest, ASKED))
    return with_answers(blocks, rest, cut, RESULT).withColumnRenamed("id", id_col)
