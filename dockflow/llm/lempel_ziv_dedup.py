"""Cuts passages that a document shares with earlier ones, by looking up windows of words.

The reference of a document is every document with a smaller id, held in
blocks. Each block is indexed by the hashes of its windows of a fixed number of
words, and every window of a document is looked up in all blocks. A run of known
windows is cut as one factor; shorter repeats stay.

This replaces a relative Lempel-Ziv parsing. Its greedy factors end where one
reference position stops matching, so a shared window across the end of a factor
would be missed unless it were looked up as well. With every window looked up,
no reference position has to be followed, and blocks can be asked independently.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockflow.llm.common import run_hashes
from dockflow.llm.occurrences import (
    ASKED, Answers, Block, Rolling, answers, ask, bucket_count, in_blocks, runs, with_answers,
)

RESULT = "id long, n_words long, spans array<struct<start: long, end: long>>, kept string"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Windows:
    """All windows of one block's documents."""

    def __init__(self, table: pa.Table, words: int) -> None:
        self.block = Block.of(table)
        letter = ~SPACE[np.frombuffer(self.block.data, np.uint8)]
        cut = np.zeros(len(letter) + 1, bool)  # where documents meet, words end
        cut[self.block.ends] = cut[0] = True
        before, after = np.append(False, letter[:-1])[: len(letter)], np.append(letter[1:], False)[: len(letter)]
        first, last = letter & (~before | cut[:-1]), letter & (~after | cut[1:])
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        owner = np.searchsorted(self.block.ends, starts, "right")
        self.word_ends = np.searchsorted(starts, self.block.ends)  # words up to each document's end
        hashed = run_hashes(Rolling(self.block.data)(starts, ends), words) if len(starts) >= words else np.zeros(0, np.uint64)
        inside = owner[: len(hashed)] == owner[words - 1 :] if len(hashed) else np.zeros(0, bool)
        self.at = np.flatnonzero(inside)
        self.hashes, self.owner = hashed[inside], owner[self.at]

    def seen_before(self) -> np.ndarray:
        """Which windows also start in a document of this block with a smaller id."""
        ids = np.unique([i if i is not None else np.iinfo(np.int64).max for i in self.block.ids], return_inverse=True)[1]
        own = ids[self.owner]
        _, first, back = np.unique(self.hashes, return_index=True, return_inverse=True)
        return own[first][back] < own  # documents are in order, so a hash's first place has the smallest id


def factors(known: np.ndarray, words: int) -> np.ndarray:
    """Flags on the words that factors cover; ``known`` tells of each window start whether it is shared."""
    covered = np.zeros(len(known), bool)
    for start, end in runs(known):
        covered[start : end + words - 1] = True
    return covered


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """(``id_col``, n_words, spans, kept) for every row of ``docs``.

    ``spans`` are runs of words (numbered from 0) covered by windows of ``words``
    words that also start in a document with a smaller id; ``kept`` joins the other
    words by single spaces. Words are separated by ASCII white space and compared
    unchanged, and windows are judged on the input. Ids are integers, a null id
    counts as the largest, and rows with equal ids do not affect each other.
    Null texts have no words; an empty table gives no rows.
    """
    blocks, total = in_blocks(docs, id_col, text_col)
    buckets = bucket_count(total // 6)

    def ask_windows(table: pa.Table) -> pa.Table:
        return ask(table.column("block")[0].as_py(), _Windows(table, words).hashes, buckets)

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        own = _Windows(table, words)
        known = np.zeros(own.word_ends[-1], bool)
        known[own.at] = Answers.read(answered, own.hashes, buckets).earlier | own.seen_before()
        rows, begun = [], 0
        for i, start, end, stop in zip(own.block.ids, own.block.starts.tolist(), own.block.ends.tolist(), own.word_ends.tolist()):
            covered = factors(known[begun:stop], words)
            left = compress(own.block.data[start:end].split(), (~covered).tolist())
            rows.append({
                "id": i, "n_words": stop - begun, "kept": b" ".join(left).decode("utf-8"),
                "spans": [{"start": a, "end": b} for a, b in runs(covered)],
            })
            begun = stop
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("spans", span), ("kept", pa.string())]))

    asked = blocks.groupBy("block").applyInArrow(ask_windows, ASKED)
    return with_answers(blocks, answers(asked), cut, RESULT).withColumnRenamed("id", id_col)
