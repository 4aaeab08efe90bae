"""Packing of tokenised documents into training sequences by bounded-space best fit.

Each task streams its documents and keeps a fixed number of open sequences. A
bit set, with one bit for each amount of free space, finds the fullest
sequence that still takes a piece. When one sequence too many is open, the
fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import slices, texts
from dockflow.llm.tokenize import encoder

# Sequences a task keeps open.
OPEN_SEQUENCES = 1024
# Bytes of text that a task packs at least. Each task leaves a few sequences part-filled, so small ones waste more.
TASK_BYTES = 8 << 20


class BestFit:
    """Online best fit over at most ``most_open`` open bins of one capacity."""

    def __init__(self, capacity: int, most_open: int = OPEN_SEQUENCES) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.made = 0
        self._free = 0  # bit f is set while a bin with f free places is open
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = 0

    def _take(self, free: int) -> int:
        found = self._bins[free].pop()
        if not self._bins[free]:
            self._free ^= 1 << free
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) for a piece of 1 to ``capacity`` places."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self._bins[left].append(number)
            self._free |= 1 << left
            self._open += 1
            if self._open > self.most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return number, self.capacity - free


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if needed."""
    first = length % capacity or capacity
    starts = [0, *range(first, length, capacity)]
    return [(s, e - s) for s, e in zip(starts, [*starts[1:], length])]


def pack(
    docs: DataFrame,
    vocabulary: Broadcast,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    most_open: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document is its text's token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut. Returns
    (``id_col``, piece, start, length, tokens, sequence_id, offset): ``tokens``
    holds little-endian unsigned 32-bit ids, offsets run from 0 without gaps
    within a sequence. Rows with equal ids are packed as separate documents.
    An empty table gives no rows. Small partitions are read together, so that
    their number hardly changes that of the sequences.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    source = source.coalesce(size // TASK_BYTES + 1)
    kind = source.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins, task = encoder(vocabulary), BestFit(capacity, most_open), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for row, ids in enumerate(encode(texts(part, "text"))):
                    ids += end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        number, offset = bins.place(length)
                        rows.append((row, piece, start, length, ids[4 * start : 4 * (start + length)], task + number, offset))
                row, *columns = map(list, zip(*rows))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["id", "piece", "start", "length", "tokens", "sequence_id", "offset"],
                )

    packed = source.mapInArrow(
        run, f"id {kind}, piece int, start long, length long, tokens binary, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)
