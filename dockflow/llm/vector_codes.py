"""Product-quantisation codes for vectors, found with few distance evaluations.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Some entries of every first
codebook are fixed as pivots. The distances of all parts to the pivots are
computed once and stored; a round then only needs the distances of its entries
to the pivots. By the triangle inequality the two differ by no more than part
and entry do, so each entry has a lower bound without looking at the part. The
entries are evaluated exactly, in whole numbers, in order of that bound, until
the next bound exceeds the best distance found.

The Spark driver holds the codebooks only. Tasks return sums per part and entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.vectors import lists, matrix, squared_distance, stored, whole_vectors
from dockflow.session import new_workspace

PIVOTS = 4
# Allows for distances stored with 24 bits, relative to the lengths compared.
ROUNDING = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.stack([squared_distance(a, row) for row in b], axis=1).astype(float))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` entries that lie far apart: the first one, then always the farthest from those chosen."""
    chosen = [0]
    nearest = squared_distance(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distance(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per part the number of the nearest entry (ties: the smaller) and its squared distance; and all evaluations.

    ``to_pivots`` holds the stored distances of the parts to the ``pivots``.
    """
    between = distances(pivots, entries)
    low = np.zeros((len(parts), len(entries)))
    for known, own in zip(between, to_pivots.T.astype(float)):
        gap = np.abs(own[:, None] - known) - ROUNDING * (own[:, None] + known + 1)
        np.maximum(low, gap, out=low)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.full(len(parts), len(entries))
    rows, evaluated = np.arange(len(parts)), 0
    while len(rows):
        entry = low[rows].argmin(axis=1)
        possible = low[rows, entry] <= np.sqrt(best[rows].astype(float)) * (1 + ROUNDING)
        rows, entry = rows[possible], entry[possible]
        found = squared_distance(parts[rows], entries[entry])
        nearer = (found < best[rows]) | ((found == best[rows]) & (entry < code[rows]))
        best[rows[nearer]], code[rows[nearer]] = found[nearer], entry[nearer]
        low[rows, entry] = np.inf
        evaluated += len(rows)
    return code, best, evaluated


@dataclass(frozen=True)
class CodedVectors:
    """``coded`` has the kept rows with ``code`` (one byte per part) and ``error``; ``codebooks`` is (part, entry, place)."""

    coded: DataFrame
    codebooks: np.ndarray


def encode_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> CodedVectors:
    """Codes of all vectors of ``rows`` whose components are all finite, with the columns ``carry``.

    Components become floor(``scale`` * x). The codebooks start as the parts of
    the ``entries`` vectors (at most 256) with the smallest ids; null ids come
    last, repeated ids in order of their vectors. Each round assigns every part to
    its nearest entry and moves the entry to the floor of its parts' mean; unused
    entries stay. ``error`` is the squared distance of a vector to what its code
    stands for. Vectors of another length than the first one are left out; its
    length must be a multiple of ``parts``. Without vectors the result is empty.
    """
    folder = new_workspace(rows.sparkSession, "codes")
    table = whole_vectors(rows.select(F.struct(id_col, *carry).alias("row"), F.col(vector_col).alias("vector")), "vector", scale)
    first = table.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    width = len(first[0].vector) if first else 0
    if not width:
        empty = table.limit(0).select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return CodedVectors(empty, np.zeros((parts, 0, 0), np.int64))
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([r.vector for r in first if len(r.vector) == width], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book) for book in books])
    table = stored(_with_pivot_distances(table.where(F.size("vector") == width), pivots, width), f"{folder}/vectors")
    for _ in range(rounds):
        books = _moved(table, books, pivots)
    return CodedVectors(_coded(table, books, pivots).select("row.*", "code", "error"), books)


def _with_pivot_distances(table: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    parts = len(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = matrix(batch, "vector", width).reshape(batch.num_rows, parts, -1)
            known = np.concatenate([distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(known.astype(np.float32))], names=[*batch.schema.names, "to_pivots"])

    return table.mapInArrow(run, table.select("*", F.lit(None).cast("array<float>").alias("to_pivots")).schema)


def _codes(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their codes and their errors."""
    cut = matrix(batch, "vector", books.shape[0] * books.shape[2]).reshape(batch.num_rows, *books.shape[::2])
    known = matrix(batch, "to_pivots", pivots.shape[0] * pivots.shape[1], np.float32).reshape(batch.num_rows, *pivots.shape[:2])
    for p, book in enumerate(books):
        code, error, _ = nearest_entries(cut[:, p], known[:, p], book, pivots[p])
        yield cut[:, p], code, error


def _moved(table: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after every entry moved to the floor of its parts' mean."""
    parts, entries, length = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, length), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for p, (cut, code, _) in enumerate(_codes(batch, books, pivots)):
                np.add.at(sums, code + p * entries, cut)
                counts += np.bincount(code + p * entries, minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists(sums[used])], names=["entry", "parts", "sums"])

    added = table.select("vector", "to_pivots").mapInArrow(add_up, "entry long, parts long, sums array<long>")
    merged = added.select("entry", "parts", F.posexplode("sums")).groupBy("entry").agg(
        *[F.sum(F.when(F.col("pos") == i, F.col("col"))).alias(f"s{i}") for i in range(length)],
        F.sum(F.when(F.col("pos") == 0, F.col("parts"))).alias("parts"),
    )
    after = books.reshape(-1, length).copy()
    for row in merged.collect():
        after[row.entry] = [row[f"s{i}"] // row.parts for i in range(length)]
    return after.reshape(books.shape)


def _coded(table: DataFrame, books: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, errors = zip(*_codes(batch, books, pivots))
            packed = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(np.sum(errors, axis=0))],
                names=["row", "code", "error"],
            )

    schema = table.select("row", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return table.mapInArrow(run, schema)
