"""Token ids in compressed binary files, coded by a static range asymmetric numeral system.

A file holds some million ids of whole documents, in order:

* four header numbers (little-endian, unsigned 64 bit): format mark, length of
  the directory, number of documents, number of ids;
* the directory (zlib): document ids (-1: none) and lengths, the distinct
  token ids with their frequencies, and for each block its first id, place in
  the file, length and CRC-32;
* the blocks.

All blocks share the file's frequency table. Each is coded by many interleaved
states of its own, so a reader can start at any block of the directory, and
several can decode one file together. A state x takes a token of frequency f
by moving to (x // f) * 2^SCALE + start + x % f; 32 bits leave it when it
grows too large.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.common import settled, slices, texts
from dockflow.llm.tokenize import encoder
from dockflow.sources.storage import read_file, task_uri, write_file

MARK = 0x31534E4152
SCALE = 20  # frequencies add up to 2 ** SCALE
LANES = 2048  # interleaved states of a block
BLOCK = LANES * 256  # ids in a block
FILE_IDS = 1 << 22
LOW = np.uint64(1 << 31)  # states stay at or above it between tokens
WORD, SHIFT = np.uint64(32), np.uint64(SCALE)


class DamagedFile(ValueError):
    """A file is not in this format, or a block fails its checksum."""


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive counts scaled to add up to ``2 ** SCALE``, none below one."""
    total = 1 << SCALE
    if len(counts) > total // 2:
        raise ValueError(f"{len(counts)} distinct ids are too many for a table of {total}")
    scaled = np.maximum(counts * (total / counts.sum()), 1).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    rest = total - int(scaled.sum())
    while rest:
        share = order[scaled[order] > 1] if rest < 0 else order
        step = share[: abs(rest)]
        scaled[step] += 1 if rest > 0 else -1
        rest += -len(step) if rest > 0 else len(step)
    return scaled.astype(np.uint64)


def encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray) -> bytes:
    """Code table positions; the first words of the result are the final states."""
    padded = np.zeros(-(-len(symbols) // LANES) * LANES, np.int64)
    padded[: len(symbols)] = symbols
    states, words = np.full(LANES, LOW), []
    for row in padded.reshape(-1, LANES)[::-1]:
        f = freq[row]
        full = states >= f << np.uint64(63 - SCALE)
        words.append(states[full].astype("<u4"))
        states[full] >>= WORD
        quotient, rest = np.divmod(states, f)
        states = (quotient << SHIFT) + rest + start[row]
    return states.astype("<u8").tobytes() + np.concatenate(words[::-1]).tobytes()


def decode_block(data: bytes, count: int, freq: np.ndarray, start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    states = np.frombuffer(data, "<u8", LANES).copy()
    words, used = np.frombuffer(data, "<u4", offset=8 * LANES), 0
    out = np.empty((-(-count // LANES), LANES), np.int64)
    mask = np.uint64((1 << SCALE) - 1)
    for row in out:
        slot = states & mask
        row[:] = slots[slot]
        states = freq[row] * (states >> SHIFT) + slot - start[row]
        low = np.flatnonzero(states < LOW)
        states[low] = states[low] << WORD | words[used : used + len(low)]
        used += len(low)
    return out.ravel()[:count]


def encode_file(ids: list[int | None], documents: list[bytes]) -> bytes:
    """One file for documents given as little-endian unsigned 32-bit token ids, none of them empty."""
    tokens = np.frombuffer(b"".join(documents), "<u4")
    counts = np.bincount(tokens)
    table = np.flatnonzero(counts)
    symbols = (np.cumsum(counts > 0) - 1)[tokens]
    freq = frequencies(counts[table])
    start = np.cumsum(freq) - freq
    firsts = range(0, len(tokens), BLOCK)
    blocks = [encode_block(symbols[i : i + BLOCK], freq, start) for i in firsts]
    lengths = [len(b) for b in blocks]
    places = np.cumsum([0, *lengths[:-1]])
    directory = zlib.compress(b"".join(
        np.array([len(part), *part], "<i8").tobytes()
        for part in (
            [-1 if i is None else i for i in ids], [len(d) // 4 for d in documents], table.tolist(), freq.tolist(),
            list(firsts), places.tolist(), lengths, [zlib.crc32(b) for b in blocks],
        )
    ))
    return np.array([MARK, len(directory), len(ids), len(tokens)], "<u8").tobytes() + directory + b"".join(blocks)


def decode_file(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(document id, token ids) in the file's order."""
    header = np.frombuffer(data[:32].ljust(32, b"\0"), "<u8").tolist()
    if header[0] != MARK:
        raise DamagedFile("not a token file")
    directory, parts = np.frombuffer(zlib.decompress(data[32 : 32 + header[1]]), "<i8"), []
    while len(directory):
        parts.append(directory[1 : directory[0] + 1])
        directory = directory[directory[0] + 1 :]
    ids, sizes, table, freq, firsts, places, lengths, checks = parts
    freq = freq.astype(np.uint64)
    start, slots = np.cumsum(freq) - freq, np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    tokens = np.empty(header[3], "<u4")
    for first, place, length, check in zip(firsts.tolist(), places.tolist(), lengths.tolist(), checks.tolist()):
        block = data[32 + header[1] + place :][:length]
        if zlib.crc32(block) != check:
            raise DamagedFile(f"the block of id {first} fails its checksum")
        end = min(first + BLOCK, len(tokens))
        tokens[first:end] = table[decode_block(block, end - first, freq, start, slots)]
    ends = np.cumsum(sizes).tolist()
    for i, begin, end in zip(ids.tolist(), [0, *ends], ends):
        yield i, tokens[begin:end].tobytes()


def write_tokens(
    docs: DataFrame, vocabulary: Broadcast, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Write all documents, in the order of their integer ids, to files under ``folder``.

    A document is its text's token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. A null id comes first and is read back as -1. Returns the files: (file,
    start), ``start`` being the number of ids in all files before. Files that
    are not among them come from tasks that were lost. An empty table gives no
    files.
    """
    root, end = task_uri(docs.sparkSession, folder), np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        documents: list[bytes] = []
        held = 0

        def written() -> pa.RecordBatch:
            name = f"{root}/{task:06d}-{number:06d}-{uuid4().hex[:8]}.tokens"
            write_file(name, encode_file(ids, documents))
            return pa.RecordBatch.from_pylist([{"task": task, "number": number, "file": name, "ids": held}], kinds)

        for batch in batches:
            for part in slices(batch, "text"):
                ids += part.column("id").to_pylist()
                documents += [d + end for d in encode(texts(part, "text"))]
                held = sum(map(len, documents)) // 4
                if held >= FILE_IDS:
                    yield written()
                    ids, documents, number = [], [], number + 1
        if ids:
            yield written()

    kinds = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("ids", pa.int64())])
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    files = settled(ordered.mapInArrow(run, "task int, number int, file string, ids long"))
    # One row per task in the only window without a key.
    tasks = files.groupBy("task").agg(F.sum("ids").alias("all")).select(
        "task", (F.sum("all").over(Window.orderBy("task")) - F.col("all")).alias("before")
    )
    within = F.sum("ids").over(Window.partitionBy("task").orderBy("number")) - F.col("ids")
    return files.withColumn("within", within).join(tasks, "task").select("file", (F.col("before") + F.col("within")).alias("start"))


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, start, tokens) for every document of the given (file, start) rows.

    ``start`` counts the ids of all documents before; ``tokens`` holds
    little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                ids, documents = map(list, zip(*decode_file(read_file(name))))
                sizes = np.array([len(d) // 4 for d in documents])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(documents, pa.binary())],
                    ["id", "start", "tokens"],
                )

    # The list is short, but each file is work for a task: with a number given, Spark keeps the partitions apart.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file", "start").repartition(tasks)
    return spread.mapInArrow(run, "id long, start long, tokens binary").withColumnRenamed("id", id_col)
