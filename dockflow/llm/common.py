"""Helpers shared by the corpus operators: batches, words, table reads."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dockflow.session import ensure_checkpoint_dir, new_workspace
from dockflow.sources.tables import table_path

# Bytes of text a task turns into Python objects at a time.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    For small derived tables that several later steps read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Lets a finished query delete its shuffle files at once, not when the session happens to collect garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back as columns from the shared checkpoint folder.

    For derived tables that grow with the texts: they take less room than with :func:`settled`, and the
    shuffle files behind them are deleted as soon as they stand.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, 'stored')}/rows"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``column``.

    A longer single text forms a slice of its own.
    """
    sizes = np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; a null reads as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def bit_votes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, how many have each bit set.

    ``starts`` holds the first index of every run (no run is empty). Returns an
    array of shape (runs, 64), lowest bit first. Four counters of 16 bits share
    one addition, so runs are summed in pieces that cannot overflow.
    """
    piece = 60_000
    ends = np.append(starts[1:], len(hashes))
    cuts = np.concatenate([np.arange(s, e, piece) for s, e in zip(starts, ends)]) if (
        (ends - starts).max(initial=0) > piece
    ) else starts
    lanes = np.uint64(0x0001000100010001)
    counts = np.empty((len(cuts), 64), np.int64)
    for shift in range(16):
        summed = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, cuts)
        counts[:, shift::16] = summed.view(np.uint16).reshape(-1, 4)
    return np.add.reduceat(counts, np.searchsorted(cuts, starts), axis=0)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per run, the 64-bit number whose bits are set in over half its hashes."""
    ends = np.append(starts[1:], len(hashes))
    most = 2 * bit_votes(hashes, starts) > (ends - starts)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64)[:, 0]


# ASCII characters that are neither letters nor digits separate words.
_BLANKED = bytes.maketrans(
    bytes(c for c in range(128) if not chr(c).isalnum()), b" " * sum(not chr(c).isalnum() for c in range(128))
)


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of a text as UTF-8, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_BLANKED).split()


# Characters of scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, Japanese, Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


# Their punctuation.
WIDE_MARKS = re.compile("[\u3001-\u3003\u3008-\u3020\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def word_units(text: str) -> list[bytes]:
    """The words of :func:`plain_words`, but each character of a script without spaces as a word of its own."""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    return plain_words(text)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others (the SplitMix64 finish)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return mixed(np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(0x9E3779B97F4A7C15))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` hashed words; for fewer words, one for all of them."""
    length = min(length, len(words))
    total = np.zeros(len(words) - length + 1 if length else 0, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    return mixed(total)
