"""Removes lines that repeat, exactly or nearly, keeping one occurrence of each group.

Lines are compared by their lower-case words without punctuation. Equal lines
collapse to one first, however short. Each distinct line that is long enough for
a comparison of near copies is dealt to blocks. A block stands for the smallest
hashes of the line's word pairs under two hash functions: the more word pairs two
lines share, the surer they meet in a block, while a phrase that many lines have
in common does not bring them together. SimHash fingerprints and lengths tell
most unrelated lines of a block apart, an edit similarity of the words' text
confirms a pair, and linked lines form a group.

Fingerprints alone would miss most pairs: an edit similarity of 0.8 leaves up to
some 20 of 64 bits different, too many for an index over parts of the fingerprint.

Many variants of one line would make as many pairs as their square. So the
lines of a block are first compared with the most frequent of them,
and only those that no link has put into its group are compared with all. This
gives the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.common import UNSPACED, majority_bits, mixed, slices, texts, word_hashes, word_units
from dockflow.llm.common import stored as settled
from dockflow.llm.components import connected_components
from dockflow.operators.joins import maybe_broadcast

# Blocks of each line. Two lines that share a part s of their word pairs meet with probability 1 - (1 - s * s) ** BLOCKS.
BLOCKS = 16
# Bits that may differ between the fingerprints of two similar lines. Unrelated lines differ in 32 of 64.
DISTANCE = 24


def line_blocks(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The blocks of each line of hashed word pairs, in an array of shape (``BLOCKS``, lines)."""
    blocks = np.empty((BLOCKS, len(starts)), np.uint64)
    factors = mixed(np.arange(1, 2 * BLOCKS + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(BLOCKS):
        one, other = (np.minimum.reduceat(pairs * factor, starts) for factor in factors[2 * i : 2 * i + 2])
        blocks[i] = mixed(one * np.uint64(3) + other + np.uint64(i))
    return blocks


def hashed_lines(part: pa.RecordBatch) -> tuple[list[int], list[int], list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of the texts in ``part`` that have a word: row, number, text and word count of each, start of its words, key, and word pairs.

    The key identifies the words of a line. A pair stands for a word and the one before it.
    """
    row, line, own, lines = [], [], [], []
    for i, text in enumerate(texts(part, "text")):
        for j, written in enumerate(text.split("\n")):
            words = word_units(written)
            if words and any(map(str.isalnum, written)):
                row.append(i)
                line.append(j)
                own.append(written)
                lines.append(words)
    sizes = np.array([len(words) for words in lines], np.int64)
    starts = np.cumsum(sizes) - sizes
    if not row:
        return row, line, own, sizes, starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = word_hashes(list(chain.from_iterable(lines)))
    place = (np.arange(len(hashes)) - np.repeat(starts, sizes)).astype(np.uint64)
    keys = np.add.reduceat(mixed(hashes + place * np.uint64(0x9E3779B97F4A7C15)), starts)
    before = np.roll(hashes, 1)
    before[starts] = 0
    return row, line, own, sizes, starts, keys, mixed(hashes + before * np.uint64(3))


def line_marks(docs: DataFrame) -> DataFrame:
    """(id, line, key, print) for the lines of (id, text) that have a word.

    ``line`` counts from 0 and ``key`` identifies the words. ``print``
    is the SimHash of each word with the one before it: that of single words is alike in
    unrelated lines where the same few common words prevail.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, line, _, _, starts, keys, pairs = hashed_lines(part)
                if row:
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array(row)), pa.array(line, pa.int32()), pa.array(keys.view(np.int64)),
                            pa.array(majority_bits(pairs, starts).view(np.int64)),
                        ],
                        ["id", "line", "key", "print"],
                    )

    return docs.mapInArrow(run, f"id {kind}, line int, key long, print long")


def block_members(docs: DataFrame, least_words: int) -> DataFrame:
    """(block, key, copies) for the lines of (id, text) with ``least_words`` words or more.

    Blocks take several times the room of the other marks and are needed once, so they are not stored with
    these but found from the texts. A line may come in several rows, whose ``copies`` add up.
    In scripts without spaces two characters count as a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, own, sizes, _, keys, pairs = hashed_lines(part)
                unspaced = np.array([0 if text.isascii() else len(UNSPACED.findall(text)) for text in own], np.int64)
                long = np.flatnonzero(sizes - unspaced / 2 >= least_words)
                if len(long):
                    distinct, first, copies = np.unique(keys[long], return_index=True, return_counts=True)
                    chosen = np.zeros(len(sizes), bool)
                    chosen[long[first]] = True
                    lengths = sizes[chosen]
                    blocks = line_blocks(pairs[np.repeat(chosen, sizes)], np.cumsum(lengths) - lengths)
                    counts = copies[np.searchsorted(distinct, keys[chosen])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(blocks.ravel().view(np.int64)), pa.array(np.tile(keys[chosen].view(np.int64), BLOCKS)), pa.array(np.tile(counts, BLOCKS))],
                        ["block", "key", "copies"],
                    )

    return docs.mapInArrow(run, "block long, key long, copies long")


def line_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(key, print, words, length) for distinct lines (key, print, first), read from the first occurrence of each."""
    places = maybe_broadcast(settled(lines.select("first.id", "first.line", "key", "print")))
    words = F.trim(F.regexp_replace(F.lower("text"), r"[\x00-\x7f&&[^a-z0-9]]+", " "))
    holding = docs.join(places, "id", "left_semi")
    found = holding.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text")).join(places, ["id", "line"])
    return found.select("key", "print", words.alias("words")).dropDuplicates(["key"]).withColumn("length", F.length("words"))


def _near(a: str, b: str, distance: int, least: float) -> Column:
    """Whether fingerprints and lengths of the lines in the structs ``a`` and ``b`` allow an edit similarity of ``least``."""
    differing = F.bit_count(F.col(f"{a}.print").bitwiseXOR(F.col(f"{b}.print")))
    lengths = F.col(f"{a}.length"), F.col(f"{b}.length")
    return (differing <= distance) & (F.least(*lengths) >= F.floor(F.greatest(*lengths) * F.lit(least)))


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; one integer holds a whole column of the table of distances (Myers' bit vectors)."""
    start = len(commonprefix((a, b)))
    a, b = a[start:][::-1], b[start:][::-1]
    end = len(commonprefix((a, b)))
    a, b = a[end:], b[end:]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, len(a) - 1
    # Bits of the rows whose distance is one more, or one less, than that of the row above.
    more, less, distance = full, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        level = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (full & ~(level | more)), more & level
        distance += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 | 1, down << 1
        more, less = full & (down | ~(equal | less | up)), full & up & (equal | less)
    return distance


def similar(pairs: DataFrame, words: DataFrame, distance: int, least: float) -> DataFrame:
    """Those of the pairs (a, b) of line keys whose ``words`` have an edit similarity of ``least``."""
    line = F.struct("print", "length", "words")
    both = pairs.join(words.select(F.col("key").alias("a"), line.alias("left")), "a").join(
        words.select(F.col("key").alias("b"), line.alias("right")), "b"
    )
    # Very long lines take longest to compare, so the pairs that remain are spread over all tasks.
    tasks = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = both.where(_near("left", "right", distance, least)).select("a", "b", "left.words", F.col("right.words").alias("others"))
    most = round(1 - least, 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = zip(texts(batch, "words"), texts(batch, "others"))
            close = [edit_distance(left, right) <= most * max(len(left), len(right)) for left, right in lines]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return near.repartition(tasks, "a", "b").mapInArrow(run, "a long, b long")


def line_links(lines: DataFrame, docs: DataFrame, least_words: int, distance: int, least: float) -> DataFrame:
    """Links (a, b) that connect all similar distinct lines (key, print, first, count) of ``least_words`` words or more.

    Pairs that earlier links already put into one group are not compared.
    """
    of_block = Window.partitionBy("block")
    # Most blocks hold one line, and go before their rows are counted.
    several = block_members(docs, least_words).select(
        "*", F.min("key").over(of_block).alias("smallest"), F.max("key").over(of_block).alias("largest")
    ).where("smallest <> largest").groupBy("block", "key").agg(F.sum("copies").alias("count"))
    # ``a`` is a line of the block and ``head`` the most frequent one.
    shared = settled(several.select("block", F.col("key").alias("a"), F.max(F.struct("count", "key")).over(of_block).key.alias("head")))
    words = settled(line_words(lines.join(shared.select(F.col("a").alias("key")).distinct(), "key", "left_semi"), docs))
    heads = shared.where("a <> head").select("a", F.col("head").alias("b")).distinct()
    groups = settled(connected_components(similar(heads, words, distance, least)))
    # A line without links is a group of its own.
    own = words.select("key", "print", "length").join(groups, F.col("key") == F.col("node"), "left")
    own = maybe_broadcast(settled(own.select("key", "print", "length", F.coalesce("component", "key").alias("group"))))
    grouped = shared.join(own.select(F.col("key").alias("a"), F.struct("key", "print", "length", "group").alias("one")), "a").join(
        own.select(F.col("key").alias("head"), F.col("group").alias("head_group")), "head"
    )
    grouped = settled(grouped.select("block", "one", (F.col("one.group") != F.col("head_group")).alias("apart")))
    apart = grouped.where("apart").select("block", F.col("one").alias("other"))
    rest = grouped.join(apart, "block").where("one.group <> other.group").where(_near("one", "other", distance, least))
    rest = rest.select(F.least("one.key", "other.key").alias("a"), F.greatest("one.key", "other.key").alias("b")).distinct()
    tried = heads.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        similar(rest.join(tried, ["a", "b"], "left_anti"), words, distance, least)
    )


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 5,
    distance: int = DISTANCE,
    least: float = 0.8,
) -> DataFrame:
    """(id, lines): for each document with repeated lines, the numbers of those to remove."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = settled(line_marks(source))
    lines = settled(marks.groupBy("key").agg(
        F.min("print").alias("print"), F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("count")
    ))
    groups = connected_components(line_links(lines, source, least_words, distance, least))
    grouped = lines.join(groups, lines.key == groups.node, "left").withColumn("group", F.coalesce("component", "key"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("count").alias("total")).where("total > 1")
    repeated = grouped.select("key", "group").join(kept, "group").select("key", "kept")
    return marks.join(repeated, "key").where(~F.struct("id", "line").eqNullSafe(F.col("kept"))).groupBy("id").agg(
        F.collect_set("line").alias("lines")
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with repeated lines cut from its texts, and the column ``removed_lines`` with their number.

    The occurrence kept of each group is the one with the smallest id, then the
    first in the text. Lines of fewer than ``least_words`` words only go as exact copies,
    and lines without a letter or digit always stay.
    Settings are those of :func:`repeated_lines`. Null texts stay null. Rows that share an id
    count as one document and lose the same lines; rows without an id lose none.
    """
    found = repeated_lines(docs, id_col, text_col, **settings).select(F.col("id").alias("_of"), F.col("lines").alias("_lines"))
    columns = [c for c in docs.columns if c != "removed_lines"]
    left = F.expr(f"array_join(filter(split(`{text_col}`, '\\n', -1), (line, i) -> not array_contains(_lines, i)), '\\n')")
    cut = docs.join(found, docs[id_col] == F.col("_of"), "left")
    return cut.select(
        *[F.when(F.col("_lines").isNull(), F.col(c)).otherwise(left).alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines"),
    )
