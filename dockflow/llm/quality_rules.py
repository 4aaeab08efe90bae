"""Quality rules: text counts, and how well a public vocabulary fits the text.

A vocabulary cuts ordinary text of a language into few, varied, known pieces.
Junk needs more tokens for the same characters, falls back to single bytes, or
repeats few tokens. Three measures tell: characters per token, the share of
byte tokens, and the entropy of the tokens. Each language, or each script where
the language is not known, has its own bands, drawn from all its documents, and
a document outside of any band is rejected. Short texts vary more and have
less entropy, so each doubling of the word count has bands of its own, blended
with the language's: the more such documents there are, the more their own count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import run_hashes, settled, slices, texts
from dockflow.llm.tokenize import WordMemo

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BAND_ROWS = 40  # documents with which a length counts as much as its whole language
MEASURES = ("chars_per_token", "byte_share", "entropy")
# Letters that tell a script, and the script's name.
SCRIPTS = {"latin": "a-zà-ɏ", "greek": "ͱ-Ͽ", "cyrillic": "Ѐ-ӿ", "arabic": "؀-ۿ", "han": "一-鿿"}


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """A ``sentencepiece`` model file, read by the Spark driver."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Fertility:
    """Measures texts with one vocabulary; words are encoded apart."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        size = self._model.get_piece_size()
        self._is_byte = np.array([self._model.is_byte(i) or self._model.is_unknown(i) for i in range(size)])
        self._memo = WordMemo(lambda words: [np.array(ids, "<u4").tobytes() for ids in self._model.encode(words, num_threads=1)])

    def __call__(self, documents: list[list[str]]) -> list[tuple[float, float, float] | None]:
        """The three measures of each list of words; None without tokens."""
        out = []
        for words, ids in zip(documents, self._memo.look_up(documents)):
            tokens = np.frombuffer(ids, "<u4")
            if len(tokens):
                share = np.unique(tokens, return_counts=True)[1] / len(tokens)
                out.append((sum(map(len, words)) / len(tokens), float(self._is_byte[tokens].mean()), float(-(share * np.log2(share)).sum())))
            else:
                out.append(None)
        return out


@lru_cache(maxsize=1)
def _fertility(model: bytes) -> Fertility:
    return Fertility(model)


def split_words(text: str) -> list[str]:
    """Words between ASCII white space."""
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()]


def base_counts(text: str, words: list[str]) -> tuple[int, ...]:
    """``COUNTS`` of a text: repeated words are those in windows of three words found twice or more."""
    lines = Counter(line for line in text.split("\n") if line.strip(BLANKS))
    repeated = 0
    if len(words) >= 3:
        windows = run_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 3)
        _, back, count = np.unique(windows, return_inverse=True, return_counts=True)
        again, covered = count[back] > 1, np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(again)] |= again
        repeated = int(covered.sum())
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), sum(n - 1 for n in lines.values()), repeated
    )


def measured(docs: DataFrame, model: Broadcast) -> DataFrame:
    """(id, group) of ``docs`` (id, text, group) with counts and measures."""
    kinds = [docs.schema[c].dataType.simpleString() for c in ("id", "group")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = _fertility(model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                contents = texts(part, "text")
                words = list(map(split_words, contents))
                counts = zip(*map(base_counts, contents, words))
                fit = zip(*(m or (None, None, None) for m in fertility(words)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("group"), *(pa.array(c, pa.int64()) for c in counts), *(pa.array(m, pa.float64()) for m in fit)],
                    ["id", "group", *COUNTS, *MEASURES],
                )

    schema = [f"id {kinds[0]}", f"group {kinds[1]}", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)]
    return docs.select("id", "text", "group").mapInArrow(run, ", ".join(schema))


def blended(own: Column, every: Column, seen: Column) -> Column:
    """Numbers between those of the arrays ``own``, drawn from ``seen`` documents, and ``every``; halfway at ``BAND_ROWS``."""
    share = seen / (seen + BAND_ROWS)
    return F.coalesce(F.zip_with(own, every, lambda a, b: share * a + (1 - share) * b), every)


def judged_by_rules(
    docs: DataFrame,
    model: Broadcast,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    width: float = 9.0,
) -> DataFrame:
    """(``id_col``, counts, base_failed, kept, measures) for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them repeated. Other
    documents are kept if each measure lies within its band: the middle 30 % of the
    document's language, or script, and ``width`` times the distance from its edge to the
    median outwards; so up to a third of junk does not widen a band. All documents that pass the base rules
    count for the bands. Null texts have no words. An empty table gives no rows.
    """
    script = F.lit("other")
    for name, letters in SCRIPTS.items():
        script = F.when(F.lower(text_col).rlike(f"[{letters}]"), name).otherwise(script)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(language_col), script).alias("group"))
    rows = settled(measured(source, model)).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    middles = F.struct(*[F.percentile_approx(m, [0.35, 0.5, 0.65], 10_000).alias(m) for m in MEASURES])
    rows = rows.withColumn("size", F.floor(F.log2(F.col("n_words") + 1)))
    judged = rows.where("not base_failed")
    by_size = judged.groupBy("group", "size").agg(middles.alias("own"), F.count("*").alias("seen"))
    by_group = judged.groupBy("group").agg(middles.alias("all"))
    rows = rows.join(by_size, ["group", "size"], "left").join(by_group, "group", "left")
    rows = rows.withColumn("band", F.struct(*[blended(F.col(f"own.{m}"), F.col(f"all.{m}"), F.col("seen")).alias(m) for m in MEASURES]))
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"band.{m}")[i] for i in range(3))
        slack = F.lit(0.02)  # measures that hardly vary still get a band
        inside &= F.col(m).between(low - width * (middle - low) - slack, high + width * (high - middle) + slack)
    return rows.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *MEASURES
    )
