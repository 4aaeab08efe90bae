"""Document quality classifier trained from weak labels.

Several cheap labellers vote ``reject``, ``keep`` or nothing on each document.
They overlap, and none is trusted outright: expectation-maximisation estimates
from the counts of vote patterns over all documents how often each labeller is
right, and with that how likely each pattern means rejection. These posterior
labels train a linear scorer over hashed features, which then judges every
document, also those on which no labeller voted.

Two faults are modelled apart, since their labellers say nothing about each
other: junk (symbols, shouting, repetition, tables) and abuse (words that
curated labels tie to abuse). A document goes when either is likely.

Only the lexicon and the scorer are fitted on samples, of ``FIT_ROWS``
documents at most, chosen by a hash of their ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import settled, slices, texts
from dockflow.operators.joins import maybe_broadcast

# Documents that the lexicon, and the scorer, are fitted on at most.
FIT_ROWS = 12_000
FEATURES = 1 << 18
WORD = re.compile(r"\w+")
KEEP, REJECT = 1, 2  # 0: no vote
FAULTS = ("junk", "abuse")


_LETTERS = bytes(c for c in range(128) if chr(c).isalpha())
_OTHERS = bytes(c for c in range(256) if c not in _LETTERS)


def letter_counts(text: str) -> tuple[int, int]:
    """Letters and capitals in the whole text; ASCII ones are counted as bytes, which is faster."""
    data = text.encode("utf-8", "replace")
    plain = data.translate(None, _OTHERS)
    rest = "" if text.isascii() else data.translate(None, bytes(range(128))).decode()
    return len(plain) + sum(map(str.isalpha, rest)), len(plain.translate(None, _LETTERS[26:])) + sum(map(str.isupper, rest))


def shape(text: str) -> dict[str, float]:
    """Shares that tell running text from junk: symbols, table bars, capitals, repeated words."""
    words = text.split()
    letters, capitals = letter_counts(text)
    total = len(words) or 1
    return {
        "symbols": sum(map(text.count, "#*$%&<>")) / total,
        "bars": text.count("|") / total,
        "capitals": capitals / (letters or 1),
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / total,
    }


# From which share on each trait speaks for junk, and below which for running text.
TRAITS = {"symbols": (0.3, 0.05), "bars": (0.15, 0.02), "capitals": (0.5, 0.2), "repeats": (0.2, 0.05)}


def features(text: str) -> np.ndarray:
    """Sorted distinct hashed features: words, their first five letters, and the text's shape."""
    words = set(WORD.findall(text.lower()))
    names = [*words, *{f"{w[:5]}-" for w in words if len(w) > 5}]
    names += [f"{trait}={min(int(value * 10), 10)}" for trait, value in shape(text).items()]
    return np.unique(np.fromiter((crc32(n.encode("utf-8", "replace")) for n in names), np.int64, len(names)) % FEATURES)


def estimate_posteriors(patterns: list[tuple[int, ...]], counts: list[int], rounds: int = 100) -> np.ndarray:
    """Probability of rejection for each vote pattern, by expectation-maximisation.

    Every labeller has unknown chances of each vote given the truth, and votes
    independently of the others once the truth is known. The start is the share of
    votes for rejection. Patterns without any vote keep the estimated base rate.
    """
    votes, weight = np.array(patterns), np.array(counts, float)
    cast = (votes > 0).sum(1)
    chance = np.where(cast > 0, ((votes == REJECT).sum(1) + 0.1) / (cast + 0.5), 0.1)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for truth, share in enumerate((1 - chance, chance)):
            mass = weight * share
            log[:, truth] = np.log(mass.sum() + 1)
            for labeller in votes.T:
                given = np.bincount(labeller, mass, minlength=3) + 0.1
                log[:, truth] += np.log(given / given.sum())[labeller]
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def fit_linear(rows: list[np.ndarray], target: np.ndarray, penalty: float = 0.5, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic weights and bias, by accelerated proximal gradient steps.

    The penalty on absolute weights leaves few features in use, so that a long
    text does not gather weight from thousands of meaningless ones. Features
    of fewer than four documents are left out.
    """
    n = len(rows)
    column, row = np.concatenate(rows), np.repeat(np.arange(n), [len(r) for r in rows])
    common = np.bincount(column, minlength=FEATURES) >= 4
    row, column = row[common[column]], column[common[column]]
    seen, column = np.unique(column, return_inverse=True)
    # The bias is one more feature that all rows have. Each feature is scaled by its frequency.
    row, column = np.append(row, np.arange(n)), np.append(column, np.full(n, len(seen)))
    scale = 1 / np.sqrt(np.bincount(column))
    value = scale[column]
    toll = penalty * scale
    toll[-1] = 0

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[column] * value, minlength=n)

    def back(r: np.ndarray) -> np.ndarray:
        return np.bincount(column, r[row] * value)

    top = np.ones(len(scale))
    for _ in range(12):  # the largest curvature sets the step
        top = back(forward(top / np.linalg.norm(top)))
    step = 3.5 / np.linalg.norm(top)
    weight = momentum = np.zeros(len(scale))
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(forward(momentum), -30, 30))) - target
        moved = momentum - step * back(error)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * toll, 0)
        momentum, weight = new + k / (k + 3) * (new - weight), new
    full = np.zeros(FEATURES)
    full[seen] = (weight * scale)[:-1]
    return full, float(weight[-1] * scale[-1])


@dataclass(frozen=True)
class Model:
    """Weights and bias per fault."""

    weights: np.ndarray
    biases: tuple[float, ...]

    def chances(self, text: str) -> np.ndarray:
        """Probability of each fault; a text without words has none."""
        if not text or text.isspace():
            return np.zeros(len(self.biases))
        score = self.weights[:, features(text)].sum(1) + self.biases
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _sample(docs: DataFrame, rows: int) -> DataFrame:
    return docs.orderBy(F.xxhash64(F.lit("fit"), "id"), "id").limit(rows)


def _with_features(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen`` (id, ...; at most a few thousand) whose text ``docs`` has, with its features.

    Texts stay where they are: the ids are sent to them.
    """
    found = docs.select("id", "text").join(F.broadcast(chosen), "id").drop("id")
    kept = [c for c in found.columns if c != "text"]
    schema = found.select(*kept, F.lit(None).cast("array<int>").alias("features")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                listed = pa.array([features(t) for t in texts(part, "text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], listed], names=[*kept, "features"])

    return found.mapInArrow(run, schema)


def abuse_lexicon(labelled: DataFrame, ratio: float = 8.0, least: float = 0.02) -> np.ndarray:
    """Features ``ratio`` times as common in documents labelled abusive (abuse, features) as in the others.

    A feature also needs four such documents, and the share ``least`` of them,
    so that words which long documents hold by chance stay out.
    """
    seen, total = {0: Counter(), 1: Counter()}, Counter()
    for label, found in labelled.select("abuse", "features").toLocalIterator():
        seen[int(label > 0)].update(found)
        total[int(label > 0)] += 1
    rate = (total[1] or 1) / (total[0] or 1)
    fewest = max(4, least * total[1])
    return np.array(sorted(f for f, n in seen[1].items() if n >= fewest and n > ratio * rate * (seen[0][f] + 0.5)), np.int64)


def vote(docs: DataFrame, labels: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Votes (junk, abuse: arrays of 0, 1 or 2) of every labeller on every document with words.

    The last vote of each is that of the curated ``labels``, joined to the votes of
    the others, which are a few numbers for each text.
    """
    source = docs.select("id", "text")
    kind = source.schema["id"].dataType.simpleString()
    listed = np.zeros(FEATURES, bool)
    listed[lexicon] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                junk, abuse = [], []
                for text in texts(part, "text"):
                    traits = shape(text)
                    junk.append(
                        [REJECT if traits[t] >= high else 0 for t, (high, _) in TRAITS.items()]
                        + [KEEP if all(traits[t] <= low for t, (_, low) in TRAITS.items()) else 0]
                    )
                    hits = int(listed[features(text)].sum())
                    abuse.append([REJECT if hits else KEEP, REJECT if hits > 2 else 0])
                votes = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(junk, votes), pa.array(abuse, votes)], ["id", *FAULTS]
                )

    voted = source.where(r"text rlike '\\S'").mapInArrow(run, f"id {kind}, junk array<int>, abuse array<int>")
    own = {f: F.when(F.col(f) == 0, KEEP).when(F.col(f) > 0, REJECT).otherwise(0) for f in FAULTS}
    curated = labels.select("id", *[v.alias(f"_{f}") for f, v in own.items()])
    return voted.join(maybe_broadcast(curated), "id", "left").select(
        "id", *[F.array_append(f, F.coalesce(f"_{f}", F.lit(0))).alias(f) for f in FAULTS]
    )


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model | None:
    """Fit on documents (id, text) and curated labels for some of them (id, junk, abuse; 1: yes, or null).

    None when no document has words.
    """
    known = _sample(labels.where("abuse is not null").select("id", "abuse"), rows)
    votes = settled(vote(docs, labels, abuse_lexicon(_with_features(docs, known))))
    chosen = _sample(votes, rows).select("id", *[F.col(f).alias(f"{f}_votes") for f in FAULTS])
    sample = _with_features(docs, chosen).toArrow()
    if not len(sample):
        return None
    rows_ = [x.values.to_numpy() for x in sample.column("features")]
    weights, biases = [], []
    for fault in FAULTS:
        patterns = votes.groupBy(fault).count().collect()  # at most 3 ** labellers rows
        keys = [tuple(p[fault]) for p in patterns]
        chance = dict(zip(keys, estimate_posteriors(keys, [p["count"] for p in patterns])))
        target = np.array([chance[tuple(v)] for v in sample.column(f"{fault}_votes").to_pylist()])
        weight, bias = fit_linear(rows_, target)
        weights.append(weight)
        biases.append(bias)
    return Model(np.array(weights), tuple(biases))


def judged(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
    rows: int = FIT_ROWS,
) -> DataFrame:
    """``docs`` with a column ``verdict``: junk and abuse (chances), kept (both below ``threshold``).

    ``labels`` holds curated labels for some ids: ``quality`` (0: bad) and ``toxic``
    (1: abusive), either may be null; of repeated ids the harshest label counts.
    It may be empty. Null, empty and blank texts show no fault and are kept. Every
    row of ``docs`` gives one row, repeated ids included.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 0).cast("int")).alias("junk"), F.max((F.col("toxic") > 0).cast("int")).alias("abuse")
    )
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(fit(source, known, rows))  # FEATURES bounds its size

    @F.arrow_udf("junk double, abuse double, kept boolean")
    def judge(column: pa.Array) -> pa.Array:
        found = np.zeros((len(column), len(FAULTS)))
        if shared.value:
            for i, text in enumerate(column):
                found[i] = shared.value.chances(text.as_py() or "")
        return pa.StructArray.from_arrays([*map(pa.array, found.T.copy()), pa.array((found < threshold).all(1))], [*FAULTS, "kept"])

    return docs.drop("verdict").withColumn("verdict", judge.asNondeterministic()(F.col(text_col)))
