"""The corpus operators applied to the tables of a source folder.

Functions take the folder; those that tokenise read their vocabulary from
``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.centroid_clustering import cluster_vectors
from dockflow.llm.common import read_table
from dockflow.llm.decontamination import with_items
from dockflow.llm.lempel_ziv_dedup import shared_passages
from dockflow.llm.line_dedup import without_repeated_lines
from dockflow.llm.packing import pack
from dockflow.llm.quality_classifier import judged
from dockflow.llm.quality_rules import broadcast_model, judged_by_rules
from dockflow.llm.shingle_join import similar_set_groups
from dockflow.llm.simhash_dedup import near_duplicate_groups
from dockflow.llm.suffix_dedup import repeated_strings
from dockflow.llm.token_files import read_tokens, write_tokens
from dockflow.llm.tokenize import broadcast_vocabulary
from dockflow.llm.vector_codes import encode_vectors
from dockflow.llm.vectors import digest
from dockflow.operators.joins import maybe_broadcast
from dockflow.session import new_workspace

BYTE_VOCABULARY = "byte_bpe_50k.json"
FALLBACK_VOCABULARY = "piece_bpe_32k.model"


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return with_items(docs, benchmark).where(F.size("items") > 0).select("doc_id", "items")


def line_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that other places already have."""
    return without_repeated_lines(read_table(spark, source_dir, "documents")).select("doc_id", "removed_lines", "text")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    vocabulary = broadcast_vocabulary(spark, _tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    return pack(read_table(spark, source_dir, "documents"), vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the chances that it is junk or abusive, and whether it is kept."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return judged(docs, labels).select("doc_id", "verdict.*")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of three words, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), words=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_string_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return repeated_strings(read_table(spark, source_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def shared_passage_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the words of 13-word passages that an earlier document has."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return shared_passages(read_table(spark, source_dir, "documents"), words=13).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def token_file_index(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to compressed token files and list them as read back."""
    vocabulary = broadcast_vocabulary(spark, _tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    files = write_tokens(read_table(spark, source_dir, "documents"), vocabulary, new_workspace(spark, "tokens"))
    return read_tokens(files).select(
        "doc_id", "start", F.expr("cast(octet_length(tokens) div 4 as long)").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def rule_verdicts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts and tokeniser fit of every document, and whether the quality rules keep it."""
    model = broadcast_model(spark, _tokenizer_file(FALLBACK_VOCABULARY, tokenizer_dir))
    return judged_by_rules(read_table(spark, source_dir, "documents"), model)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every 64-component embedding, with the spread of its cluster and of all."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"), k=16, rounds=3)
    return found.assigned.join(F.broadcast(found.summary()), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_code_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of every embedding, how far it is off, and how far the codes of its label are off in total."""
    found = encode_vectors(read_table(spark, source_dir, "embeddings"), carry=("label",))
    by_label = found.coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return found.coded.join(maybe_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(found.codebooks)).alias("codebooks_sha256")
    )


def shingle_set_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document by shingles of three words that agree to 90 percent."""
    return similar_set_groups(read_table(spark, source_dir, "documents"), words=3, percent=90)
