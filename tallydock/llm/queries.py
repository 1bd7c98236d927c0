"""Queries that apply each operator, with its production settings, to the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import (
    chat,
    decontamination,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sharding,
    token_files,
    toxicity,
)
from tallydock.llm.corpus import read_corpus, text_bytes
from tallydock.session import new_scratch_path

SHARDS = 24
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weak label, its weakly supervised quality ``score``, and whether that is at least 0.5."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        documents, quality_classifier.fit_quality(documents)
    )
    return scored.selectExpr(
        "doc_id", "quality AS score", "quality >= 0.5 AS kept", "weak_label"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return per-document statistics and checksums."""
    return repeated_spans.remove_repeated_spans(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept_bytes"))
        .cast("bigint")
        .alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a similarity threshold of 0.8."""
    documents = read_corpus(spark, data_dir, "documents")
    clusters = near_duplicates.cluster_near_duplicates(
        documents, near_duplicates.SimilarityConfig(shingle_words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, dropping any that is a snapshot of a longer one."""
    return chat.format_chats(read_corpus(spark, data_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matching item ids."""
    documents, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "item_ids"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, with a checksum of its text after the shuffle."""
    return sharding.shard_documents(
        read_corpus(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def plan_training_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix with source weights cycling through 5, 2 and 1, a budget of 150% of all words, and at most two epochs."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE),
        MIX_BUDGET,
        MIX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation from :func:`plan_training_mix`, schedule ``positions`` and source totals."""
    mix = plan_training_mix(read_corpus(spark, data_dir, "documents"))
    return mix.per_document().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether it passes all prose rules."""
    base_rules = F.array(*[F.lit(rule.name) for rule in quality_rules.BASE_RULES])
    return quality_rules.evaluate_quality_rules(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for 20% of the ids are ``held_out`` as a test set."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = "crc32(binary(string(doc_id))) % 5 = 0"
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels.filter(f"NOT {held_out}"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to return each document's location and checksum.

    ``output_dir`` defaults to a new shared scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(documents, output_dir, tokenizer_path, EOS_TOKEN_ID)
    return token_files.digest_token_files(spark, output_dir)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`export_tokens` on all documents and drop the file names, which differ between runs."""
    return export_tokens(read_corpus(spark, data_dir, "documents")).drop("file")
