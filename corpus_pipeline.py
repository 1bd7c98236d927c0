"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All stages but the last preserve the schema of ``docs``.
See the underlying operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.llm.corpus import read_corpus
from tallydock.llm.decontamination import drop_contaminated
from tallydock.llm.near_duplicates import drop_near_duplicates
from tallydock.llm.quality_rules import drop_low_quality
from tallydock.llm.queries import export_tokens, plan_training_mix
from tallydock.session import new_scratch_path, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for prose. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (5-word shingles, threshold 0.8), keeping each cluster's smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the training mix. Null counts as its own source."""
    return plan_training_mix(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage and return each row's file, position and checksum. Duplicates are kept."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is checkpointed as Parquet in a new directory on shared storage, so losing an executor
    recomputes only part of one stage. A stage's scratch tables are removed when it finishes.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
