"""Corpus table schemas, word splitting, and helpers for joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Composite row key. The text hash distinguishes rows with null or duplicate ids.
ROW_KEY = ("doc_id", "text_key")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as a UTF-8 binary column named ``bytes``."""
    return text_or_empty().cast("binary").alias("bytes")


def text_key() -> Column:
    """Return the text hash used as the second column of ``ROW_KEY``."""
    return F.xxhash64("text").alias("text_key")


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    # Splitting on a single literal character avoids the regex engine and is much faster.
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if referenced repeatedly or inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``documents`` on ``ROW_KEY``. Unmatched documents get nulls.

    ``results`` must have at most one row per key. Its non-key columns replace document columns of the same name.
    """
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    # Precomputing the join key avoids shuffling the texts when the caller doesn't select them.
    key_column = make_unique_column_name(documents, "text_key")
    keyed = (
        documents.drop(*result_columns)
        .withColumn(key_column, text_key())
        .alias("document")
    )
    join_condition = F.expr(
        f"document.doc_id <=> result.doc_id AND document.{key_column} = result.text_key"
    )
    joined = keyed.join(results.alias("result"), join_condition, "left")
    return joined.select(
        "document.*", *[f"result.{name}" for name in result_columns]
    ).drop(key_column)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with any column of ``df``, ignoring case."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
