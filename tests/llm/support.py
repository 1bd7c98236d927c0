"""Helpers for building test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.sources.literals import create_local_df
from tests.support import fetch_sql_rows

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tu vä".split()
_STOP_WORDS = "the of and to in".split()

# Covers null, empty, whitespace-only (ASCII and Unicode), a single word, multibyte and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\xa0 \x85",
    "x",
    "  Two\r\nWORDS ",
    "東京 😀 é İ ß",
    "a\0b \x1c",
]


def generate_prose(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, varied enough to avoid accidental repetition."""
    rng, words = random.Random(str(seed)), []
    for position in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if position % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            word.capitalize()
            if position % 10 == 0
            else f"{word}." if position % 10 == 9 else word
        )
    return " ".join(words)


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    """Replace the words at the given positions with ``word`` suffixed by the position."""
    return " ".join(
        f"{word}{position}" if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return create_local_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant ``"mine"`` column for each of the operators' internal column names and ``extra_names``."""
    names = (
        "bytes",
        "text_key",
        "document",
        "result",
        "row",
        "part",
        "key",
        "copies",
        "odd.name",
        *extra_names,
    )
    return df.select("*", *[F.lit("mine").alias(name) for name in names])


def positive_rate_by_label(
    result_df: DataFrame, data_dir: str, label: str, predicate: str
) -> dict[int, float]:
    """Return the fraction of documents that satisfy ``predicate`` for each ground-truth value of ``label``."""
    sql = f"SELECT {label}, avg({predicate}::INT) FROM result JOIN labels USING (doc_id) GROUP BY 1"
    return dict(
        fetch_sql_rows(
            data_dir,
            sql,
            result=result_df.toArrow(),
            labels=pq.read_table(f"{data_dir}/labels.parquet"),
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
