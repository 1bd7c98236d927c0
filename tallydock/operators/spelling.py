"""Fuzzy join on codes with an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_edit_distance_one(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all row pairs whose codes differ by exactly one insertion, deletion or substitution.

    Two such codes share a pattern in which a wildcard either replaces a character or is inserted between two.
    An equi-join on those patterns pairs only matching codes, which avoids unnecessary comparisons.
    """
    pairs = _explode_wildcard_keys(left, left_col).join(
        _explode_wildcard_keys(right, right_col), "_pattern"
    )
    return (
        pairs.filter(F.levenshtein(left_col, right_col, 1) == 1)
        .drop("_pattern")
        .distinct()
    )


def _explode_wildcard_keys(df: DataFrame, code_col: str) -> DataFrame:
    """Return one row per wildcard position: even positions fall between characters, odd ones replace a character."""
    prefix = f"left(`{code_col}`, _hole div 2)"
    suffix = f"substring(`{code_col}`, (_hole + 1) div 2 + 1)"
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, 2 * length(`{code_col}`))) AS _hole"
    )
    return exploded.selectExpr(*df.columns, f"xxhash64({prefix}, {suffix}) AS _pattern")
