"""Duplicate detection, deduplication and top-N selection per key.

All operators reduce their input before the shuffle. A plain window partitioned by the key would
instead send every row of a hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions import names_where
from tallydock.operators.joins import COPIES_COLUMN, lookup_join


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` and ``agg_exprs``, ignoring keys that contain a null."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"), *agg_exprs)
    )
    return key_counts.filter("occurrences > 1")


def flag_duplicates(
    df: DataFrame, key_cols: Sequence[str], flag_col: str = "_is_duplicate"
) -> DataFrame:
    """Add a boolean column that flags rows whose key occurs more than once."""
    with_counts = lookup_join(df, find_duplicate_keys(df, key_cols), key_cols)
    return with_counts.select(*df.columns, F.isnotnull("occurrences").alias(flag_col))


def summarize_duplicates(df: DataFrame, key_col: str, *agg_exprs: Column) -> DataFrame:
    """Return ``row_count``, ``version_count``, ``agg_exprs`` and ``conflicting_columns`` per duplicate key.

    ``agg_exprs`` are evaluated over the key's distinct rows, each of which has a ``copies`` count.
    """
    duplicates = flag_duplicates(df, [key_col]).filter("_is_duplicate")
    versions = duplicates.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))
    # Wrap in a struct so that min and max don't skip nulls: a null conflicts with any non-null value.
    conflicts = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in df.columns
        if name != key_col
    }
    return versions.groupBy(key_col).agg(
        F.sum(COPIES_COLUMN).alias("row_count"),
        F.count("*").alias("version_count"),
        *agg_exprs,
        names_where(conflicts).alias("conflicting_columns"),
    )


def deduplicate_by_max(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Returns the key columns, ``agg_exprs`` over all rows of the key, and the ``order_by`` columns.
    Also supports streaming DataFrames.
    """
    aggregated = df.groupBy(*key_cols).agg(
        *agg_exprs, F.max(F.struct(*order_by)).alias("_winner")
    )
    return aggregated.select("*", "_winner.*").drop("_winner")


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, as long as it is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
