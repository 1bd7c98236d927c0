"""Skew-tolerant joins, unions and row replication."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the number of identical rows that a row represents.
COPIES_COLUMN = "copies"

_SEED_COUNTER = itertools.count()

# Parquet pushes down IN lists up to this size value by value, and longer ones only as a min/max range.
_KEYS_PER_LIST = 10

# A batch's keys are joined dozens of times, and each broadcast collects them again. Larger key sets are shuffled.
_MAX_BROADCAST_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hint: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition of ``df`` across tasks, but only if both sides
    come directly from a shuffle. A side that was just aggregated or joined on the same keys
    doesn't: Spark reuses its partitioning, and the hot key ends up in one task. To force a
    shuffle, each lookup also joins on a hash of the keys with a unique seed.

    ``df`` is never broadcast, and ``lookup_df`` only if Spark estimates it to be small. To override
    that, set ``hint`` to ``"broadcast"``, to ``"merge"`` for a lookup table as large as ``df``, or to
    ``"shuffle_hash"`` for one that is smaller but too large to broadcast.
    """
    aliases = {key: f"_table_{key}" for key in join_keys}
    seeded_hash = (
        f"bigint(hash('lookup {next(_SEED_COUNTER)}', {', '.join(join_keys)}))"
    )
    lookup_df = lookup_df.selectExpr(
        "*", f"{seeded_hash} AS _table_hash"
    ).withColumnsRenamed(aliases)
    if how != "left_semi":
        # If the lookup table is empty, Spark eliminates the join, and its skew handling, after df is
        # shuffled. A sentinel row prevents that; its hash exceeds 32 bits, so it never matches.
        lookup_df = union_by_name(
            lookup_df,
            lookup_df.sparkSession.sql(f"VALUES ({2**32}) AS filler(_table_hash)"),
        )
    if hint:
        lookup_df = lookup_df.hint(hint)

    key_conditions = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    condition = F.expr(" AND ".join([f"{seeded_hash} = _table_hash", *key_conditions]))
    if how == "inner":
        # Use a left join and a filter: an inner join may broadcast df when its files compress well.
        joined = df.join(lookup_df, condition, "left").filter(
            f"{seeded_hash} <=> _table_hash"
        )
    else:
        joined = df.join(lookup_df, condition, how)
    return joined.drop("_table_hash", *aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame, hint: str | None = None) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns. ``keys_df`` must be distinct."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi", hint)


def anti_join(df: DataFrame, keys_df: DataFrame, hint: str | None = None) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``. ``keys_df`` must be distinct."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti", hint)


@dataclass(frozen=True)
class KeySet:
    """The distinct ``keys`` of a batch, used to look up its rows in tables sorted by those keys.

    The smallest ``stragglers`` keys are filtered by value and the rest by range, so that a few
    corrections to old records don't force a scan of all later data. This only affects performance.
    """

    keys: DataFrame
    stragglers: int = 30

    def select(self, df: DataFrame) -> DataFrame:
        """Apply :func:`semi_join` after a filter on the first key column that is pushed down to the scan."""
        is_large = self._ends["n_keys"].drop_null()[0].as_py() > _MAX_BROADCAST_KEYS
        return semi_join(
            df.filter(self._could_match),
            self.keys,
            "shuffle_hash" if is_large else None,
        )

    @cached_property
    def _ends(self) -> pa.Table:
        """The smallest values of the first key column, plus a row with its maximum, ``has_null`` and ``n_keys``."""
        values = self.keys.select(F.col(self.keys.columns[0]).alias("value"))
        smallest = values.orderBy(F.asc_nulls_last("value")).limit(self.stragglers + 1)
        summary = values.selectExpr(
            "max(value) AS value",
            "any(value IS NULL) AS has_null",
            "count(*) AS n_keys",
        )
        # Arrow keeps timestamps in UTC, whereas collect() would convert them to the local time zone.
        return union_by_name(smallest, summary).toArrow()

    @cached_property
    def _could_match(self) -> Column:
        key = F.col(self.keys.columns[0])
        key_stats = self._ends
        sorted_values = sorted(key_stats["value"].drop_null().to_pylist())
        in_values = sorted_values[:-2]
        predicates = [
            key.between(*sorted_values[-2:]) if sorted_values else F.lit(False)
        ]
        predicates += [
            key.isin(in_values[i : i + _KEYS_PER_LIST])
            for i in range(0, len(in_values), _KEYS_PER_LIST)
        ]
        if any(key_stats["has_null"].to_pylist()):
            predicates.append(key.isNull())
        return reduce(operator.or_, predicates)


def join_non_null_keys(
    df: DataFrame, join_key: str, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the left join ``join_fn`` to rows with a non-null key. Null keys bypass it to avoid a skewed partition."""
    return union_by_name(
        join_fn(df.filter(F.isnotnull(join_key))), df.filter(F.isnull(join_key))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_copies(df: DataFrame, chunk_rows: int = 1_000) -> DataFrame:
    """Replicate each row ``copies`` times (at least once) and drop that column.

    The copies are split into chunks that are repartitioned across all tasks before being exploded,
    so a single row can have an arbitrarily large count.
    """
    columns = [name for name in df.columns if name != COPIES_COLUMN]
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {COPIES_COLUMN} - 1, {chunk_rows})) AS _done"
    )
    # Without an explicit count, Spark would coalesce these partitions, which are small until exploded.
    chunks = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    explode_expr = f"explode(array_repeat(0, int(least({COPIES_COLUMN} - _done, {chunk_rows})))) AS _copy"
    return chunks.selectExpr("*", explode_expr).select(*columns)


def expand_copies_without_shuffle(df: DataFrame) -> DataFrame:
    """Replicate rows like :func:`expand_copies`, without the shuffle. Use only when ``copies`` is known to be small."""
    return df.selectExpr(
        "*", f"explode(array_repeat(0, int({COPIES_COLUMN}))) AS _copy"
    ).drop(COPIES_COLUMN, "_copy")
