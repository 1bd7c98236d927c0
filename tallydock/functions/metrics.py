"""Order fulfillment metrics and aggregate functions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import as_column, fill_default


def fill_qty(shipped: Column | str) -> Column:
    """Return the shipped quantity, or 0 if there is no shipment."""
    return fill_default(shipped, 0)


def row_fill_rate(shipped: Column | str, ordered: Column | str) -> Column:
    """Return the uncapped ratio of shipped to ordered quantity, or null if nothing was ordered."""
    return F.try_divide(fill_qty(shipped), ordered)


def overfill_flag(shipped: Column | str, ordered: Column | str) -> Column:
    """Return whether the shipped quantity exceeds the ordered quantity, treating nulls as 0."""
    return fill_qty(shipped) > fill_default(ordered, 0)


def capped_ratio(
    numerator: Column | str, denominator: Column | str, cap: float = 1.0
) -> Column:
    """Return the ratio capped at ``cap``, or 0.0 if the denominator is 0."""
    return F.least(fill_default(F.try_divide(numerator, denominator), 0.0), F.lit(cap))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate distinct non-null values into a mergeable 16 kB HyperLogLog sketch with about 1% error.

    Values are hashed first because the sketch ignores empty strings and does not support booleans.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), 14)
