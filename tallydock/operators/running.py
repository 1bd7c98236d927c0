"""Running aggregates over groups of any size.

A window partitioned by product or order sorts each whole group in one task. Instead, rows are
range partitioned into roughly equal sizes, regardless of group. Each partition is aggregated
independently, and the few groups that span a partition boundary carry their subtotals forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions import fill_default
from tallydock.operators.joins import lookup_join
from tallydock.session import checkpoint

_SLICE_COLUMN = "_slice"


def add_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums`` and ``maxima`` map new column names to the values to aggregate. The first row of a
    group gets a sum of 0 and a null maximum. A sum of ones gives positions; the maximum of a
    struct that begins with the ordering columns gives the previous row. ``order`` must have no
    ties within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}

    # Checkpoint because range boundaries are sampled, so a recomputed partition could differ.
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    local_window = (
        Window.partitionBy(_SLICE_COLUMN, *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = partitioned.withColumns(
        {
            name: agg_fn(value).over(local_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )

    # Both broadcasts hold at most two rows per partition, regardless of input size.
    group_key = F.struct(*group)
    boundary_groups = partitioned.groupBy(_SLICE_COLUMN).agg(
        F.array_distinct(F.array(F.min(group_key), F.max(group_key))).alias("ends")
    )
    subtotals = (
        lookup_join(
            partitioned,
            boundary_groups.select(_SLICE_COLUMN, F.inline("ends")),
            [_SLICE_COLUMN, *group],
            "inner",
            hint="broadcast",
        )
        .groupBy(_SLICE_COLUMN, *group)
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
    )
    carry_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_totals = subtotals.select(
        _SLICE_COLUMN,
        *group,
        *[
            agg_fn(name).over(carry_window).alias(f"_carried_{name}")
            for name, (agg_fn, _) in aggregates.items()
        ],
    )
    return lookup_join(
        local_totals, carried_totals, [_SLICE_COLUMN, *group], hint="broadcast"
    ).select(
        *df.columns,
        *[
            (fill_default(name, 0) + fill_default(f"_carried_{name}", 0)).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )
