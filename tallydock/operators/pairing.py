"""Four exact algorithms for matching orders to shipments that have no order reference.

Each takes a DataFrame of *items* (orders and shipments) with ``is_shipment``, ``day``,
``qty``, either ``order_id`` or ``fulfillment_id``, and the ``group_cols`` within which items
may match. None of them cross joins a group. They work on positions in date order, or on
daily counts, so their cost is linear even if one group holds most items.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join
from tallydock.operators.running import add_preceding_aggregates

_ID_COLUMNS = ("order_id", "fulfillment_id")


def find_nearest_orders(
    items: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` latest orders on or before each dated shipment's day, ranked by ``candidate_rank``.

    Each row has the shipment's columns plus the order's ``order_id``, ``order_day`` and ``order_qty``.
    Among orders on the same day, a higher id counts as later.
    """
    timeline = add_preceding_aggregates(
        items.filter("day IS NOT NULL"),
        group_cols,
        ["day", "is_shipment", *_ID_COLUMNS],
        sums={"orders_before": F.expr("int(NOT is_shipment)")},
    )
    orders = timeline.filter("NOT is_shipment").selectExpr(
        *group_cols,
        "orders_before AS position",
        "order_id",
        "day AS order_day",
        "qty AS order_qty",
    )
    candidate_positions = (
        timeline.filter("is_shipment AND orders_before > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, int(least(orders_before, {limit})))) AS candidate_rank",
        )
        .withColumn("position", F.expr("orders_before - candidate_rank"))
        .select(
            *group_cols, "fulfillment_id", "day", "qty", "candidate_rank", "position"
        )
    )
    return lookup_join(
        candidate_positions, orders, [*group_cols, "position"], "inner"
    ).drop("position")


def allocate_units(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Allocate the k-th shipped unit to the k-th ordered unit in FIFO order, with undated items last.

    Returns ``allocated_qty`` for each order and shipment that share units. Every item covers an
    interval of its side's cumulative quantity, and each overlap begins at the start of an interval.
    """
    intervals = _assign_fifo_positions(items.filter("qty > 0"), group_cols, "qty")
    interval_ends = {
        "demand": F.expr(
            "if(is_shipment, NULL, struct(position + qty AS ends, order_id))"
        ),
        "supply": F.expr(
            "if(is_shipment, struct(position + qty AS ends, fulfillment_id), NULL)"
        ),
    }
    return (
        add_preceding_aggregates(
            intervals, group_cols, ["position", "is_shipment"], maxima=interval_ends
        )
        .withColumns(
            {
                side: F.coalesce(current_end, side)
                for side, current_end in interval_ends.items()
            }
        )
        .filter("demand.ends > position AND supply.ends > position")
        .selectExpr(
            "supply.fulfillment_id",
            "demand.order_id",
            *group_cols,
            "least(demand.ends, supply.ends) - position AS allocated_qty",
        )
    )


def find_maximum_matching(
    items: DataFrame, group_cols: Sequence[str], max_days: int
) -> DataFrame:
    """Compute a maximum one-to-one matching, returning each shipment with its ``order_id`` or null.

    An order is eligible for shipments 0 to ``max_days`` days later. Since all these windows have the
    same length, greedily giving each shipment in date order the oldest unused eligible order is
    optimal. The greedy pass needs only daily counts; the items are then joined by position.
    """
    running_window = Window.partitionBy(*group_cols).orderBy("day_no")
    ship_days = (
        _aggregate_by_day(items, group_cols)
        .select(
            *group_cols,
            "day_no",
            "shipments",
            (F.sum("shipments").over(running_window) - F.col("shipments")).alias(
                "earlier_shipments"
            ),
            (
                F.sum("orders").over(running_window)
                - F.sum("orders").over(running_window.rangeBetween(-max_days, 0))
            ).alias("too_old"),
            F.sum("orders").over(running_window).alias("placed"),
        )
        .filter("shipments > 0 AND placed > too_old")
    )
    # used[i] counts the orders that are already matched or expired at the start of the i-th ship day.
    used_sql = """aggregate(days, array(0L), (used, today) -> array_append(
                  used, least(greatest(element_at(used, -1), today.too_old) + today.shipments, today.placed)))"""
    offsets = (
        _collect_days_per_group(ship_days, group_cols)
        .selectExpr(
            *group_cols, f"inline(arrays_zip(days, {used_sql})) AS (today, used)"
        )
        .filter("today IS NOT NULL")
        .selectExpr(
            *group_cols,
            "date_from_unix_date(today.day_no) AS day",
            "greatest(used, today.too_old) - today.earlier_shipments AS shift",
            "today.placed",
        )
    )
    queue = _assign_fifo_positions(items, group_cols, F.lit(1))
    target_positions = lookup_join(
        queue.filter("is_shipment"), offsets, [*group_cols, "day"]
    ).selectExpr(
        *group_cols,
        "fulfillment_id",
        "if(position + shift < placed, position + shift, NULL) AS position",
    )
    orders = queue.filter("NOT is_shipment").select(*group_cols, "position", "order_id")
    return lookup_join(target_positions, orders, [*group_cols, "position"]).drop(
        "position"
    )


def pair_by_elimination(
    items: DataFrame, group_cols: Sequence[str], max_days: int
) -> DataFrame:
    """Link each shipment that has exactly one eligible order, remove both, and repeat until convergence.

    An order is eligible for shipments 0 to ``max_days`` days later; if several claim it, the
    smallest id wins. Returns ``fulfillment_id``, ``order_id`` and the ``round_no`` of each link.

    Shipments on the same day always claim the same order, so only the smallest id among them can win.
    A group therefore reduces to one entry per calendar day and is resolved in a single Spark pass,
    regardless of the number of elimination rounds.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = batch["days"].flatten()
            # Pack group index and day into one sorted key, spaced so that no window spans two groups.
            day_keys = (
                pc.list_parent_indices(batch["days"]).to_numpy() << 33
            ) + days.field("day_no").to_numpy()
            window_start = np.searchsorted(day_keys, day_keys - max_days)
            order_counts = days.field("orders").to_numpy().copy()
            shipment_ids = days.field("fulfillment_id")
            pending = (
                pc.sort_indices(shipment_ids)
                .to_numpy()
                .astype(int)[: len(days) - shipment_ids.null_count]
            )
            for round_no in itertools.count(1):
                prefix_sums = np.concatenate([[0], np.cumsum(order_counts)])
                candidate_counts = (
                    prefix_sums[pending + 1] - prefix_sums[window_start[pending]]
                )
                unambiguous = pending[candidate_counts == 1]
                pending = pending[candidate_counts > 1]
                if not len(unambiguous):
                    break
                order_idx, first_idx = np.unique(
                    np.searchsorted(prefix_sums, prefix_sums[unambiguous + 1]) - 1,
                    return_index=True,
                )
                order_counts[order_idx] = 0
                yield pa.record_batch(
                    {
                        "fulfillment_id": shipment_ids.take(unambiguous[first_idx]),
                        "order_id": days.field("order_id").take(order_idx),
                        "round_no": np.full(len(order_idx), round_no, np.int32),
                    }
                )

    return (
        _collect_days_per_group(_aggregate_by_day(items, group_cols), group_cols)
        .filter("array_max(days.orders) > 0 AND array_max(days.shipments) > 0")
        .select("days")
        .mapInArrow(
            match_batches, "fulfillment_id string, order_id bigint, round_no int"
        )
    )


def _assign_fifo_positions(
    items: DataFrame, group_cols: Sequence[str], size
) -> DataFrame:
    """Add each item's starting ``position`` in the order or shipment FIFO queue. Undated items sort last."""
    return add_preceding_aggregates(
        items,
        [*group_cols, "is_shipment"],
        [F.asc_nulls_last("day"), *_ID_COLUMNS],
        sums={"position": size},
    )


def _aggregate_by_day(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and day, with the count and minimum id of its orders and of its shipments."""
    return (
        items.filter("day IS NOT NULL")
        .groupBy(*group_cols, F.unix_date("day").alias("day_no"))
        .agg(
            F.count("order_id").alias("orders"),
            F.count("fulfillment_id").alias("shipments"),
            *[F.min(name).alias(name) for name in _ID_COLUMNS],
        )
    )


def _collect_days_per_group(
    daily_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Collect each group into a sorted ``days`` array, whose size is bounded by the number of days, not items."""
    day_struct = F.struct(
        *[name for name in daily_df.columns if name not in group_cols]
    )
    return daily_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )
