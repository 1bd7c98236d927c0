"""Data marts: fill rate, unfulfilled orders and unmatched shipments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import capped_ratio, surrogate_key
from tallydock.operators.joins import COPIES_COLUMN, expand_copies
from tallydock.operators.linkage import (
    DIRECT,
    INFERRED,
    UNMATCHED_FULFILLMENT,
    Linkage,
    filter_by_match_type,
)
from tallydock.plans.models.matching import read_linkage, read_order_linkage
from tallydock.plans.models.publishing import publish_model
from tallydock.session import scratch_scope

FILL_RATE_KEY = ("product_code", "region")
FILL_RATE_TOTALS = ("link_rows", "total_ordered_qty", "total_shipped_qty")


def compute_fill_contributions(
    linked_orders: DataFrame, once_per_order: bool = False
) -> DataFrame:
    """Compute each order row's contribution to the totals for its product and region.

    An order counts once per shipment: 10 units shipped as 4 and 6 add 20 ordered and 10 shipped.
    With ``once_per_order`` they add 10 and 10. An order without shipments counts once either way.
    """
    multiplier, shipped_col = (
        ("1", "shipped_qty")
        if once_per_order
        else ("greatest(link_rows, 1)", "link_qty")
    )
    return linked_orders.selectExpr(
        "canonical_sku AS product_code",
        "region",
        "link_rows",
        f"ordered_qty * {multiplier} AS total_ordered_qty",
        f"{shipped_col} AS total_shipped_qty",
    )


def compute_fill_rates(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the fill-rate mart columns from totals per product and region, passing through ``extra_cols``."""
    return totals.select(
        surrogate_key(*FILL_RATE_KEY).alias("fill_rate_id"),
        *FILL_RATE_KEY,
        "total_ordered_qty",
        "total_shipped_qty",
        capped_ratio("total_shipped_qty", "total_ordered_qty").alias("fill_rate_pct"),
        *extra_cols,
    )


def fill_rate(
    linkage: Linkage,
    match_types: Sequence[str] = (DIRECT, INFERRED),
    once_per_order: bool = False,
) -> DataFrame:
    """Compute the ratio of shipped to ordered units for matched orders by product and region, capped at 1.0.

    Add ``unmatched_order`` to ``match_types`` to include unfulfilled orders.
    """
    contributions = compute_fill_contributions(
        filter_by_match_type(linkage.linked_orders, *match_types), once_per_order
    )
    sum_exprs = [F.sum(name).alias(name) for name in FILL_RATE_TOTALS]
    return compute_fill_rates(contributions.groupBy(*FILL_RATE_KEY).agg(*sum_exprs))


def counted_unfulfilled_orders(linkage: Linkage) -> DataFrame:
    """Return order rows with no shipment, with ``copies`` set to the row count of their order id."""
    return select_unfulfilled_columns(linkage.unmatched_orders)


def select_unfulfilled_columns(orders: DataFrame) -> DataFrame:
    """Project staged orders with a per-id ``order_rows`` count to the :func:`counted_unfulfilled_orders` schema."""
    return orders.selectExpr(
        "order_id",
        "customer_code",
        "customer_name",
        "product_code",
        "canonical_sku",
        "region",
        "ordered_qty",
        "ordered_qty AS qty_at_risk",
        "order_date",
        "requested_ship_date",
        "rep_id",
        f"order_rows AS {COPIES_COLUMN}",
    )


def unfulfilled_orders(linkage: Linkage) -> DataFrame:
    """Return order rows with no shipment, each repeated once per row that shares its order id."""
    return expand_copies(counted_unfulfilled_orders(linkage))


def get_unmatched_shipments(
    linkage: Linkage, own_canonical_sku: bool = False
) -> DataFrame:
    """Return shipments with no matching order.

    ``canonical_sku`` comes from the order and is therefore null. Set ``own_canonical_sku`` to use the shipment's.
    """
    return select_unmatched_shipment_columns(
        filter_by_match_type(linkage.linked_shipments, UNMATCHED_FULFILLMENT),
        own_canonical_sku,
    )


def select_unmatched_shipment_columns(
    shipments: DataFrame, own_canonical_sku: bool = False
) -> DataFrame:
    """Project staged shipments to the :func:`get_unmatched_shipments` schema."""
    return shipments.selectExpr(
        "fulfillment_id",
        "raw_sku AS sku",
        "canonical_sku" if own_canonical_sku else "string(NULL) AS canonical_sku",
        "shipped_qty",
        "shipped_qty AS volume_at_risk",
        "ship_date",
        "carrier",
        "notes",
    )


def mart_fill_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fill rate by product and region as ``marts.mart_fill_rate``."""
    with scratch_scope(spark):
        return publish_model(
            "mart_fill_rate",
            fill_rate(read_order_linkage(spark, data_dir)),
            warehouse_dir,
        )


def mart_unfulfilled_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish unfulfilled orders as ``marts.mart_unfulfilled_orders``."""
    with scratch_scope(spark):
        mart = unfulfilled_orders(read_order_linkage(spark, data_dir))
        return publish_model("mart_unfulfilled_orders", mart, warehouse_dir)


def mart_unmatched_fulfillments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish unmatched shipments as ``marts.mart_unmatched_fulfillments``."""
    with scratch_scope(spark):
        mart = get_unmatched_shipments(read_linkage(spark, data_dir, details=True))
        return publish_model("mart_unmatched_fulfillments", mart, warehouse_dir)
