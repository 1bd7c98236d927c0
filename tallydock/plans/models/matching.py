"""Intermediate models: the match map and the joined table of orders and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import fill_qty, overfill_flag, row_fill_rate
from tallydock.operators.joins import (
    COPIES_COLUMN,
    expand_copies,
    expand_copies_without_shuffle,
    union_by_name,
    join_non_null_keys,
)
from tallydock.operators.linkage import Linkage
from tallydock.plans.models.staging import (
    read_orders,
    read_shipment_facts,
    read_shipments,
)
from tallydock.session import scratch_table

_SHIPMENT_COLUMNS = (
    "fulfillment_id",
    "raw_sku",
    "shipped_qty",
    "ship_date",
    "carrier",
    "delivery_confirmed",
    "is_partial_shipment",
    "_is_duplicate",
    "notes",
)

# An order id with n rows fans each link out to at most n * n rows. Up to this n, the join task writes them all.
_ORDER_SKEW_THRESHOLD = 10


def read_linkage(spark: SparkSession, data_dir: str, details: bool = False) -> Linkage:
    """Build the linkage for a data directory. Set ``details`` to include all staged shipment columns.

    Shipments are materialized because the ledger and the shipment views each read a subset of their columns.
    """
    shipments = (
        read_shipments(spark, data_dir)
        if details
        else read_shipment_facts(spark, data_dir)
    )
    return Linkage(
        read_orders(spark, data_dir), scratch_table(shipments), many_views=True
    )


def read_order_linkage(spark: SparkSession, data_dir: str) -> Linkage:
    """Build the linkage for order views, which scan shipments only once. See :func:`read_linkage`."""
    return Linkage(read_orders(spark, data_dir), read_shipment_facts(spark, data_dir))


def build_counted_match_map(linkage: Linkage) -> DataFrame:
    """Build the match map with duplicate rows collapsed into a ``copies`` count."""
    return linkage.links.select(
        "order_id", "fulfillment_id", "match_type", COPIES_COLUMN
    )


def build_match_map(linkage: Linkage) -> DataFrame:
    """Return one row per matched (order row, shipment) pair, unmatched order row and unmatched shipment."""
    return expand_copies(build_counted_match_map(linkage))


def join_details(linkage: Linkage) -> DataFrame:
    """Join each match map row to its shipment and every row of its order, and add fill metrics.

    The joined rows are wide, so only those with skewed order ids are reshuffled to distribute their copies.
    """

    def join_orders(df: DataFrame) -> DataFrame:
        return df.join(linkage.orders.hint("merge"), "order_id", "left")

    links = linkage.links.select(
        "match_type", "order_id", *_SHIPMENT_COLUMNS, COPIES_COLUMN, "order_rows"
    )
    non_skewed = join_non_null_keys(
        links.filter(f"order_rows <= {_ORDER_SKEW_THRESHOLD}"), "order_id", join_orders
    )
    skewed = join_orders(links.filter(f"order_rows > {_ORDER_SKEW_THRESHOLD}"))
    joined = union_by_name(
        expand_copies_without_shuffle(non_skewed), expand_copies(skewed)
    )
    return joined.select(
        "match_type",
        *linkage.orders.columns,
        *_SHIPMENT_COLUMNS,
        fill_qty("shipped_qty").alias("fill_qty"),
        row_fill_rate("shipped_qty", "ordered_qty").alias("fill_rate"),
        overfill_flag("shipped_qty", "ordered_qty").alias("is_overfilled"),
    )


def build_counted_details(linkage: Linkage) -> DataFrame:
    """Build a compact form of :func:`join_details` with no order attributes and duplicates counted in ``copies``.

    The joined table grows quadratically with the number of rows per order id. This form can be
    validated and counted even when those duplicates are the data quality issue being reported.
    """
    return linkage.links.select(
        "match_type",
        "order_id",
        *_SHIPMENT_COLUMNS,
        fill_qty("shipped_qty").alias("fill_qty"),
        F.expr(f"{COPIES_COLUMN} * order_rows AS {COPIES_COLUMN}"),
    )


def order_match_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shipments to orders by reference, then by unambiguous SKU, and include unmatched records."""
    return build_match_map(read_linkage(spark, data_dir))


def orders_fulfillment_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and shipment details with fill metrics for all matched and unmatched records."""
    return join_details(read_linkage(spark, data_dir, details=True))
