"""Fallback matching strategies for shipments without a usable reference. None modifies the match map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import parse_integer
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.operators.linkage import (
    INFERRED,
    UNMATCHED_FULFILLMENT,
    Linkage,
    single_order_id,
)
from tallydock.operators.pairing import (
    allocate_units,
    find_nearest_orders,
    pair_by_elimination,
    find_maximum_matching,
)
from tallydock.plans.masterdata.customers import (
    resolve_account_customers,
    count_account_customer_orders,
)
from tallydock.plans.models.matching import read_linkage
from tallydock.session import checkpoint


def get_unmatched_items(linkage: Linkage) -> DataFrame:
    """Return unmatched shipments and orders in the schema the pairing operators expect.

    Orders are deduplicated by id, keeping the earliest row and breaking ties by smallest quantity.
    """
    first_row = "min(struct(order_date IS NULL, order_date AS day, ordered_qty AS qty, canonical_sku)) AS row"
    orders = linkage.unmatched_orders.groupBy("order_id").agg(F.expr(first_row))
    return union_by_name(
        orders.selectExpr(
            "row.canonical_sku",
            "row.day",
            "row.qty",
            "false AS is_shipment",
            "order_id",
        ),
        linkage.leftover_shipments.selectExpr(
            "canonical_sku",
            "ship_date AS day",
            "shipped_qty AS qty",
            "true AS is_shipment",
            "fulfillment_id",
        ),
    )


def _read_unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_unmatched_items(read_linkage(spark, data_dir))


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover links from references such as ``PO-123`` whose first number is an order id with the same SKU."""
    linkage = read_linkage(spark, data_dir)
    candidates = linkage.unreferenced.select(
        "fulfillment_id",
        "raw_order_ref",
        parse_integer(F.regexp_extract("raw_order_ref", "[0-9]+", 0)).alias("order_id"),
        "canonical_sku",
    )
    order_skus = linkage.orders.select("order_id", "canonical_sku").distinct()
    confirmed = lookup_join(
        candidates.filter("order_id IS NOT NULL"),
        order_skus,
        order_skus.columns,
        "inner",
        hint="merge",
    )
    inferred = linkage.sku_links.selectExpr(
        "canonical_sku", f"'{INFERRED}' AS current_match_type"
    )
    return (
        lookup_join(confirmed, inferred, ["canonical_sku"])
        .fillna(UNMATCHED_FULFILLMENT, ["current_match_type"])
        .drop("canonical_sku")
    )


def match_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a third tier: link a shipment if its account's customer has exactly one unmatched order for the SKU."""
    linkage = read_linkage(spark, data_dir)
    customers = resolve_account_customers(
        count_account_customer_orders(linkage.orders, linkage.shipments)
    )
    join_keys = ["customer_code", "canonical_sku"]
    unambiguous_orders = (
        linkage.unmatched_orders.groupBy(join_keys)
        .agg(single_order_id().alias("order_id"))
        .dropna(subset="order_id")
    )
    shipments = lookup_join(
        linkage.leftover_shipments, customers, ["account_id"], "inner"
    )
    return lookup_join(shipments, unambiguous_orders, join_keys, "inner").select(
        "fulfillment_id", "order_id", *join_keys
    )


def match_nearest_orders(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """List the most recent unmatched orders as candidates for each unmatched shipment, for manual review."""
    return find_nearest_orders(
        _read_unmatched_items(spark, data_dir), ["canonical_sku"], limit
    ).selectExpr(
        "fulfillment_id",
        "candidate_rank",
        "order_id",
        "datediff(day, order_day) AS days_before",
        "qty = order_qty AS same_qty",
    )


def allocate_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unmatched shipped units to unfulfilled orders for the same SKU in FIFO order."""
    return allocate_units(_read_unmatched_items(spark, data_dir), ["canonical_sku"])


def match_by_elimination(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Iteratively link shipments with one candidate by SKU, quantity and date, eliminating each matched order."""
    return pair_by_elimination(
        _read_unmatched_items(spark, data_dir), ["canonical_sku", "qty"], max_days
    )


def assign_one_to_one(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Find a maximum bipartite matching of unmatched items, showing how much risk is due to missing references."""
    items = checkpoint(_read_unmatched_items(spark, data_dir))
    pairs = find_maximum_matching(items, ["canonical_sku", "qty"], max_days)
    pairs = checkpoint(pairs.select("fulfillment_id", "canonical_sku", "order_id"))
    return lookup_join(
        pairs,
        pairs.groupBy("canonical_sku").agg(F.count("order_id").alias("sku_pairs")),
        ["canonical_sku"],
    )
