"""Match diagnostics that explain how a shipment was linked or why it is unmatched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join
from tallydock.operators.linkage import UNMATCHED_FULFILLMENT, filter_by_match_type
from tallydock.plans.models.matching import read_linkage


def match_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate open orders for each unreferenced shipment."""
    linkage = read_linkage(spark, data_dir)
    shipments = lookup_join(
        linkage.unreferenced, linkage.candidates, ["canonical_sku"]
    ).fillna(0, ["candidate_count"])
    return shipments.select(
        "fulfillment_id", "canonical_sku", "candidate_count", "only_order_id"
    )


def unmatched_fulfillment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched shipment by the reason it has no matching order."""
    linkage = read_linkage(spark, data_dir)
    ordered_skus = (
        linkage.orders.select("canonical_sku")
        .distinct()
        .join(linkage.candidates, "canonical_sku", "left")
        .selectExpr("canonical_sku", "coalesce(candidate_count, 0) AS candidate_count")
    )
    unmatched_shipments = filter_by_match_type(
        linkage.linked_shipments, UNMATCHED_FULFILLMENT
    )
    return lookup_join(unmatched_shipments, ordered_skus, ["canonical_sku"]).selectExpr(
        "fulfillment_id",
        "canonical_sku",
        "order_ref",
        "shipped_qty AS volume_at_risk",
        "coalesce(candidate_count, 0) AS open_orders",
        """CASE WHEN order_ref IS NOT NULL THEN 'dangling_reference'
                WHEN candidate_count IS NULL THEN 'unknown_sku'
                WHEN candidate_count = 0 THEN 'no_open_order'
                ELSE 'ambiguous' END AS reason""",
    )


def contested_inferred_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders linked to multiple unreferenced shipments. These are the least reliable inferred links."""
    linkage = read_linkage(spark, data_dir)
    inferred_orders = linkage.sku_links.select("canonical_sku", "order_id")
    contested = (
        lookup_join(linkage.unreferenced, inferred_orders, ["canonical_sku"], "inner")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("shipped_qty").alias("claimed_qty"),
            F.count_distinct("account_id").alias("account_count"),
        )
        .filter("claim_count > 1")
    )
    quantities = linkage.open_orders.groupBy("order_id").agg(
        F.max("ordered_qty").alias("ordered_qty")
    )
    return contested.join(quantities, "order_id").selectExpr(
        "*", "claimed_qty > ordered_qty AS is_overclaimed"
    )
