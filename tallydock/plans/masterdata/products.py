"""Product key mapping between the order and warehouse systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import sum_if
from tallydock.operators.dedup import weighted_mode
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.operators.spelling import join_on_edit_distance_one
from tallydock.plans.models.staging import read_orders, read_shipment_facts


def sku_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical SKU with its raw variants, source systems and most frequent description."""
    orders = read_orders(spark, data_dir)
    sku_occurrences = union_by_name(
        orders.select("canonical_sku", "product_code"),
        orders.select("canonical_sku", "product_description"),
        read_shipment_facts(spark, data_dir).select("canonical_sku", "raw_sku"),
    )
    return (
        sku_occurrences.groupBy(sku_occurrences.columns)
        .count()
        .groupBy("canonical_sku")
        .agg(
            F.sort_array(F.collect_list("product_code")).alias("product_codes"),
            F.sort_array(F.collect_list("raw_sku")).alias("warehouse_skus"),
            sum_if(F.isnotnull("product_code"), "count").alias("order_rows"),
            sum_if(F.isnotnull("raw_sku"), "count").alias("shipments"),
            weighted_mode("product_description", "count").alias("description"),
        )
        .selectExpr(
            "* EXCEPT (description)",
            """CASE WHEN shipments = 0 THEN 'orders_only'
                    WHEN order_rows = 0 THEN 'warehouse_only'
                    ELSE 'both' END AS presence""",
            "description",
        )
    )


def product_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SKUs shipped in place of the ordered SKU, which the fill rate counts as the ordered product.

    A pair's ``kind`` is ``substitute`` if the shipped SKU appears on any order. Otherwise it is ``typo``
    if the edit distance is 1, or else ``unknown``. Order ids with multiple products are excluded.
    """
    orders = read_orders(spark, data_dir)
    unique_sku = F.expr(
        "if(min(canonical_sku) = max(canonical_sku), min(canonical_sku), NULL) AS ordered_sku"
    )
    order_skus = orders.groupBy(F.col("order_id").alias("order_ref")).agg(unique_sku)
    shipments_with_ref = read_shipment_facts(spark, data_dir).filter(
        "order_ref IS NOT NULL"
    )
    mismatched_pairs = (
        lookup_join(shipments_with_ref, order_skus, ["order_ref"], hint="merge")
        .filter("canonical_sku != ordered_sku")
        .groupBy("ordered_sku", "canonical_sku")
        .agg(F.count("*").alias("shipments"), F.sum("shipped_qty").alias("shipped_qty"))
    )
    ordered_products = orders.selectExpr(
        "canonical_sku", "true AS is_ordered"
    ).distinct()
    return lookup_join(
        mismatched_pairs, ordered_products, ["canonical_sku"]
    ).selectExpr(
        "ordered_sku",
        "canonical_sku AS shipped_sku",
        """CASE WHEN is_ordered THEN 'substitute'
                WHEN levenshtein(ordered_sku, canonical_sku, 1) = 1 THEN 'typo'
                ELSE 'unknown' END AS kind""",
        "shipments",
        "shipped_qty",
    )


def unknown_sku_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ordered SKUs at edit distance 1 for each shipped SKU that appears on no order."""
    ordered_skus = (
        read_orders(spark, data_dir)
        .groupBy("canonical_sku")
        .agg(F.count("*").alias("order_rows"))
    )
    shipped_skus = (
        read_shipment_facts(spark, data_dir)
        .groupBy("canonical_sku")
        .agg(F.count("*").alias("shipments"))
    )
    unknown_skus = shipped_skus.join(ordered_skus, "canonical_sku", "left").filter(
        "order_rows IS NULL"
    )
    suggestions = join_on_edit_distance_one(
        unknown_skus.selectExpr("canonical_sku AS unknown_sku", "shipments"),
        "unknown_sku",
        ordered_skus.withColumnRenamed("canonical_sku", "suggested_sku"),
        "suggested_sku",
    )
    return suggestions.select("unknown_sku", "suggested_sku", "shipments", "order_rows")
