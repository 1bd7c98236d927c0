"""Match audits: completeness checks and issues masked by the mart aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.functions import empty_to_null, month_start, overfill_flag, sum_if
from tallydock.operators.dedup import top_n_per_group
from tallydock.operators.joins import (
    COPIES_COLUMN,
    semi_join,
    lookup_join,
    union_by_name,
)
from tallydock.operators.linkage import (
    DIRECT,
    INFERRED,
    UNMATCHED_FULFILLMENT,
    UNMATCHED_ORDER,
    filter_by_match_type,
)
from tallydock.operators.running import add_preceding_aggregates
from tallydock.plans.models.matching import read_linkage
from tallydock.plans.models.staging import (
    read_orders,
    read_shipment_facts,
    read_shipments,
)
from tallydock.session import checkpoint
from tallydock.sources.literals import create_local_df
from tallydock.sources.tables import read_table

_SUPERSEDED = "superseded"
_OUTCOMES = {
    ORDERS.name: (DIRECT, INFERRED, UNMATCHED_ORDER),
    FULFILLMENT.name: (DIRECT, INFERRED, UNMATCHED_FULFILLMENT, _SUPERSEDED),
}

_BACKORDER_QTY_PATTERN = r"(?i)(?<![0-9])([0-9]{1,9}) on backorder"


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every raw row and unit under exactly one outcome to verify that reconciliation loses no data."""

    def aggregate_by_outcome(
        df: DataFrame, feed: str, outcome_expr: str, qty_col: str
    ) -> DataFrame:
        labelled = df.selectExpr(
            f"'{feed}' AS feed", f"{outcome_expr} AS outcome", qty_col
        )
        return labelled.groupBy("feed", "outcome").agg(
            F.count("*").alias("rows"), F.sum(qty_col).alias("qty")
        )

    linkage = read_linkage(spark, data_dir)
    order_totals = aggregate_by_outcome(
        linkage.linked_orders, ORDERS.name, "match_type", "ordered_qty"
    )
    staged_totals = aggregate_by_outcome(
        linkage.linked_shipments, FULFILLMENT.name, "match_type", "shipped_qty"
    )
    # Superseded totals are the raw shipment totals minus the staged totals.
    raw_totals = aggregate_by_outcome(
        read_table(spark, data_dir, "raw_fulfillment"),
        FULFILLMENT.name,
        f"'{_SUPERSEDED}'",
        "shipped_qty",
    )
    staged_with_offsets = staged_totals.selectExpr(
        "feed",
        f"stack(2, outcome, rows, qty, '{_SUPERSEDED}', -rows, -qty) AS (outcome, rows, qty)",
    )
    zero_rows = [
        (feed, outcome, 0, 0)
        for feed, outcomes in _OUTCOMES.items()
        for outcome in outcomes
    ]
    all_outcomes = create_local_df(
        spark, zero_rows, "feed string, outcome string, rows bigint, qty bigint"
    )
    return (
        union_by_name(all_outcomes, order_totals, raw_totals, staged_with_offsets)
        .groupBy("feed", "outcome")
        .agg(F.sum("rows").alias("row_count"), F.sum("qty").alias("total_qty"))
    )


def overfilled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and regions where the capped fill rate masks over-shipment."""
    linkage = read_linkage(spark, data_dir)
    link_counts_by_qty = (
        filter_by_match_type(linkage.linked_shipments, DIRECT, INFERRED)
        .groupBy("order_id", "shipped_qty")
        .agg(F.sum(COPIES_COLUMN).alias("links"))
    )
    return (
        linkage.orders.join(link_counts_by_qty.hint("merge"), "order_id")
        .groupBy(F.col("canonical_sku").alias("product_code"), "region")
        .agg(
            F.expr("sum(links * ordered_qty) AS total_ordered_qty"),
            F.expr("sum(links * shipped_qty) AS total_shipped_qty"),
            sum_if(overfill_flag("shipped_qty", "ordered_qty"), "links").alias(
                "overfilled_rows"
            ),
        )
        .filter("total_ordered_qty > 0 AND total_shipped_qty > total_ordered_qty")
        .selectExpr(
            "* EXCEPT (overfilled_rows)",
            "total_shipped_qty - total_ordered_qty AS excess_qty",
            "total_shipped_qty / total_ordered_qty AS uncapped_fill_rate",
            "overfilled_rows",
        )
    )


def direct_match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct matches with a SKU mismatch, a ship date before the order date, or excess quantity."""
    orders = read_orders(spark, data_dir).withColumnRenamed(
        "canonical_sku", "order_sku"
    )
    shipments = read_shipment_facts(spark, data_dir)
    return (
        shipments.withColumnsRenamed(
            {"order_ref": "order_id", "canonical_sku": "shipment_sku"}
        )
        .join(orders.hint("merge"), "order_id")
        .selectExpr(
            "fulfillment_id",
            "order_id",
            "order_sku",
            "shipment_sku",
            "order_sku != shipment_sku AS sku_differs",
            "(ship_date < order_date) IS TRUE AS shipped_before_order",
            "shipped_qty > ordered_qty AS exceeds_order",
        )
        .filter("sku_differs OR shipped_before_order OR exceeds_order")
    )


def inference_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly accuracy of inferred matches, using direct matches as ground truth.

    This leave-one-out backtest treats each shipment's order reference as missing. Second-tier matching
    then finds the correct order (``recovered``), another order (``misattributed``) or none (``left_unmatched``).
    Matching is not rerun, because removing one reference can only reopen the shipment's own order.
    """
    linkage = read_linkage(spark, data_dir)
    direct_order_ids = linkage.direct_totals.selectExpr(
        "order_id AS order_ref", "shipments = 1 AS is_only_shipment"
    )
    ordered_skus = linkage.orders.selectExpr(
        "order_id AS order_ref", "canonical_sku", "true AS is_ordered"
    ).distinct()
    direct_shipments = lookup_join(
        linkage.shipments, direct_order_ids, ["order_ref"], "inner", hint="merge"
    )
    trial_counts = (
        lookup_join(
            direct_shipments, ordered_skus, ["order_ref", "canonical_sku"], hint="merge"
        )
        .groupBy(
            "canonical_sku",
            month_start("ship_date").alias("ship_month"),
            F.expr("(is_only_shipment AND is_ordered) IS TRUE AS own_order_competes"),
        )
        .count()
    )
    return (
        lookup_join(trial_counts, linkage.candidates, ["canonical_sku"])
        .groupBy("ship_month")
        .agg(
            F.sum("count").alias("shipments"),
            sum_if(
                F.expr("own_order_competes AND candidate_count IS NULL"), "count"
            ).alias("recovered"),
            sum_if(
                F.expr("NOT own_order_competes AND candidate_count = 1"), "count"
            ).alias("misattributed"),
        )
        .selectExpr(
            "*",
            "shipments - recovered - misattributed AS left_unmatched",
            "try_divide(recovered, recovered + misattributed) AS recovered_share",
        )
    )


def backorder_notes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backorder quantity in a shipment's notes with the order's outstanding quantity after it shipped."""
    shipments = (
        read_shipments(spark, data_dir)
        .filter("order_ref IS NOT NULL")
        .select(
            "fulfillment_id",
            F.col("order_ref").alias("order_id"),
            "ship_date",
            "shipped_qty",
            "is_partial_shipment",
            empty_to_null(F.regexp_extract("notes", _BACKORDER_QTY_PATTERN, 1))
            .cast("bigint")
            .alias("stated_qty"),
        )
    )
    shipments = checkpoint(shipments)
    orders_with_backorder_notes = (
        semi_join(
            read_orders(spark, data_dir),
            shipments.filter("stated_qty IS NOT NULL").select("order_id").distinct(),
        )
        .groupBy("order_id")
        .agg(F.max("ordered_qty").alias("ordered_qty"))
    )
    running_totals = add_preceding_aggregates(
        lookup_join(shipments, orders_with_backorder_notes, ["order_id"], "inner"),
        group=["order_id"],
        order=[F.asc_nulls_last("ship_date"), "fulfillment_id"],
        sums={"shipped_before": "shipped_qty"},
    )
    return running_totals.filter("stated_qty IS NOT NULL").selectExpr(
        "fulfillment_id",
        "order_id",
        "stated_qty",
        "ordered_qty - shipped_before - shipped_qty AS owed_qty",
        "stated_qty = owed_qty AS agrees",
        "is_partial_shipment",
    )


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Sample shipments, stratified by match type and month. Ranking by the id's MD5 hash makes it reproducible."""
    stratum_cols = ["match_type", "ship_month"]
    shipments = read_linkage(spark, data_dir).linked_shipments.select(
        "fulfillment_id",
        "match_type",
        month_start("ship_date").alias("ship_month"),
        "order_id",
    )
    shipments = checkpoint(shipments)
    sample = top_n_per_group(
        shipments,
        stratum_cols,
        [F.md5("fulfillment_id"), "fulfillment_id"],
        per_stratum,
        "draw_no",
    )
    return lookup_join(
        sample,
        shipments.groupBy(stratum_cols).agg(F.count("*").alias("stratum_size")),
        stratum_cols,
    )
