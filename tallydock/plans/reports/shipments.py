"""Shipping activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions import month_start, sum_if, week_start
from tallydock.operators.joins import union_by_name
from tallydock.operators.linkage import DIRECT, INFERRED, UNMATCHED_FULFILLMENT
from tallydock.plans.models.matching import read_linkage
from tallydock.plans.models.staging import (
    read_orders,
    read_shipment_facts,
    read_shipments,
)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's running balance of units ordered minus units shipped, without matching.

    The window runs over daily totals, so each product's partition has at most one row per date.
    """
    movements = union_by_name(
        read_orders(spark, data_dir).selectExpr(
            "canonical_sku",
            "order_date AS activity_date",
            "ordered_qty",
            "0L AS shipped_qty",
        ),
        read_shipment_facts(spark, data_dir).selectExpr(
            "canonical_sku",
            "ship_date AS activity_date",
            "0L AS ordered_qty",
            "shipped_qty",
        ),
    )
    cumulative_window = Window.partitionBy("canonical_sku").orderBy("activity_date")
    return (
        movements.filter("activity_date IS NOT NULL")
        .groupBy("canonical_sku", "activity_date")
        .agg(
            F.sum("ordered_qty").alias("ordered_qty"),
            F.sum("shipped_qty").alias("shipped_qty"),
        )
        .withColumn(
            "backlog_qty",
            F.sum(F.expr("ordered_qty - shipped_qty")).over(cumulative_window),
        )
    )


def carrier_confirmation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, delivery confirmations and duplicated shipments per carrier and month."""
    return (
        read_shipments(spark, data_dir)
        .groupBy("carrier", month_start("ship_date").alias("ship_month"))
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("sum(shipped_qty) AS shipped_qty"),
            F.expr("count_if(delivery_confirmed) AS confirmed"),
            F.expr("count_if(NOT delivery_confirmed) AS not_confirmed"),
            F.expr("count_if(delivery_confirmed IS NULL) AS no_answer"),
            F.expr("count_if(delivery_confirmed) / count(*) AS confirmation_rate"),
            F.expr("count_if(_is_duplicate) AS repeated_shipments"),
        )
    )


def weekly_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of shipments matched to an order."""
    match_type = F.col("match_type")
    return (
        read_linkage(spark, data_dir)
        .linked_shipments.groupBy(week_start("ship_date").alias("week_start"))
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(match_type == DIRECT).alias("direct_count"),
            F.count_if(match_type == INFERRED).alias("inferred_count"),
            F.count_if(match_type == UNMATCHED_FULFILLMENT).alias("unmatched_count"),
            F.count_if(F.isnull("order_ref")).alias("without_reference"),
            sum_if(match_type == UNMATCHED_FULFILLMENT, "shipped_qty").alias(
                "volume_at_risk"
            ),
        )
        .selectExpr("*", "(direct_count + inferred_count) / shipments AS match_rate")
    )
