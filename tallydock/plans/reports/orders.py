"""Order fill status and the reports derived from it.

Unlike the fill-rate mart, these count an order once regardless of its number of shipments, include
orders that never shipped, and count the shortfall of partially shipped orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.feeds import UNKNOWN_REGION
from tallydock.functions import day_band, distinct_sketch, month_start, sum_if
from tallydock.operators.dedup import top_n_per_group
from tallydock.operators.joins import lookup_join
from tallydock.operators.linkage import Linkage
from tallydock.plans.masterdata.customers import customer_master
from tallydock.plans.models.matching import read_order_linkage
from tallydock.session import checkpoint

# Inclusive upper bound of each aging bucket, in days overdue.
_AGE_BUCKETS = {0: "not_due", 7: "1-7", 30: "8-30", 90: "31-90"}


def fill_status(linkage: Linkage) -> DataFrame:
    """Return each order row with its shipment totals, shortfall and fill status."""
    return linkage.linked_orders.selectExpr(
        "order_id",
        "customer_code",
        "canonical_sku",
        "region",
        "order_date",
        "requested_ship_date",
        "ordered_qty",
        "shipments",
        "shipped_qty",
        "greatest(ordered_qty - shipped_qty, 0) AS shortfall_qty",
        "least(ordered_qty, shipped_qty) AS filled_qty",
        "first_ship_date",
        "last_ship_date",
        """CASE WHEN shipments = 0 THEN 'unfulfilled'
                WHEN shipped_qty < ordered_qty THEN 'partial'
                WHEN shipped_qty = ordered_qty THEN 'complete'
                ELSE 'overfilled' END AS fill_status""",
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def order_fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total shipped and outstanding quantities for each order."""
    return fill_status(read_order_linkage(spark, data_dir))


def fill_rate_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of all orders by product and region, with subtotals and a grand total."""
    by_product_region = (
        order_fill_status(spark, data_dir)
        .filter("ordered_qty > 0")
        .groupBy("canonical_sku", "region")
        .agg(
            F.count("*").alias("order_rows"),
            *_sum_columns("ordered_qty", "filled_qty"),
            sum_if(F.expr("shipments > 0"), "ordered_qty").alias("matched_qty"),
        )
    )
    group_level_expr = "array('product_region', 'product', 'region', 'total')[int(grouping_id())] AS group_level"
    return (
        by_product_region.cube("canonical_sku", "region")
        .agg(
            F.expr(group_level_expr),
            *_sum_columns("order_rows", "ordered_qty", "filled_qty", "matched_qty"),
        )
        .selectExpr(
            "group_level",
            "* EXCEPT (group_level, matched_qty)",
            "filled_qty / ordered_qty AS fill_rate",
            "try_divide(filled_qty, matched_qty) AS matched_fill_rate",
        )
    )


def fill_rate_by_home_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of all orders by region, falling back to the customer's home region if unknown.

    ``assigned_rows`` is the number of order rows assigned to a region by that fallback.
    """
    by_customer = (
        order_fill_status(spark, data_dir)
        .filter("ordered_qty > 0")
        .groupBy("customer_code", F.col("region").alias("stated_region"))
        .agg(
            F.count("*").alias("order_rows"), *_sum_columns("ordered_qty", "filled_qty")
        )
    )
    home_regions = customer_master(spark, data_dir).select(
        "customer_code", "home_region"
    )
    return (
        lookup_join(by_customer, home_regions, ["customer_code"])
        .withColumn(
            "region",
            F.expr(
                f"if(stated_region = '{UNKNOWN_REGION}', home_region, stated_region)"
            ),
        )
        .groupBy("region")
        .agg(
            *_sum_columns("order_rows"),
            sum_if(F.expr("region != stated_region"), "order_rows").alias(
                "assigned_rows"
            ),
            *_sum_columns("ordered_qty", "filled_qty"),
        )
        .selectExpr("*", "filled_qty / ordered_qty AS fill_rate")
    )


def fill_rate_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's fill rate by order month, with previous-month and trailing three-month rates."""
    month_window = Window.partitionBy("canonical_sku").orderBy(
        F.expr("year(order_month) * 12 + month(order_month)")
    )

    def fill_rate_over(start_offset: int, end_offset: int) -> Column:
        window = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("filled_qty").over(window) / F.sum("ordered_qty").over(window)

    return (
        order_fill_status(spark, data_dir)
        .filter("ordered_qty > 0 AND order_date IS NOT NULL")
        .groupBy("canonical_sku", month_start("order_date").alias("order_month"))
        .agg(*_sum_columns("ordered_qty", "filled_qty"))
        .select(
            "*",
            F.expr("filled_qty / ordered_qty AS fill_rate"),
            fill_rate_over(-1, -1).alias("previous_fill_rate"),
            fill_rate_over(-2, 0).alias("trailing_fill_rate"),
        )
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, report_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Aggregate outstanding units by region and days-overdue bucket as of ``report_date``."""
    days_overdue = F.datediff(F.lit(report_date), "requested_ship_date")
    bucket = day_band(days_overdue, _AGE_BUCKETS, beyond="over_90", missing="no_date")
    return (
        order_fill_status(spark, data_dir)
        .filter("shortfall_qty > 0")
        .groupBy("region", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("order_rows"),
            sum_if(F.expr("shipments = 0"), "shortfall_qty").alias("unshipped_qty"),
            sum_if(F.expr("shipments > 0"), "shortfall_qty").alias("partial_qty"),
            F.sum("shortfall_qty").alias("qty_at_risk"),
        )
    )


def top_products_at_risk(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each region's top products by outstanding units, with their share of the regional total."""
    product_totals = checkpoint(
        order_fill_status(spark, data_dir)
        .filter("shortfall_qty > 0")
        .groupBy("region", "canonical_sku")
        .agg(
            F.sum("shortfall_qty").alias("qty_at_risk"),
            F.count("*").alias("order_rows"),
        )
    )
    region_totals = product_totals.groupBy("region").agg(
        F.sum("qty_at_risk").alias("region_qty")
    )
    top_products = top_n_per_group(
        product_totals,
        ["region"],
        [F.desc("qty_at_risk"), "canonical_sku"],
        limit,
        "risk_rank",
    )
    return lookup_join(top_products, region_totals, ["region"]).selectExpr(
        "region",
        "risk_rank",
        "canonical_sku",
        "qty_at_risk",
        "order_rows",
        "qty_at_risk / region_qty AS region_share",
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's fill rate and on-time-in-full (OTIF) rate."""
    return (
        order_fill_status(spark, data_dir)
        .filter("ordered_qty > 0")
        .groupBy("customer_code")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr("count_if(shipments = 0) AS unfulfilled_orders"),
            F.expr("sum(shortfall_qty) AS qty_at_risk"),
            F.expr("sum(filled_qty) / sum(ordered_qty) AS fill_rate"),
            F.expr("count(requested_ship_date) AS dated_orders"),
            F.expr(
                "count_if(shortfall_qty = 0 AND last_ship_date <= requested_ship_date) AS on_time_in_full"
            ),
        )
        .selectExpr(
            "*", "try_divide(on_time_in_full, dated_orders) AS on_time_in_full_rate"
        )
    )


def approx_customers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct short-shipped customers and products per region, by month and across all months."""
    monthly_sketches = (
        order_fill_status(spark, data_dir)
        .filter("shortfall_qty > 0 AND order_date IS NOT NULL")
        .groupBy("region", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_rows"),
            distinct_sketch("customer_code").alias("customers"),
            distinct_sketch("canonical_sku").alias("products"),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("region", "period")
        .agg(
            *_sum_columns("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias(
                "product_estimate"
            ),
        )
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 days from order to first shipment, per region and order month."""
    return (
        order_fill_status(spark, data_dir)
        .withColumn("lead_days", F.datediff("first_ship_date", "order_date"))
        .filter("lead_days IS NOT NULL")
        .groupBy("region", month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_rows"),
            F.percentile_approx("lead_days", [0.5, 0.9, 0.99], 1000).alias("days"),
        )
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
