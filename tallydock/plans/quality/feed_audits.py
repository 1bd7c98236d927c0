"""Source feed audits: rows that staging drops, values it can't parse and issues it doesn't detect."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.functions import (
    day_band,
    normalize_date,
    normalize_sku,
    parse_integer,
    parse_iso_date,
    utc_date,
)
from tallydock.operators.checks import ERROR, WARN
from tallydock.operators.dedup import summarize_duplicates, find_duplicate_keys
from tallydock.operators.joins import (
    COPIES_COLUMN,
    semi_join,
    lookup_join,
    union_by_name,
)
from tallydock.operators.running import add_preceding_aggregates
from tallydock.operators.validation import Feed
from tallydock.plans.models.staging import read_shipment_facts
from tallydock.session import checkpoint
from tallydock.sources.tables import read_table

Parser = Callable[[str], Column]

# Raw columns parsed in staging, each with its parser and the severity of a parse failure.
_PARSED_COLUMNS: dict[str, dict[str, tuple[Parser, str]]] = {
    "raw_orders": {
        "order_date": (normalize_date, ERROR),
        "requested_ship_date": (normalize_date, WARN),
    },
    "raw_fulfillment": {
        "ship_date": (parse_iso_date, ERROR),
        "order_ref": (parse_integer, WARN),
    },
}

# Inclusive upper bound of each lag bucket, in days.
_LAG_BUCKETS = {-1: "early", 1: "0-1", 7: "2-7", 30: "8-30", 90: "31-90"}


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable raw dates and order references that would become null in staging."""

    def extract_parse_failures(
        table_name: str, parsers: Mapping[str, tuple[Parser, str]]
    ) -> DataFrame:
        parse_results = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(parse(name).isNull(), F.col(name)).alias("bad_value"),
                F.lit(severity).alias("severity"),
            )
            for name, (parse, severity) in parsers.items()
        ]
        return read_table(spark, data_dir, table_name).select(
            F.lit(table_name).alias("table_name"), F.inline(F.array(parse_results))
        )

    return (
        union_by_name(
            *[
                extract_parse_failures(table_name, parsers)
                for table_name, parsers in _PARSED_COLUMNS.items()
            ]
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "bad_value", "severity")
        .agg(F.count("*").alias("occurrences"))
        .select("table_name", "column_name", "bad_value", "occurrences", "severity")
    )


def superseded_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and units dropped by deduplication, and any conflicts, for each duplicate shipment id."""
    kept_qty = F.max(F.struct("ship_date", "shipped_qty"))["shipped_qty"]
    dropped_qty = F.expr(f"sum({COPIES_COLUMN} * shipped_qty)") - kept_qty
    raw = read_table(spark, data_dir, "raw_fulfillment")
    return summarize_duplicates(
        raw,
        "fulfillment_id",
        kept_qty.alias("kept_qty"),
        dropped_qty.alias("dropped_qty"),
    )


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate order ids, which fail the daily run and cause join fan-out.

    ``kind`` is ``copies`` if all rows for the id are identical, ``amended`` if they share a customer
    and product, and ``reused`` if the id refers to different orders.
    """
    business_key = F.struct("customer_code", normalize_sku("product_code"))
    kind = (
        F.when(F.count("*") == 1, "copies")
        .when(F.min(business_key) == F.max(business_key), "amended")
        .otherwise("reused")
    )
    return summarize_duplicates(
        read_table(spark, data_dir, "raw_orders"), "order_id", kind.alias("kind")
    )


def quantity_outliers(
    spark: SparkSession, data_dir: str, factor: int = 20, min_shipments: int = 5
) -> DataFrame:
    """Find likely data entry errors: shipments exceeding ``factor`` times their product's median quantity.

    The exact median comes from each product's histogram, which has one row per distinct quantity.
    """
    shipments = read_shipment_facts(spark, data_dir)
    sku_window = Window.partitionBy("canonical_sku")
    histogram = (
        shipments.groupBy("canonical_sku", "shipped_qty")
        .count()
        .withColumns(
            {
                "sku_shipments": F.sum("count").over(sku_window),
                "reached": F.sum("count").over(sku_window.orderBy("shipped_qty")),
            }
        )
    )
    medians = (
        histogram.filter(
            "(sku_shipments + 1) div 2 BETWEEN reached - count + 1 AND reached"
        )
        .selectExpr("canonical_sku", "shipped_qty AS median_qty", "sku_shipments")
        .filter(f"sku_shipments >= {min_shipments} AND median_qty > 0")
    )
    return (
        lookup_join(
            shipments.filter(F.col("shipped_qty") > factor),
            medians,
            ["canonical_sku"],
            "inner",
        )
        .filter(f"shipped_qty > try_multiply(median_qty, {factor})")
        .select(
            "fulfillment_id",
            "canonical_sku",
            "shipped_qty",
            "median_qty",
            "sku_shipments",
        )
    )


def suspected_double_shipments(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find likely double shipments: different ids but the same order, SKU and quantity, up to ``within_days`` apart."""
    group_keys = ["order_ref", "canonical_sku", "shipped_qty"]
    sort_cols = ["ship_date", "fulfillment_id"]
    shipments = read_shipment_facts(spark, data_dir).filter(
        "order_ref IS NOT NULL AND ship_date IS NOT NULL"
    )
    shipments = checkpoint(shipments.select(*group_keys, *sort_cols))
    duplicate_candidates = semi_join(
        shipments, find_duplicate_keys(shipments, group_keys).select(*group_keys)
    )
    return (
        add_preceding_aggregates(
            duplicate_candidates,
            group_keys,
            sort_cols,
            maxima={"previous": F.struct(sort_cols)},
        )
        .selectExpr(
            "fulfillment_id",
            "previous.fulfillment_id AS previous_fulfillment_id",
            *group_keys,
            "ship_date",
            "datediff(ship_date, previous.ship_date) AS days_apart",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def compute_arrival_lags(
    late_records: DataFrame, loaded_records: DataFrame, feed: Feed, record_date: Column
) -> DataFrame:
    """Compute each late arrival's ``lag_days`` and ``deliveries``, and flag corrections to loaded records."""
    lag_days = F.datediff(utc_date("arrived_at"), record_date).alias("lag_days")
    arrivals = late_records.groupBy("arrival_id", feed.key, lag_days).agg(
        F.count("*").alias("deliveries")
    )
    corrected_keys = semi_join(
        loaded_records.select(feed.key), late_records.select(feed.key).distinct()
    ).distinct()
    return lookup_join(
        arrivals, corrected_keys.withColumn("known", F.lit(True)), [feed.key]
    ).selectExpr(
        f"'{feed.name}' AS feed",
        "known IS NOT NULL AS is_correction",
        "lag_days",
        "deliveries",
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of new and corrected records to help size the refresh lookback window."""

    def read_arrival_lags(feed: Feed, record_date: Column) -> DataFrame:
        late_records, loaded_records = (
            read_table(spark, data_dir, f"{layer}_{feed.name}")
            for layer in ("late", "raw")
        )
        return compute_arrival_lags(late_records, loaded_records, feed, record_date)

    lag_bucket = day_band("lag_days", _LAG_BUCKETS, beyond="over_90", missing="unknown")
    return (
        union_by_name(
            read_arrival_lags(ORDERS, normalize_date("order_date")),
            read_arrival_lags(FULFILLMENT, parse_iso_date("ship_date")),
        )
        .groupBy("feed", "is_correction", lag_bucket.alias("lag_bucket"))
        .agg(
            F.count("*").alias("arrivals"),
            F.expr("sum(deliveries - 1) AS redeliveries"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
