"""Streaming queries that read only the shipment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydock.functions import parse_integer, parse_iso_date, utc_date, utc_hour
from tallydock.operators.joins import union_by_name
from tallydock.plans.changes.merges import (
    add_to_totals,
    first_deliveries,
    merge_shipments,
)
from tallydock.plans.models.staging import deduplicate_shipments
from tallydock.sources.tables import FILES_PER_BATCH, stream_table
from tallydock.sources.warehouse import Draft, Warehouse
from tallydock.streaming.sink import apply_batches

LATEST_SHIPMENTS = "live.latest_fulfillment"
DAILY_VOLUME = "live.daily_volume"
FEED_HEALTH = "live.feed_health"


def start_latest_fulfillment(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and upsert staged shipments. The streaming state holds the retained row for each ID."""

    def upsert_shipments(txn: Draft, updates_df: DataFrame) -> None:
        txn.upsert(LATEST_SHIPMENTS, updates_df, ["fulfillment_id"])

    staged_df = deduplicate_shipments(raw_df).drop("raw_order_ref", "raw_ship_date")
    return apply_batches(
        staged_df, warehouse, "latest_fulfillment", upsert_shipments, every
    )


def start_daily_volume(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain volume totals per day and product, retracting the contributions of superseded rows."""

    def apply_volume_deltas(txn: Draft, batch_df: DataFrame) -> None:
        deltas = merge_shipments(
            txn, f"{DAILY_VOLUME}_shipments", batch_df
        ).signed.selectExpr(
            "ship_date",
            "canonical_sku",
            "sign AS shipments",
            "sign * shipped_qty AS shipped_qty",
            "if(is_partial_shipment, sign, 0) AS partial_shipments",
        )
        add_to_totals(
            txn, DAILY_VOLUME, deltas, ["ship_date", "canonical_sku"], count="shipments"
        )

    return apply_batches(raw_df, warehouse, "daily_volume", apply_volume_deltas, every)


def start_feed_health(
    late_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    stale_after_days: int = 7,
) -> StreamingQuery:
    """Maintain hourly counts of records, redeliveries, missing references and stale records."""
    hour = utc_hour("arrived_at").alias("hour_start")
    age_days = F.datediff(utc_date("arrived_at"), parse_iso_date("ship_date"))

    def update_metrics(txn: Draft, batch_df: DataFrame) -> None:
        batch_df = batch_df.select(
            "arrival_id", "arrived_at", "order_ref", "ship_date", "shipped_qty"
        )
        # Redeliveries are all deliveries minus first deliveries, hence the negative count.
        record_metrics = (
            first_deliveries(txn, batch_df, f"{FEED_HEALTH}_arrivals")
            .groupBy(hour)
            .agg(
                F.count("*").alias("record_count"),
                (-F.count("*")).alias("redeliveries"),
                F.count_if(parse_integer("order_ref").isNull()).alias(
                    "without_reference"
                ),
                F.count_if(age_days > stale_after_days).alias("stale_records"),
                F.sum("shipped_qty").alias("shipped_qty"),
            )
        )
        delivery_counts = batch_df.groupBy(hour).agg(F.count("*").alias("redeliveries"))
        add_to_totals(
            txn,
            FEED_HEALTH,
            union_by_name(record_metrics, delivery_counts).fillna(0),
            ["hour_start"],
            count="record_count",
        )

    return apply_batches(late_df, warehouse, "feed_health", update_metrics, every)


def stream_latest_fulfillment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the raw shipments and return the staged shipments, each with its raw row count."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, "raw_fulfillment", files_per_batch)
    start_latest_fulfillment(stream_df, warehouse).awaitTermination()
    return warehouse.read(LATEST_SHIPMENTS)


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the raw shipments and return the shipped volume per day and product."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, "raw_fulfillment", files_per_batch)
    start_daily_volume(stream_df, warehouse).awaitTermination()
    return warehouse.read(DAILY_VOLUME)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the late-arriving shipment records and return feed health metrics by UTC hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, "late_fulfillment", files_per_batch)
    start_feed_health(stream_df, warehouse).awaitTermination()
    return warehouse.read(FEED_HEALTH)
