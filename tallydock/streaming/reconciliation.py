"""Streaming reconciliation of orders and shipments, independent of arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydock.functions import normalize_date, parse_integer, parse_iso_date
from tallydock.operators.joins import KeySet, semi_join, union_by_name
from tallydock.plans.changes.fill_rate import FillRateTables
from tallydock.plans.changes.merges import add_orders, add_unseen, merge_shipments
from tallydock.session import run_parallel
from tallydock.sources.tables import FILES_PER_BATCH, stream_table
from tallydock.sources.warehouse import Draft, Warehouse
from tallydock.streaming.sink import apply_batches

DIRECT_LINKS = "live.direct_links"
PENDING_ORDERS = "live.awaited_orders"
LIVE_FILL_RATE = FillRateTables(
    "live.fill_rate_orders", "live.fill_rate_shipments", "live.fill_rate"
)

_SEEN_ORDERS = f"{DIRECT_LINKS}_orders"
_SEEN_CLAIMS = f"{DIRECT_LINKS}_claims"


def start_direct_matches(
    orders: DataFrame,
    shipments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each direct link once, as soon as both its order and its shipment have arrived.

    A stream-stream join would keep all shipments of an order in one state partition indefinitely.
    Both sides are stored as tables instead, and each micro-batch joins only its new rows.
    """

    def append_links(txn: Draft, batch_df: DataFrame) -> None:
        new_orders, new_claims = run_parallel(
            warehouse.spark,
            lambda: add_unseen(
                txn,
                _SEEN_ORDERS,
                batch_df.filter("fulfillment_id IS NULL").select("order_id"),
            ),
            lambda: add_unseen(
                txn,
                _SEEN_CLAIMS,
                batch_df.select("order_id", "fulfillment_id").dropna(),
            ),
        )
        links = [
            semi_join(
                new_claims,
                txn.read(
                    _SEEN_ORDERS, KeySet(new_claims.select("order_id").distinct())
                ),
            )
        ]
        if _SEEN_CLAIMS in txn.before:
            links.append(txn.before.read(_SEEN_CLAIMS, KeySet(new_orders)))
        txn.append(
            DIRECT_LINKS, union_by_name(*links).select("fulfillment_id", "order_id")
        )

    claims = shipments.select(
        "fulfillment_id", parse_integer("order_ref").alias("order_id")
    )
    return apply_batches(
        union_by_name(claims, orders.select("order_id")),
        warehouse,
        "direct_matches",
        append_links,
        every,
    )


def start_overdue_orders(
    orders: DataFrame,
    shipments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    grace_days: int = 7,
) -> StreamingQuery:
    """Maintain the table of orders with no shipment by their deadline, read by :func:`get_overdue_orders`.

    The streaming state holds two dates per order. An on-time shipment deletes the order from the
    table, no matter how late its record arrives.
    """
    events = union_by_name(
        orders.select(
            "order_id",
            F.date_add(normalize_date("requested_ship_date"), grace_days).alias(
                "deadline"
            ),
        ),
        shipments.select(
            parse_integer("order_ref").alias("order_id"),
            parse_iso_date("ship_date").alias("ship_date"),
        ),
    )
    dates_by_order = events.groupBy("order_id").agg(
        F.min("deadline").alias("deadline"), F.min("ship_date").alias("first_ship_date")
    )

    def upsert_pending_orders(txn: Draft, updates_df: DataFrame) -> None:
        with_deadline = updates_df.filter("deadline IS NOT NULL")
        txn.upsert(
            PENDING_ORDERS,
            with_deadline,
            ["order_id"],
            delete_where="first_ship_date <= deadline",
        )

    return apply_batches(
        dates_by_order, warehouse, "overdue_orders", upsert_pending_orders, every
    )


def get_overdue_orders(warehouse: Warehouse, today: date) -> DataFrame:
    """Return pending orders past their deadline. Evaluated at read time, so no new micro-batch is needed."""
    return warehouse.read(PENDING_ORDERS).filter(F.col("deadline") < F.lit(today))


def start_fill_rate(
    orders: DataFrame,
    shipments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the fill-rate mart over all rows seen so far, updating earlier links as needed."""

    def update_fill_rate(txn: Draft, batch_df: DataFrame) -> None:
        changes = run_parallel(
            warehouse.spark,
            lambda: add_orders(txn, LIVE_FILL_RATE.orders, batch_df.filter("is_order")),
            lambda: merge_shipments(
                txn, LIVE_FILL_RATE.shipments, batch_df.filter("NOT is_order")
            ),
        )
        LIVE_FILL_RATE.update(txn, *changes)

    events = union_by_name(
        orders.selectExpr("*", "true AS is_order"),
        shipments.selectExpr("*", "false AS is_order"),
    )
    return apply_batches(events, warehouse, "fill_rate", update_fill_rate, every)


def _read_raw_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("raw_orders", "raw_fulfillment")
    ]


def stream_direct_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream both raw tables and return the direct links from all raw shipment rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_direct_matches(
        *_read_raw_streams(spark, data_dir, files_per_batch), warehouse
    ).awaitTermination()
    return warehouse.read(DIRECT_LINKS)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = date(2026, 1, 1),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream both raw tables and return orders with no shipment by one week after the requested date."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_overdue_orders(
        *_read_raw_streams(spark, data_dir, files_per_batch), warehouse
    ).awaitTermination()
    return get_overdue_orders(warehouse, today)


def stream_fill_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream both raw tables and return the fill-rate mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_fill_rate(
        *_read_raw_streams(spark, data_dir, files_per_batch), warehouse
    ).awaitTermination()
    return LIVE_FILL_RATE.read(warehouse.snapshot())
