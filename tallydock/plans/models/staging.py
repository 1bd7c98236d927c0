"""Staging models: parse dates and order references, normalize SKUs and deduplicate shipments."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import UNKNOWN_REGION
from tallydock.functions import (
    fill_default,
    keyword_flag,
    normalize_date,
    normalize_sku,
    parse_integer,
    parse_iso_date,
    require_iso_date,
)
from tallydock.operators.dedup import deduplicate_by_max, top_n_per_group
from tallydock.plans.models.publishing import publish_model
from tallydock.sources.tables import read_table

log = logging.getLogger(__name__)

# For each shipment id, keep the row with the greatest ship date *compared as a string*. All other
# columns break ties, so the result never depends on row order.
_DEDUP_ORDER_COLUMNS = ("ship_date", "shipped_qty", "order_ref", "account_id", "sku")
_DEDUP_TIEBREAK_COLUMNS = ("carrier", "delivery_confirmed", "notes")

# Retained alongside the staged columns wherever later records may need to be merged in.
PROVENANCE_COLUMNS = ("raw_order_ref", "raw_ship_date", "rows_seen")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Add the canonical SKU, parse both date formats and default missing regions. No rows are dropped."""
    return raw.select(
        "order_id",
        "customer_code",
        "customer_name",
        "product_code",
        normalize_sku("product_code").alias("canonical_sku"),
        "product_description",
        "ordered_qty",
        normalize_date("order_date").alias("order_date"),
        normalize_date("requested_ship_date").alias("requested_ship_date"),
        fill_default("region", UNKNOWN_REGION).alias("region"),
        "rep_id",
    )


def _typed_fact_columns() -> list[Column | str]:
    return [
        "fulfillment_id",
        parse_integer("order_ref").alias("order_ref"),
        "account_id",
        F.col("sku").alias("raw_sku"),
        normalize_sku("sku").alias("canonical_sku"),
        "shipped_qty",
        parse_iso_date("ship_date").alias("ship_date"),
    ]


def stage_shipment_facts(raw: DataFrame) -> DataFrame:
    """Stage only what matching needs: the :func:`stage_fulfillment` columns up to ``ship_date``, plus ``raw_order_ref``.

    The other columns are the lowest-priority tiebreakers, so they don't need to be read or shuffled.
    """
    latest_first = [F.desc(name) for name in _DEDUP_ORDER_COLUMNS]
    deduplicated = top_n_per_group(raw, ["fulfillment_id"], latest_first, 1, "version")
    return deduplicated.select(
        *_typed_fact_columns(), F.col("order_ref").alias("raw_order_ref")
    )


def deduplicate_shipments(
    raw: DataFrame, row_count_expr: Column | None = None
) -> DataFrame:
    """Return one staged row per shipment id, with :data:`PROVENANCE_COLUMNS` appended.

    Pass ``row_count_expr`` as the aggregate that counts records per id when an input row may represent several.
    """
    row_count_expr = F.count("*") if row_count_expr is None else row_count_expr
    sort_cols = _DEDUP_ORDER_COLUMNS + _DEDUP_TIEBREAK_COLUMNS
    return deduplicate_by_max(
        raw, ["fulfillment_id"], sort_cols, row_count_expr.alias("rows_seen")
    ).select(
        *_typed_fact_columns(),
        *_DEDUP_TIEBREAK_COLUMNS,
        F.expr("rows_seen > 1 AS _is_duplicate"),
        keyword_flag("notes", "partial").alias("is_partial_shipment"),
        F.col("order_ref").alias("raw_order_ref"),
        F.col("ship_date").alias("raw_ship_date"),
        "rows_seen",
    )


def to_raw_shipments(deduplicated: DataFrame) -> DataFrame:
    """Convert :func:`deduplicate_shipments` output back to the raw schema, keeping ``rows_seen``."""
    return deduplicated.selectExpr(
        "fulfillment_id",
        "raw_order_ref AS order_ref",
        "account_id",
        "raw_sku AS sku",
        "shipped_qty",
        "raw_ship_date AS ship_date",
        *_DEDUP_TIEBREAK_COLUMNS,
        "rows_seen",
    )


def stage_fulfillment(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Keep the latest row per shipment, cast its columns, and flag duplicates and partial shipments.

    An unparseable ship date becomes null, or fails the query if ``strict_dates`` is set.
    """
    staged = deduplicate_shipments(raw)
    if strict_dates:
        staged = staged.withColumn("ship_date", require_iso_date("raw_ship_date"))
    return staged.drop(*PROVENANCE_COLUMNS)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage orders from a data directory without persisting them."""
    return stage_orders(read_table(spark, data_dir, "raw_orders"))


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage shipments from a data directory without persisting them."""
    return stage_fulfillment(read_table(spark, data_dir, "raw_fulfillment"))


def read_shipment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipments from a data directory and apply :func:`stage_shipment_facts`."""
    return stage_shipment_facts(read_table(spark, data_dir, "raw_fulfillment"))


def stg_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the orders and publish them as ``staging.stg_orders``."""
    return publish_model("stg_orders", read_orders(spark, data_dir), warehouse_dir)


def stg_fulfillment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the shipments and publish them as ``staging.stg_fulfillment``.

    Surviving rows whose ship date can't be read are logged as an error.
    """
    staged = publish_model(
        "stg_fulfillment", read_shipments(spark, data_dir), warehouse_dir
    )
    null_date_count, example_id = (
        staged.filter("ship_date IS NULL")
        .agg(F.count("*"), F.min("fulfillment_id"))
        .first()
    )
    if null_date_count:
        log.error(
            "%d staged shipments have an unreadable ship date, for example %s",
            null_date_count,
            example_id,
        )
    return staged
