"""Trace shipments to customers for product recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, join_non_null_keys
from tallydock.plans.masterdata.customers import (
    resolve_account_customers,
    count_account_customer_orders,
)
from tallydock.plans.models.staging import read_orders, read_shipments
from tallydock.session import checkpoint


def resolve_recipients(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add the recipient's ``customer_code`` (null if unresolved) and a ``by_reference`` flag to each shipment.

    Use the referenced order's customer if all its rows agree, and set ``by_reference``. Otherwise fall back
    to the customer mapped to the shipment's account. Inferred links aren't used, since they ignore the customer.
    """
    unique_customer = F.expr(
        "if(min(customer_code) = max(customer_code), min(customer_code), NULL) AS ordered_by"
    )
    order_customers = orders.groupBy(F.col("order_id").alias("order_ref")).agg(
        unique_customer
    )
    account_customers = resolve_account_customers(
        count_account_customer_orders(orders, shipments)
    ).select("account_id", "customer_code")
    enriched_shipments = join_non_null_keys(
        shipments,
        "order_ref",
        lambda df: lookup_join(df, order_customers, ["order_ref"], hint="merge"),
    )
    return lookup_join(
        enriched_shipments, account_customers, ["account_id"]
    ).selectExpr(
        *shipments.columns,
        "coalesce(ordered_by, customer_code) AS customer_code",
        "ordered_by IS NOT NULL AS by_reference",
    )


def recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments by product and recipient, grouping untraceable shipments under a null customer."""
    required_columns = (
        "order_ref",
        "account_id",
        "canonical_sku",
        "shipped_qty",
        "ship_date",
        "delivery_confirmed",
    )
    shipments = checkpoint(read_shipments(spark, data_dir).select(*required_columns))
    return (
        resolve_recipients(read_orders(spark, data_dir), shipments)
        .groupBy("canonical_sku", "customer_code")
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("sum(shipped_qty) AS shipped_qty"),
            F.expr("sum(if(by_reference, shipped_qty, 0)) AS referenced_qty"),
            F.expr("count_if(delivery_confirmed IS NOT TRUE) AS unconfirmed_shipments"),
            F.expr("min(ship_date) AS first_ship_date"),
            F.expr("max(ship_date) AS last_ship_date"),
        )
    )
