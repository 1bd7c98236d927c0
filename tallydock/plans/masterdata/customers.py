"""Customer master data: canonical names and regions, the warehouse account crosswalk, and buying groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import REGIONS, UNKNOWN_REGION
from tallydock.functions import fill_default, squeeze_white_space, sum_if
from tallydock.operators.components import find_connected_components
from tallydock.operators.dedup import weighted_mode
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.plans.models.staging import read_orders, read_shipment_facts
from tallydock.session import checkpoint
from tallydock.sources.tables import read_table


def count_account_customer_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count the distinct ``orders`` that link each account and customer through a direct reference."""
    order_accounts = (
        shipments.selectExpr("order_ref AS order_id", "account_id").dropna().distinct()
    )
    order_customers = orders.select("order_id", "customer_code").distinct()
    links = order_accounts.join(order_customers.hint("merge"), "order_id")
    return links.groupBy("account_id", "customer_code").agg(
        F.count("*").alias("orders")
    )


def resolve_account_customers(order_counts: DataFrame) -> DataFrame:
    """Map each account to the customer with the most linked orders, with support metrics for the mapping."""
    return order_counts.groupBy("account_id").agg(
        weighted_mode("customer_code", "orders").alias("customer_code"),
        F.max("orders").alias("supporting_orders"),
        F.sum("orders").alias("total_orders"),
        F.expr("max(orders) / sum(orders) AS support_share"),
        F.count("*").alias("customer_count"),
    )


def account_customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the missing mapping from warehouse accounts to customers using direct matches."""
    return resolve_account_customers(
        count_account_customer_orders(
            read_orders(spark, data_dir), read_shipment_facts(spark, data_dir)
        )
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Cluster customers that share accounts, directly or transitively, into buying groups.

    An edge requires at least ``min_orders`` orders, because a single order's reference may be wrong.
    """
    orders = read_orders(spark, data_dir)
    order_counts = count_account_customer_orders(
        orders, read_shipment_facts(spark, data_dir)
    )
    edges = checkpoint(
        order_counts.filter(F.col("orders") >= min_orders).drop("orders")
    )
    # Represent each account by its minimum customer code, which greatly reduces the graph size.
    accounts = edges.groupBy("account_id").agg(F.min("customer_code").alias("owner"))
    components = find_connected_components(
        lookup_join(edges, accounts, ["account_id"]).select("customer_code", "owner")
    )
    customers = (
        union_by_name(
            orders.select("customer_code"),
            accounts.selectExpr("owner AS customer_code", "account_id"),
        )
        .groupBy("customer_code")
        .agg(F.count("account_id").alias("accounts"))
        .join(
            components.withColumnRenamed("node", "customer_code"),
            "customer_code",
            "left",
        )
        .selectExpr(
            "customer_code",
            "coalesce(smallest, customer_code) AS cluster_id",
            "accounts",
        )
    )
    cluster_sizes = customers.groupBy("cluster_id").agg(
        F.count("*").alias("customer_count"), F.sum("accounts").alias("account_count")
    )
    return lookup_join(customers.drop("accounts"), cluster_sizes, ["cluster_id"])


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per customer with the most frequent name and region in its order rows."""
    variant_counts = (
        read_table(spark, data_dir, "raw_orders")
        .groupBy("customer_code", "customer_name", "region")
        .count()
    )
    names = variant_counts.select(
        "customer_code", squeeze_white_space("customer_name").alias("name"), "count"
    )
    regions = variant_counts.select(
        "customer_code",
        F.when(F.col("region").isin(*REGIONS), F.col("region")).alias("region"),
        F.isnull("region").alias("lacks_region"),
        "count",
    )
    return (
        union_by_name(names, regions)
        .groupBy("customer_code", "name", "region", "lacks_region")
        .agg(F.sum("count").alias("count"))
        .groupBy("customer_code")
        .agg(
            weighted_mode("name", "count").alias("customer_name"),
            F.count("name").alias("name_variants"),
            fill_default(weighted_mode("region", "count"), UNKNOWN_REGION).alias(
                "home_region"
            ),
            sum_if(F.isnotnull("lacks_region"), "count").alias("order_rows"),
            sum_if(F.col("lacks_region"), "count").alias("rows_without_region"),
        )
    )
