"""Models grouped by layer, keyed by the names that checks and reports use.

Models that can fan out represent duplicate rows with a ``copies`` count column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.feeds import FEEDS
from tallydock.operators.linkage import Linkage
from tallydock.plans.models import marts
from tallydock.plans.models.matching import (
    build_counted_details,
    build_counted_match_map,
)
from tallydock.plans.models.staging import stage_fulfillment, stage_orders
from tallydock.session import map_parallel, scratch_table
from tallydock.sources.tables import read_table, get_table_version
from tallydock.sources.warehouse import Snapshot

Models = dict[str, DataFrame]

RAW = ("raw_orders", "raw_fulfillment")
STAGING = ("stg_orders", "stg_fulfillment")
INTERMEDIATE = ("order_match_map", "orders_fulfillment_joined")
MARTS = ("mart_fill_rate", "mart_unfulfilled_orders", "mart_unmatched_fulfillments")
ALL_TABLES = (*RAW, *STAGING, *INTERMEDIATE, *MARTS)


def read_raw_tables(spark: SparkSession, data_dir: str) -> Models:
    """Read both raw tables from a data directory."""
    return {name: read_table(spark, data_dir, name) for name in RAW}


def get_raw_versions(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the current version identifiers of both raw tables in a data directory."""
    return map_parallel(
        spark, lambda name: get_table_version(spark, data_dir, name), RAW
    )


def get_stored_raw_versions(snapshot: Snapshot) -> list[str | None]:
    """Return the raw table versions in a warehouse snapshot. See :func:`get_raw_versions`."""
    return snapshot.versions(*[feed.table for feed in FEEDS])


def read_stored_raw_tables(snapshot: Snapshot) -> Models:
    """Read both raw tables from a warehouse snapshot."""
    return {name: snapshot.read(feed.table) for name, feed in zip(RAW, FEEDS)}


def build_staging_layer(raw_tables: Models) -> Models:
    """Build the staging model for each raw table provided."""
    steps = zip(STAGING, RAW, (stage_orders, stage_fulfillment))
    return {
        name: stage_fn(raw_tables[source])
        for name, source, stage_fn in steps
        if source in raw_tables
    }


def build_scratch_staging_layer(raw_tables: Models) -> Models:
    """Build both staging models without publishing. Only shipments are materialized, as they require a shuffle."""
    staging_models = build_staging_layer(raw_tables)
    return staging_models | {
        "stg_fulfillment": scratch_table(staging_models["stg_fulfillment"])
    }


def build_shared_linkage(staging_models: Models) -> Linkage:
    """Build a linkage of the staging models for reuse by all downstream models."""
    return Linkage(
        staging_models["stg_orders"],
        staging_models["stg_fulfillment"],
        many_views=True,
        all_models=True,
    )


def build_intermediate_layer(linkage: Linkage) -> Models:
    """Build the match map and the joined table."""
    return {
        "order_match_map": build_counted_match_map(linkage),
        "orders_fulfillment_joined": build_counted_details(linkage),
    }


def build_mart_layer(linkage: Linkage, counted: bool = False) -> Models:
    """Build the three marts. For validation only, set ``counted`` to keep duplicates as a ``copies`` count."""
    build_unfulfilled_orders = (
        marts.counted_unfulfilled_orders if counted else marts.unfulfilled_orders
    )
    return {
        "mart_fill_rate": marts.fill_rate(linkage),
        "mart_unfulfilled_orders": build_unfulfilled_orders(linkage),
        "mart_unmatched_fulfillments": marts.get_unmatched_shipments(linkage),
    }


def build_all_layers(raw_tables: Models) -> Models:
    """Return the raw tables and every model built from them, without publishing."""
    staging_models = build_scratch_staging_layer(raw_tables)
    linkage = build_shared_linkage(staging_models)
    return (
        raw_tables
        | staging_models
        | build_intermediate_layer(linkage)
        | build_mart_layer(linkage, counted=True)
    )
