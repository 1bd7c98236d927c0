"""Table names and helpers for publishing models to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallydock.session import map_parallel
from tallydock.sources.warehouse import Draft, Snapshot, Warehouse

# The match map and the joined table are intermediate models and are never persisted.
PUBLISHED_TABLE_NAMES = {
    "stg_orders": "staging.stg_orders",
    "stg_fulfillment": "staging.stg_fulfillment",
    "mart_fill_rate": "marts.mart_fill_rate",
    "mart_unfulfilled_orders": "marts.mart_unfulfilled_orders",
    "mart_unmatched_fulfillments": "marts.mart_unmatched_fulfillments",
}


def store_models(txn: Draft, models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write models in parallel within a transaction and return the stored tables."""
    stored_tables = map_parallel(
        txn.spark,
        lambda name: txn.replace(PUBLISHED_TABLE_NAMES[name], models[name]),
        models,
    )
    return dict(zip(models, stored_tables))


def record_source_versions(txn: Draft, versions: Sequence[str | None] | None) -> None:
    """Record the versions of the two raw tables that all five models were built from, or ``None`` if not shared."""
    txn.note_sources(PUBLISHED_TABLE_NAMES["mart_fill_rate"], versions)


def get_source_versions(snapshot: Snapshot) -> list[str | None] | None:
    """Return the versions last recorded by :func:`record_source_versions`."""
    return snapshot.sources(PUBLISHED_TABLE_NAMES["mart_fill_rate"])


def publish_model(
    model_name: str, df: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    """Write one model, register it for SQL under its published name, and return the stored table."""
    with Warehouse(df.sparkSession, warehouse_dir).draft() as txn:
        record_source_versions(txn, None)
        return txn.replace(PUBLISHED_TABLE_NAMES[model_name], df)
