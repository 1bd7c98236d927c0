"""Tests that incremental merges match a full rebuild regardless of batch boundaries, order or replays."""

from datetime import date

import pytest

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.plans.changes import history
from tallydock.plans.models.publishing import PUBLISHED_TABLE_NAMES
from tallydock.plans.runs.daily import run_daily_loads
from tallydock.specification import load_specification
from tallydock.streaming.reconciliation import stream_fill_rate
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_input_df,
    order,
    run_sql,
    shipment,
    fetch_sql_rows,
    make_export_df,
)

LATE_MERGE_SQL = {
    ORDERS: "FROM {{upsert_late_orders}}",
    FULFILLMENT: "FROM {{shipments_with_late_rows}}",
}


def refresh(warehouse, *rows_per_feed):
    exports = {
        feed: make_export_df(warehouse.spark, feed, rows)
        for feed, rows in zip(FEEDS, rows_per_feed)
    }
    run_daily_loads(warehouse, {date(2026, 1, 1): exports})


def assert_models_match_rebuild(spark, data_dir, merged_feeds):
    raw_tables = {
        f"raw_{feed.name}": run_sql(data_dir, LATE_MERGE_SQL[feed])
        for feed in merged_feeds
    }
    for model, table_name in PUBLISHED_TABLE_NAMES.items():
        assert_rows(
            spark.table(table_name),
            fetch_sql_rows(data_dir, load_specification(model), **raw_tables),
        )


def test_merging_exports_into_history_is_idempotent(
    spark, warehouse, awkward_dir, caplog
):
    history.order_history(spark, awkward_dir, warehouse.location)
    rerun_result = history.order_history(spark, awkward_dir, warehouse.location)
    assert_matches_sql(rerun_result, awkward_dir, load_specification("order_history"))
    assert "left out" not in caplog.text

    history.merge_export(
        warehouse, date(2000, 1, 1), make_input_df(spark, "order_export", [])
    )
    assert "The export of 2000-01-01 is left out of history.orders" in caplog.text
