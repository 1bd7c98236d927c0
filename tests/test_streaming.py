"""Test that streams are correct after every micro-batch and recover from crashes without data loss or duplicates."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tallydock.feeds import FEEDS
from tallydock.sources.tables import stream_table
from tallydock.sources.warehouse import Draft
from tallydock.specification import load_specification
from tallydock.streaming import files, reconciliation, shipments
from tests.csv_by_hand import validate_feed_files
from tests.support import (
    add_part_file,
    assert_matches_sql,
    assert_published,
    assert_rows,
    shipment,
)

BOTH_FEEDS = ("raw_orders", "raw_fulfillment")
STREAMS = {
    shipments.stream_latest_fulfillment: ("raw_fulfillment",),
    shipments.stream_daily_volume: ("raw_fulfillment",),
    shipments.stream_feed_health: ("late_fulfillment",),
    reconciliation.stream_direct_matches: BOTH_FEEDS,
    reconciliation.stream_overdue_orders: BOTH_FEEDS,
    reconciliation.stream_fill_rate: BOTH_FEEDS,
}


def simulate_crash(run_stream, after_commit: bool) -> None:
    """Fail a run just before or after it commits a batch's tables, and before Spark checkpoints the batch."""
    original_commit = Draft.commit

    def failing_commit(txn):
        if after_commit:
            original_commit(txn)
        raise ConnectionError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(Draft, "commit", failing_commit)
        run_stream()


def iter_incremental_results(query, warehouse, input_dir, tables):
    """Write the input in three increments, simulate a crash on the last two, and yield the result after each."""

    def run_stream():
        return query(warehouse.spark, str(input_dir), warehouse.location)

    for part in range(3):
        for name, rows in tables.items():
            add_part_file(input_dir, name, rows[part::3])
        if part:
            simulate_crash(run_stream, after_commit=part == 1)
        yield run_stream()


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_matches_sql_after_each_increment(warehouse, awkward, tmp_path, query):
    tables = {name: awkward[name] for name in STREAMS[query]}
    for result_df in iter_incremental_results(
        query, warehouse, tmp_path / "in", tables
    ):
        assert_matches_sql(
            result_df, str(tmp_path / "in"), load_specification(query.__name__)
        )
    assert_published(warehouse)


def check_ingested_files(result_df, warehouse, data_dir):
    validated = {feed: validate_feed_files(data_dir, feed) for feed in FEEDS}
    all_files = [file for feed in FEEDS for file in validated[feed]]
    columns = ("file_id", "feed", "status")
    assert_rows(
        result_df,
        [
            (*map(file.get, columns), len(file["records"]), file["bad_records"])
            for file in all_files
        ],
    )
    for feed in FEEDS:
        loaded = [
            record
            for file in validated[feed]
            if file["status"] == "loaded"
            for record in file["typed"]
        ]
        assert_rows(
            warehouse.read(feed.table), [tuple(record.values()) for record in loaded]
        )
    quarantined = [
        (file["file_id"], file["csv_text"])
        for file in all_files
        if file["status"] != "loaded"
    ]
    assert_rows(
        warehouse.read(files.QUARANTINED_FILES).select("file_id", "csv_text"),
        quarantined,
    )


def test_each_file_is_loaded_or_quarantined(spark, warehouse, data_dir):
    check_ingested_files(
        files.stream_ingest_files(spark, data_dir, warehouse.location),
        warehouse,
        data_dir,
    )


def test_each_file_is_ingested_exactly_once(warehouse, awkward, tmp_path):
    tables = {"export_files": awkward["export_files"]}
    for result_df in iter_incremental_results(
        files.stream_ingest_files, warehouse, tmp_path / "in", tables
    ):
        check_ingested_files(result_df, warehouse, str(tmp_path / "in"))


def test_running_stream_reaggregates_corrected_shipment(spark, warehouse, tmp_path):
    add_part_file(tmp_path, "raw_fulfillment", [shipment(1)])
    raw_df = stream_table(spark, str(tmp_path), "raw_fulfillment", files_per_batch=1)
    query = shipments.start_daily_volume(raw_df, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        add_part_file(
            tmp_path,
            "raw_fulfillment",
            [shipment(1, sku="B1", shipped_qty=3, ship_date="2025-01-06")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.read(shipments.DAILY_VOLUME).select("canonical_sku", "shipped_qty"),
        [("B1", 3)],
    )


def test_stream_batches_backlog_and_detects_lost_checkpoint(spark, warehouse, tmp_path):
    for i in range(3):
        add_part_file(tmp_path, "raw_fulfillment", [shipment(i)])
    assert (
        shipments.stream_latest_fulfillment(
            spark, str(tmp_path), warehouse.location, files_per_batch=2
        ).count()
        == 3
    )
    assert warehouse.snapshot().version == 2

    warehouse_copy = shutil.copytree(
        warehouse.location, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        shipments.stream_latest_fulfillment(spark, str(tmp_path), str(warehouse_copy))
