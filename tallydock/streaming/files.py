"""Ingest CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydock.feeds import FEEDS
from tallydock.operators.joins import union_by_name
from tallydock.operators.validation import Feed
from tallydock.plans.ingest.files import LOADED, validate_files, select_feed_files
from tallydock.session import map_parallel
from tallydock.sources.tables import FILES_PER_BATCH, stream_table
from tallydock.sources.warehouse import Draft, Warehouse
from tallydock.streaming.sink import apply_batches

FILE_LOG = "audit.file_log"
QUARANTINED_FILES = "quarantine.files"


def start_file_ingest(
    files_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append records from valid files to the raw tables, quarantine invalid files in full, and log every file."""

    def ingest_batch(txn: Draft, batch_df: DataFrame) -> None:
        def load_feed(feed: Feed) -> DataFrame:
            validation_result = validate_files(select_feed_files(batch_df, feed), feed)
            txn.append(feed.table, validation_result.rows)
            return validation_result.verdicts.withColumn("feed", F.lit(feed.name))

        file_log_df = txn.append(
            FILE_LOG, union_by_name(*map_parallel(warehouse.spark, load_feed, FEEDS))
        )
        rejected_df = file_log_df.filter(F.col("status") != LOADED).select(
            "file_id", "reason"
        )
        txn.append(QUARANTINED_FILES, batch_df.join(rejected_df, "file_id"))

    return apply_batches(
        files_df, warehouse, "file_ingest", ingest_batch, trigger_interval
    )


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each received file exactly once and return its load status and record counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_df = stream_table(spark, data_dir, "export_files", files_per_batch)
    start_file_ingest(stream_df, warehouse).awaitTermination()
    return warehouse.read(FILE_LOG).select(
        "file_id", "feed", "status", "record_count", "bad_records"
    )
