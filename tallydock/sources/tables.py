"""Read input tables from a data directory. Each is a Parquet file or directory named ``<name>.parquet``.

A warehouse can also serve as the data directory for the two raw tables, once they are loaded into it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.operators.joins import union_by_name
from tallydock.operators.validation import Feed
from tallydock.sources.filesystem import Folder
from tallydock.sources.warehouse import Warehouse

SCHEMAS = {
    "raw_orders": ORDERS.schema,
    "raw_fulfillment": FULFILLMENT.schema,
    "late_orders": f"arrival_id bigint, {ORDERS.schema}, arrived_at timestamp",
    "late_fulfillment": f"arrival_id bigint, {FULFILLMENT.schema}, arrived_at timestamp",
    "order_export": f"row_id bigint, export_date date, {ORDERS.text_schema}",
    "fulfillment_export": f"row_id bigint, export_date date, {FULFILLMENT.text_schema}",
    "export_files": "file_id bigint, feed string, file_name string, received_at timestamp, csv_text string",
}
FILES_PER_BATCH = 1_000

_ARCHIVE_TABLES = {ORDERS.name: "order_export", FULFILLMENT.name: "fulfillment_export"}
_WAREHOUSE_TABLE_NAMES = {
    "raw_orders": ORDERS.table,
    "raw_fulfillment": FULFILLMENT.table,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if snapshot := _find_snapshot_with_table(spark, data_dir, name):
        return snapshot.read(_WAREHOUSE_TABLE_NAMES[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version string that changes whenever the input table is written. Reads only metadata."""
    if snapshot := _find_snapshot_with_table(spark, data_dir, name):
        return snapshot.versions(_WAREHOUSE_TABLE_NAMES[name])[0]
    files_df = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return f"files {files_df.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"


def _find_snapshot_with_table(
    spark: SparkSession, data_dir: str, name: str
) -> Snapshot | None:
    if name not in _WAREHOUSE_TABLE_NAMES or Folder(spark, data_dir).exists(
        f"{name}.parquet"
    ):
        return None
    snapshot = Warehouse(spark, data_dir).snapshot()
    return snapshot if _WAREHOUSE_TABLE_NAMES[name] in snapshot else None


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's daily exports as unvalidated string records with ``row_id`` and ``export_date``."""
    return read_table(spark, data_dir, _ARCHIVE_TABLES[feed.name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream. A backlog is processed in multiple micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or glob; the braces let the table be a single file as well.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def list_export_dates(*archive_dfs: DataFrame) -> list[date]:
    """Return the distinct export dates in the archives, in ascending order."""
    dates_df = union_by_name(
        *[df.select("export_date") for df in archive_dfs]
    ).distinct()
    return sorted(row.export_date for row in dates_df.collect())


def filter_export_by_date(archive_df: DataFrame, export_date: date | None) -> DataFrame:
    """Return the records for a single export date."""
    return archive_df.filter(F.col("export_date") == F.lit(export_date))


def read_daily_exports(
    spark: SparkSession, data_dir: str
) -> dict[date, dict[Feed, DataFrame]]:
    """Return both feeds' records for every export date found in either feed, oldest first.

    Each date's records are clustered in a few archive files. They are repartitioned across all tasks
    because validating and casting them costs several times as much as reading them.
    """
    archives = {feed: read_archive(spark, data_dir, feed) for feed in FEEDS}
    export_dates = list_export_dates(*archives.values())
    return {
        day: {
            feed: filter_export_by_date(df, day).repartition("row_id")
            for feed, df in archives.items()
        }
        for day in export_dates
    }
