"""Parse and validate CSV files from field offices. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.operators.joins import anti_join, union_by_name
from tallydock.operators.validation import Feed, get_valid_records, validate
from tallydock.session import checkpoint
from tallydock.sources.exports import (
    parse_header,
    find_missing_columns,
    scan_files,
    parse_csv_files,
)
from tallydock.sources.tables import read_table

LOADED = "loaded"


@dataclass(frozen=True)
class FileValidationResult:
    """``verdicts`` has one status row per file; ``rows`` holds the typed records of the accepted files."""

    verdicts: DataFrame
    rows: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(f"status != '{LOADED}'")


def select_feed_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Select the ``file_id`` and ``csv_text`` of a feed's files."""
    return files.filter(F.col("feed") == feed.name).select("file_id", "csv_text")


def validate_files(files: DataFrame, feed: Feed) -> FileValidationResult:
    """Parse and validate files. All columns except ``csv_text`` form a file's composite key.

    A file's ``status`` is ``bad_header``, ``bad_records`` or ``loaded``; ``reason`` explains a rejection.
    """
    file_keys = [name for name in files.columns if name != "csv_text"]
    rows = validate(parse_csv_files(files, feed), feed)
    rows = checkpoint(
        rows.select(*file_keys, "readable", "record_no", "typed", "violations")
    )
    is_invalid = "record_no > 0 AND size(violations) > 0"
    file_statuses = (
        rows.groupBy(*file_keys, "readable")
        .agg(
            F.expr("count_if(record_no > 0) AS record_count"),
            F.expr(f"count_if({is_invalid}) AS bad_records"),
            F.expr(
                f"min(if({is_invalid}, struct(record_no, violations[0] AS violation), NULL)) AS first_bad"
            ),
        )
        .selectExpr(
            *file_keys,
            f"""CASE WHEN NOT readable THEN 'bad_header'
                     WHEN bad_records > 0 THEN 'bad_records'
                     ELSE '{LOADED}' END AS status""",
            "record_count",
            "bad_records",
            """if(readable,
                  concat('record ', first_bad.record_no, ': ', first_bad.violation.column_name,
                         ' breaks the rule ', first_bad.violation.rule_name),
                  'the header lacks a required column') AS reason""",
        )
    )
    rejected = file_statuses.filter("bad_records > 0").select(*file_keys)
    return FileValidationResult(
        file_statuses,
        get_valid_records(anti_join(rows.filter("record_no > 0"), rejected), feed),
    )


def detect_header_drift(files: DataFrame, feed: Feed) -> DataFrame:
    """Compare each file's header with the feed's expected columns."""
    headers = files.select("file_id", parse_header("csv_text").alias("header"))
    return headers.select(
        "file_id",
        F.lit(feed.name).alias("feed"),
        find_missing_columns("header", feed.columns).alias("missing_columns"),
        F.sort_array(F.array_except("header", F.lit(feed.columns))).alias(
            "extra_columns"
        ),
        F.expr("size(missing_columns) + size(extra_columns) = 0 AS conforms"),
        (F.size(find_missing_columns("header", feed.required_columns)) == 0).alias(
            "readable"
        ),
    )


def scan_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all order files as strings, mapping columns by header name."""
    return scan_files(
        select_feed_files(read_table(spark, data_dir, "export_files"), ORDERS), ORDERS
    )


def scan_fulfillment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all shipment files as strings, mapping columns by header name."""
    return scan_files(
        select_feed_files(read_table(spark, data_dir, "export_files"), FULFILLMENT),
        FULFILLMENT,
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unexpected columns of every file."""
    files = read_table(spark, data_dir, "export_files")
    return union_by_name(
        *[detect_header_drift(select_feed_files(files, feed), feed) for feed in FEEDS]
    )


def ragged_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readable files in which a record has fewer or more fields than the header.

    The loader silently pads or truncates such records. They are caused by interrupted transfers and
    by unquoted commas, which shift values into the wrong columns.
    """
    files = read_table(spark, data_dir, "export_files")
    parsed_feeds = [
        parse_csv_files(select_feed_files(files, feed), feed).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in FEEDS
    ]
    return (
        union_by_name(*parsed_feeds)
        .groupBy("file_id", "feed")
        .agg(
            F.expr("max(record_no) AS record_count"),
            F.expr("count_if(surplus_fields < 0) AS short_records"),
            F.expr("count_if(surplus_fields > 0) AS long_records"),
            F.expr(
                "min(if(record_no > 0 AND surplus_fields != 0, record_no, NULL)) AS first_ragged_record"
            ),
        )
        .filter("first_ragged_record IS NOT NULL")
    )
