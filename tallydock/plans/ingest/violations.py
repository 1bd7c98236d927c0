"""Data quality checks on archived exports: rule violations and anomalies that validation does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.functions import blank_to_null
from tallydock.operators.dedup import find_duplicate_keys
from tallydock.operators.joins import union_by_name
from tallydock.operators.validation import Feed, validate
from tallydock.sources.tables import read_archive


def list_violations(archive: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record and invalid column, with the first violated rule and the raw value."""
    violations = validate(archive, feed).select(
        "row_id", "export_date", F.inline_outer("violations")
    )
    return violations.filter("rule_name IS NOT NULL").select(
        "row_id", "column_name", "export_date", "rule_name", "bad_value"
    )


def order_export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation rule violations of each archived order record."""
    return list_violations(read_archive(spark, data_dir, ORDERS), ORDERS)


def fulfillment_export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation rule violations of each archived shipment record."""
    return list_violations(read_archive(spark, data_dir, FULFILLMENT), FULFILLMENT)


def warn_duplicate_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate shipment ids within each export, counting one warning per extra occurrence."""
    records = read_archive(spark, data_dir, FULFILLMENT)
    records = records.withColumn("fulfillment_id", blank_to_null("fulfillment_id"))
    duplicates = find_duplicate_keys(
        records,
        ["export_date", "fulfillment_id"],
        F.min("row_id").alias("first_row_id"),
    )
    return duplicates.selectExpr(
        "export_date",
        "fulfillment_id",
        "occurrences",
        "occurrences - 1 AS warning_count",
        "first_row_id",
    )


def export_size_changes(
    spark: SparkSession, data_dir: str, tolerance: float = 0.2
) -> DataFrame:
    """Compare each export's record count with the previous one to detect truncated or duplicated data.

    Such an export passes validation but would overwrite the whole raw table. ``is_suspect`` is true
    when the relative change in record count exceeds ``tolerance``.
    """
    records = [
        read_archive(spark, data_dir, feed).select(
            F.lit(feed.name).alias("feed"), "export_date"
        )
        for feed in FEEDS
    ]
    return (
        union_by_name(*records)
        .groupBy("feed", "export_date")
        .agg(F.count("*").alias("record_count"))
        .withColumn(
            "previous_count",
            F.lag("record_count").over(
                Window.partitionBy("feed").orderBy("export_date")
            ),
        )
        .withColumn(
            "change_share", F.expr("(record_count - previous_count) / previous_count")
        )
        .withColumn("is_suspect", (F.abs("change_share") > tolerance).eqNullSafe(True))
    )
