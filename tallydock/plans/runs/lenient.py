"""Runs that quarantine invalid input and publish from the rest, where the daily run would stop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS
from tallydock.operators.joins import expand_copies
from tallydock.operators.validation import (
    Feed,
    bad_records,
    get_valid_records,
    validate,
)
from tallydock.plans.ingest.files import validate_files
from tallydock.plans.ingest.loads import note_export_date
from tallydock.plans.models.layers import (
    read_stored_raw_tables,
    get_stored_raw_versions,
)
from tallydock.plans.models.publishing import PUBLISHED_TABLE_NAMES
from tallydock.plans.quality.suite import run_checks
from tallydock.plans.runs.builds import build_models, store_report
from tallydock.session import map_parallel, scratch_scope
from tallydock.sources.exports import read_inbox
from tallydock.sources.tables import filter_export_by_date, read_archive
from tallydock.sources.warehouse import Warehouse


def reconcile_valid_records(
    warehouse: Warehouse, exports: Mapping[Feed, DataFrame]
) -> None:
    """Publish the models from the valid records of both exports.

    Invalid records are written unchanged, with their violations, to ``quarantine.<feed>``.
    """
    tables = {}
    for feed, records in exports.items():
        validated = validate(records, feed)
        tables |= {
            feed.table: get_valid_records(validated, feed),
            f"quarantine.{feed.name}": bad_records(validated),
        }
    with scratch_scope(warehouse.spark), warehouse.draft() as txn:
        map_parallel(
            warehouse.spark, lambda name: txn.replace(name, tables[name]), tables
        )
        for feed in exports:
            note_export_date(txn, feed, None)
        build_models(txn, read_stored_raw_tables(txn), get_stored_raw_versions(txn))


def reconcile_inbox(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Publish the models from the CSV files in ``<inbox>/<feed>/``, and return the stored match map.

    A file with an invalid header or any invalid record is rejected entirely and listed, with the reason, in
    ``audit.rejected_<feed>_files``. Check failures are reported but don't block publishing.
    """
    with scratch_scope(warehouse.spark), warehouse.draft() as txn:

        def load_feed_files(feed: Feed) -> None:
            files = validate_files(
                read_inbox(warehouse.spark, f"{inbox}/{feed.name}"), feed
            )
            txn.replace(f"audit.rejected_{feed.name}_files", files.rejected)
            txn.replace(feed.table, files.rows)
            note_export_date(txn, feed, None)

        map_parallel(warehouse.spark, load_feed_files, FEEDS)
        models = build_models(
            txn, read_stored_raw_tables(txn), get_stored_raw_versions(txn)
        )
        store_report(txn, run_checks(models))
        return txn.replace(
            "audit.inbox_match_map", expand_copies(models["order_match_map"])
        )


def reconcile_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the fill-rate mart built from each feed's latest export, quarantining invalid records."""

    def read_latest_export(feed: Feed) -> DataFrame:
        archive = read_archive(spark, data_dir, feed)
        return filter_export_by_date(
            archive, archive.agg(F.max("export_date")).first()[0]
        )

    warehouse = Warehouse(spark, warehouse_dir)
    reconcile_valid_records(
        warehouse, dict(zip(FEEDS, map_parallel(spark, read_latest_export, FEEDS)))
    )
    return warehouse.read(PUBLISHED_TABLE_NAMES["mart_fill_rate"])
