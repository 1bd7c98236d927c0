"""Exception case tracking for unfulfilled orders and untraceable shipments across daily loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS
from tallydock.operators.joins import union_by_name
from tallydock.operators.linkage import UNMATCHED_FULFILLMENT, UNMATCHED_ORDER, Linkage
from tallydock.operators.validation import get_valid_records, validate
from tallydock.plans.changes.history import is_new_export, mark_export_merged
from tallydock.plans.models.staging import stage_shipment_facts, stage_orders
from tallydock.session import map_parallel, scratch_scope, scratch_table
from tallydock.sources.tables import read_daily_exports, list_export_dates, read_archive
from tallydock.sources.warehouse import Snapshot, Warehouse

CASES_TABLE = "history.exception_cases"

_RECORD_KEY = ["exception_type", "record_key"]
_CASE_SCHEMA = "exception_type string, record_key string, opened_on date, closed_on date, resolution string, open_qty bigint"


def get_match_outcomes(linkage: Linkage) -> DataFrame:
    """Return one row per order id and shipment id, with its potential exception type, ``match_type`` and ``qty``."""
    orders = linkage.linked_orders.groupBy("order_id", "match_type").agg(
        F.max("ordered_qty").alias("qty")
    )
    shipments = linkage.linked_shipments.withColumnRenamed("shipped_qty", "qty")
    sources = (orders, UNMATCHED_ORDER, "order_id"), (
        shipments,
        UNMATCHED_FULFILLMENT,
        "fulfillment_id",
    )
    return union_by_name(
        *[
            df.selectExpr(
                f"'{exception_type}' AS exception_type",
                f"string({key_col}) AS record_key",
                "match_type",
                "qty",
            )
            for df, exception_type, key_col in sources
        ]
    )


def read_cases(snapshot: Snapshot) -> DataFrame:
    """Read all open and closed cases. Returns an empty DataFrame before the first run."""
    return snapshot.read_or_empty(CASES_TABLE, _CASE_SCHEMA)


def upsert_cases(warehouse: Warehouse, run_date: date, outcomes: DataFrame) -> None:
    """Open, update and close cases based on the :func:`get_match_outcomes` result for one run.

    Only changed cases are written. Runs must be applied in chronological order; replaying one is a no-op.
    """
    if not is_new_export(warehouse.snapshot(), CASES_TABLE, run_date):
        return
    is_exception = "match_type <=> exception_type"
    with warehouse.draft() as draft:
        changed_cases = (
            read_cases(draft)
            .filter("closed_on IS NULL")
            .join(outcomes, _RECORD_KEY, "full")
            .filter(f"if({is_exception}, NOT qty <=> open_qty, opened_on IS NOT NULL)")
            .selectExpr(
                *_RECORD_KEY,
                f"coalesce(opened_on, DATE'{run_date}') AS opened_on",
                f"if({is_exception}, NULL, DATE'{run_date}') AS closed_on",
                f"if({is_exception}, NULL, coalesce(match_type, 'removed')) AS resolution",
                f"if({is_exception}, qty, open_qty) AS open_qty",
            )
        )
        draft.upsert(CASES_TABLE, changed_cases, [*_RECORD_KEY, "opened_on"])
        mark_export_merged(draft, CASES_TABLE, run_date)


def track_exceptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track cases for unfulfilled orders and untraceable shipments, with their open date, close date and resolution.

    A date is processed only if both of its exports pass validation. A recurring exception opens a new case.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    exports = read_daily_exports(spark, data_dir)
    archives = [validate(read_archive(spark, data_dir, feed), feed) for feed in FEEDS]
    rejected_dates = list_export_dates(
        *[archive.filter("size(violations) > 0") for archive in archives]
    )
    run_dates = [
        run_date
        for run_date in exports
        if run_date not in rejected_dates
        and is_new_export(warehouse.snapshot(), CASES_TABLE, run_date)
    ]

    def reconcile(run_date: date) -> DataFrame:
        orders, shipments = (
            get_valid_records(validate(exports[run_date][feed], feed), feed)
            for feed in FEEDS
        )
        orders = stage_orders(orders).select("order_id", "canonical_sku", "ordered_qty")
        linkage = Linkage(
            scratch_table(orders),
            scratch_table(stage_shipment_facts(shipments)),
            many_views=True,
        )
        return get_match_outcomes(linkage)

    with scratch_scope(spark):
        for run_date, outcomes in zip(
            run_dates, map_parallel(spark, reconcile, run_dates)
        ):
            upsert_cases(warehouse, run_date, outcomes)
    return read_cases(warehouse.snapshot())
