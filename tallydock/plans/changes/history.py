"""Order change history across exports, which the daily full refresh does not retain."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.feeds import ORDERS
from tallydock.functions import (
    blank_to_null,
    empty_to_null,
    names_where,
    parse_integer,
    strip,
)
from tallydock.operators.dedup import deduplicate_by_max
from tallydock.sources.literals import create_local_df
from tallydock.sources.tables import (
    list_export_dates,
    filter_export_by_date,
    read_archive,
)
from tallydock.sources.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

ORDER_HISTORY_TABLE = "history.orders"

_NON_KEY_COLUMNS = ORDERS.columns[1:]
_TRACKED_COLUMNS = ("ordered_qty", "requested_ship_date", "region")
_HISTORY_SCHEMA = "order_id bigint, valid_from date, valid_to date, ordered_qty string, requested_ship_date string, region string"


def get_latest_records(archive: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest record for each order id within each export, dropping records without an id."""
    records = archive.withColumn("order_id", parse_integer(strip("order_id"))).filter(
        "order_id IS NOT NULL"
    )
    return deduplicate_by_max(
        records, ["export_date", "order_id"], ["row_id", *columns]
    )


def order_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed in each export relative to the previous one."""
    archive = read_archive(spark, data_dir, ORDERS)
    dates = list_export_dates(archive)
    adjacent_dates = create_local_df(
        spark,
        zip([None, *dates], dates, [*dates[1:], None]),
        "day_before date, export_date date, day_after date",
    )
    # After deduplication an order has at most one record per export, which bounds the window partition size.
    order_window = Window.partitionBy("order_id").orderBy("export_date")
    record = F.struct(*[empty_to_null(name).alias(name) for name in _NON_KEY_COLUMNS])
    change_conditions = {
        name: F.expr(f"NOT record.{name} <=> earlier.{name}")
        for name in _NON_KEY_COLUMNS
    }
    changes = (
        get_latest_records(archive, _NON_KEY_COLUMNS)
        .select("export_date", "order_id", record.alias("record"))
        .join(adjacent_dates, "export_date")
        .withColumns(
            {
                "earlier": F.lag("record").over(order_window),
                "appears": ~F.lag("export_date")
                .over(order_window)
                .eqNullSafe(F.col("day_before")),
                "vanishes": ~F.lead("export_date")
                .over(order_window)
                .eqNullSafe(F.col("day_after")),
            }
        )
        .filter("appears OR vanishes OR record != earlier")
        .withColumn("differences", names_where(change_conditions))
    )
    events_expr = """stack(3, appears, export_date, 'added', slice(differences, 1, 0),
                         vanishes, day_after, 'removed', slice(differences, 1, 0),
                         NOT appears AND record != earlier, export_date, 'changed', differences)
                AS (happened, export_date, change_type, changed_columns)"""
    return (
        changes.selectExpr("order_id", events_expr)
        .filter("happened")
        .select("export_date", "order_id", "change_type", "changed_columns")
    )


def is_new_export(snapshot: Snapshot, table: str, export_date: date) -> bool:
    """Return whether ``export_date`` is later than every export already merged into the history table.

    An already merged export is skipped silently. A late-arriving export can no longer be merged,
    so it is skipped with a warning.
    """
    merged_dates = snapshot.marks.get(table, [])
    if (
        merged_dates
        and str(export_date) < merged_dates[-1]
        and str(export_date) not in merged_dates
    ):
        log.warning(
            "The export of %s is left out of %s, which has already reached %s",
            export_date,
            table,
            merged_dates[-1],
        )
    return not merged_dates or str(export_date) > merged_dates[-1]


def mark_export_merged(txn: Draft, table: str, export_date: date) -> None:
    """Record that the export for ``export_date`` has been merged into the history table."""
    txn.mark(table, [*txn.marks.get(table, []), str(export_date)])


def merge_export(warehouse: Warehouse, export_date: date, records: DataFrame) -> None:
    """Merge one export into the SCD Type 2 order history, closing and opening validity periods.

    Exports must be merged in chronological order; see :func:`is_new_export`.
    """
    if not is_new_export(warehouse.snapshot(), ORDER_HISTORY_TABLE, export_date):
        return
    with warehouse.draft() as txn:
        open_periods = read_order_history(warehouse).filter("valid_to IS NULL")
        new_states = get_latest_records(records, list(_TRACKED_COLUMNS)).select(
            "order_id",
            F.struct(
                *[blank_to_null(name).alias(name) for name in _TRACKED_COLUMNS]
            ).alias("new"),
        )
        closed_row = f"valid_from, DATE'{export_date}', old"
        opened_row = f"DATE'{export_date}', date(NULL), new"
        updates = (
            open_periods.select(
                "order_id", "valid_from", F.struct(*_TRACKED_COLUMNS).alias("old")
            )
            .join(new_states, "order_id", "full")
            .filter("NOT old <=> new")
            .selectExpr(
                "order_id",
                f"stack(2, {closed_row}, {opened_row}) AS (valid_from, valid_to, state)",
            )
            .filter("state IS NOT NULL")
            .select("order_id", "valid_from", "valid_to", "state.*")
        )
        txn.upsert(ORDER_HISTORY_TABLE, updates, ["order_id", "valid_from"])
        mark_export_merged(txn, ORDER_HISTORY_TABLE, export_date)


def read_order_history(warehouse: Warehouse) -> DataFrame:
    """Read all stored validity periods. The result is empty before the first merge."""
    return warehouse.snapshot().read_or_empty(ORDER_HISTORY_TABLE, _HISTORY_SCHEMA)


def order_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and return the SCD Type 2 history of each order's quantity, requested date and region."""
    warehouse = Warehouse(spark, warehouse_dir)
    archive = read_archive(spark, data_dir, ORDERS)
    for export_date in list_export_dates(archive):
        merge_export(
            warehouse, export_date, filter_export_by_date(archive, export_date)
        )
    return read_order_history(warehouse)
