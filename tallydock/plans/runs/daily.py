"""The daily run: load both exports, stage, match, check, and publish."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.operators.validation import Feed
from tallydock.plans.ingest.loads import (
    Export,
    Load,
    load_csv,
    load_feed,
    note_export_date,
)
from tallydock.plans.models.publishing import PUBLISHED_TABLE_NAMES
from tallydock.plans.quality.suite import CheckReport
from tallydock.plans.runs.builds import build_and_check, serving_date
from tallydock.session import imap_parallel
from tallydock.sources.literals import create_local_df
from tallydock.sources.tables import read_daily_exports, read_archive
from tallydock.sources.warehouse import Draft, Warehouse

PUBLISHED = "published"
CHECKS_FAILED = "checks_failed"


@dataclass(frozen=True)
class RunResult:
    """The result of one daily run, including the export date of the marts served afterwards."""

    export_date: date
    status: str
    loads: list[Load]
    report: CheckReport | None = None
    serving_date: date | None = None


def _prepare_daily_run(
    txn: Draft,
    export_date: date,
    exports: Mapping[Feed, Export],
    loader: Callable[[Draft, Feed, Export], Load],
) -> RunResult:
    """Process one date, stopping at a rejected export. The transaction retains only publishable changes."""
    loads = []
    for feed in FEEDS:
        loads.append(loader(txn, feed, exports[feed]))
        if not loads[-1].accepted:
            return RunResult(export_date, f"{feed.name}_rejected", loads)
        note_export_date(txn, feed, export_date)
    report = build_and_check(txn)
    return RunResult(
        export_date, PUBLISHED if report.passed else CHECKS_FAILED, loads, report
    )


def run_daily_loads(
    warehouse: Warehouse,
    exports: Mapping[date, Mapping[Feed, Export]],
    loader: Callable[[Draft, Feed, Export], Load] = load_feed,
) -> list[RunResult]:
    """Run the pipeline on each date's two exports, oldest first.

    A rejected export stops its run, and a failed error-severity check blocks publishing; either way
    the previous models stay available and later dates still run. No date reads another's tables, so
    dates are processed in parallel and committed in order. If a date raises an exception, it is
    re-raised after the other dates are committed.
    """

    def prepare(export_date: date) -> tuple[Draft, RunResult]:
        with warehouse.draft().abandoned_on_error() as txn:
            return txn, _prepare_daily_run(
                txn, export_date, exports[export_date], loader
            )

    warehouse.create_schemas("raw", "staging", "marts")
    warehouse.discard_unfinished()
    runs = []
    with warehouse.publishing_changes():
        for txn, run in imap_parallel(warehouse.spark, prepare, sorted(exports)):
            txn.commit()
            runs.append(replace(run, serving_date=serving_date(warehouse.snapshot())))
    return runs


def refresh_from_csv(
    warehouse: Warehouse, paths: Mapping[date, Mapping[Feed, str]]
) -> list[RunResult]:
    """Refresh the published marts from each date's two CSV exports. Reruns are idempotent."""
    return run_daily_loads(warehouse, paths, load_csv)


def read_published_fill_rate(warehouse: Warehouse) -> DataFrame:
    """Read the published fill-rate mart with its ``export_date``. The result is empty if no run has published."""
    snapshot = warehouse.snapshot()
    if serving_date(snapshot) is None:
        schema = (
            "export_date date, fill_rate_id string, product_code string, region string, "
            "total_ordered_qty bigint, total_shipped_qty bigint, fill_rate_pct double"
        )
        return create_local_df(warehouse.spark, [], schema)
    return snapshot.read(PUBLISHED_TABLE_NAMES["mart_fill_rate"]).select(
        F.lit(serving_date(snapshot)).alias("export_date"), "*"
    )


def daily_run_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the archived dates and return each run's record counts, status and serving date."""
    runs = run_daily_loads(
        Warehouse(spark, warehouse_dir), read_daily_exports(spark, data_dir)
    )
    run_log = create_local_df(
        spark,
        [(run.export_date, run.status, run.serving_date) for run in runs],
        "export_date date, status string, serving_date date",
    )
    for feed, column in (
        (ORDERS, "order_records"),
        (FULFILLMENT, "fulfillment_records"),
    ):
        record_counts = (
            read_archive(spark, data_dir, feed)
            .groupBy("export_date")
            .agg(F.count("*").alias(column))
        )
        run_log = run_log.join(record_counts, "export_date", "left").fillna(0, [column])
    return run_log.select(
        "export_date", "order_records", "fulfillment_records", "status", "serving_date"
    )
