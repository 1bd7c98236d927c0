"""Build and store the models, with or without quality checks between layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import FEEDS
from tallydock.operators.joins import union_by_name
from tallydock.plans.ingest.loads import load_feed, loaded_export_date, note_export_date
from tallydock.plans.models.layers import (
    ALL_TABLES,
    MARTS,
    STAGING,
    Models,
    build_intermediate_layer,
    build_shared_linkage,
    build_mart_layer,
    get_raw_versions,
    read_raw_tables,
    build_scratch_staging_layer,
    build_staging_layer,
    read_stored_raw_tables,
    get_stored_raw_versions,
)
from tallydock.plans.models.publishing import (
    PUBLISHED_TABLE_NAMES,
    record_source_versions,
    store_models,
)
from tallydock.plans.quality.suite import (
    CHECKS,
    CheckResult,
    CheckReport,
    check_models,
    check_unmaterialized_model,
    log_report,
)
from tallydock.session import (
    map_parallel,
    new_scratch_path,
    scratch_scope,
    run_parallel,
)
from tallydock.sources.literals import create_local_df
from tallydock.sources.tables import read_daily_exports
from tallydock.sources.warehouse import Draft, Snapshot, Warehouse

CHECK_RESULTS = "audit.check_results"

_SERVING_DATE_KEY = "serving_date"


def serving_date(snapshot: Snapshot) -> date | None:
    """Return the export date of the published models, or ``None`` if they weren't built from a single date."""
    ordinal = snapshot.marks.get(_SERVING_DATE_KEY)
    return date.fromordinal(ordinal) if ordinal else None


def build_models(txn: Draft, raw: Models, raw_versions: Sequence[str | None]) -> Models:
    """Write the staging models and marts in the transaction without running checks. Return all nine tables.

    ``raw_versions`` holds the versions of the two ``raw`` tables.
    """
    staged = store_models(txn, build_staging_layer(raw))
    linkage = build_shared_linkage(staged)
    record_source_versions(txn, raw_versions)
    txn.mark(_SERVING_DATE_KEY, None)
    return (
        raw
        | staged
        | build_intermediate_layer(linkage)
        | store_models(txn, build_mart_layer(linkage))
    )


def build_and_check(txn: Draft) -> CheckReport:
    """Build all models from the transaction's raw tables and run all 55 checks, even if some fail.

    The transaction always keeps the check results, and the five published models only if no error-severity check failed.
    """
    spark = txn.spark
    raw = read_stored_raw_tables(txn)
    with scratch_scope(spark):
        staged = build_staging_layer(raw)
        # Check the raw and staged orders together so they are grouped by order ID only once.
        initial_report = check_models(raw | {"stg_orders": staged["stg_orders"]})
        staged = (
            store_models(txn, staged)
            if initial_report.passed
            else build_scratch_staging_layer(raw)
        )
        linkage = build_shared_linkage(staged)
        shipments = {"stg_fulfillment": staged["stg_fulfillment"]}
        report, intermediate = run_parallel(
            spark,
            lambda: initial_report + check_models(shipments),
            lambda: build_intermediate_layer(linkage),
        )

        def check_marts() -> CheckReport:
            if report.passed:
                return check_models(store_models(txn, build_mart_layer(linkage)))
            # These marts can't be published, so use counts to avoid row fan-out from duplicate order IDs.
            marts = build_mart_layer(linkage, counted=True)
            return sum(
                map_parallel(
                    spark,
                    lambda mart: check_unmaterialized_model(mart, marts[mart]),
                    marts,
                ),
                CheckReport(),
            )

        report = sum(
            run_parallel(spark, lambda: check_models(intermediate), check_marts), report
        )
    store_report(txn, report)
    if report.passed:
        record_source_versions(txn, get_stored_raw_versions(txn))
        export_date, other_export_date = (
            loaded_export_date(txn, feed) for feed in FEEDS
        )
        txn.mark(
            _SERVING_DATE_KEY,
            (
                export_date.toordinal()
                if export_date and export_date == other_export_date
                else None
            ),
        )
    else:
        txn.withdraw(*PUBLISHED_TABLE_NAMES.values())
    return report


def build_stored_tables(warehouse: Warehouse) -> CheckReport:
    """Build, check and publish models from the loaded raw tables. Keep the previous models if a check fails."""
    with warehouse.draft() as txn:
        return build_and_check(txn)


def build_layer_by_layer(txn: Draft) -> CheckReport:
    """Check each table before building its dependents, and skip everything downstream of a failure.

    The transaction keeps only the models that pass, along with all check results. A skipped
    table has no row count in the report.
    """
    reports = []

    def check_and_filter(models: Models) -> Models:
        if models:
            reports.append(check_models(models))
        return {name: df for name, df in models.items() if reports[-1].of(name).passed}

    valid_models = check_and_filter(
        store_models(
            txn, build_staging_layer(check_and_filter(read_stored_raw_tables(txn)))
        )
    )
    if len(valid_models) == len(STAGING):
        with scratch_scope(txn.spark):
            linkage = build_shared_linkage(valid_models)
            if all(
                check_and_filter({name: df})
                for name, df in build_intermediate_layer(linkage).items()
            ):
                valid_models |= check_and_filter(
                    store_models(txn, build_mart_layer(linkage))
                )
    txn.withdraw(
        *[
            table
            for model, table in PUBLISHED_TABLE_NAMES.items()
            if model not in valid_models
        ]
    )

    report = sum(reports, CheckReport())
    skipped = [check for check in CHECKS if check.table not in report.row_counts]
    report += CheckReport(
        [
            CheckResult(check.table, check.column, check.name, check.severity)
            for check in skipped
        ]
    )
    store_report(txn, report)
    return report


def store_report(txn: Draft, report: CheckReport) -> None:
    """Log the check results and write them to ``audit.check_results``."""
    log_report(report)
    txn.replace(CHECK_RESULTS, report.table(txn.spark).coalesce(1))


def publish_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish both staging models and the three marts. Return each view's row and column counts."""
    with scratch_scope(spark), Warehouse(spark, warehouse_dir).draft() as txn:
        build_models(
            txn, read_raw_tables(spark, data_dir), get_raw_versions(spark, data_dir)
        )

    def describe_view(name: str) -> DataFrame:
        view = spark.table(name)
        schema_name, view_name = name.split(".")
        return view.agg(
            F.lit(view_name).alias("view_name"),
            F.lit(schema_name).alias("schema_name"),
            F.count("*").alias("row_count"),
            F.lit(len(view.columns)).alias("column_count"),
        )

    return union_by_name(
        *map_parallel(spark, describe_view, PUBLISHED_TABLE_NAMES.values())
    )


def build_with_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the checked build for each archived date that loads successfully, and return each table's status.

    Each date uses a separate warehouse in a directory named after the date. None is registered in the catalog.
    """
    exports = read_daily_exports(spark, data_dir)
    base_dir = warehouse_dir or new_scratch_path(spark, "builds")

    def summarize_table(report: CheckReport, table: str) -> tuple:
        if table not in report.row_counts:
            return "skipped", None, None
        table_report = report.of(table)
        return (
            "passed" if table_report.passed else "failed",
            table_report.failed_checks,
            report.row_counts[table],
        )

    def build_for_date(export_date: date) -> list[tuple]:
        with Warehouse(
            spark, f"{base_dir}/{export_date}"
        ).draft().abandoned_on_error() as txn:
            loads = (load_feed(txn, feed, exports[export_date][feed]) for feed in FEEDS)
            report = (
                build_layer_by_layer(txn)
                if all(load.accepted for load in loads)
                else None
            )
        txn.commit()
        return (
            [
                (export_date, table, *summarize_table(report, table))
                for table in ALL_TABLES
            ]
            if report
            else []
        )

    build_results = map_parallel(spark, build_for_date, exports)
    return create_local_df(
        spark,
        [row for rows in build_results for row in rows],
        "export_date date, table_name string, status string, failed_checks bigint, row_count bigint",
    )


def build_loaded_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build from the latest valid exports, then from the raw tables. Return check totals and row counts per build.

    Both builds run :func:`build_stored_tables` on the same warehouse, so the second shows whether the raw
    tables may replace what the first published.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = read_raw_tables(spark, data_dir)

    def overwrite_raw_tables(tables: Sequence[DataFrame]) -> None:
        with warehouse.draft() as txn:
            map_parallel(
                spark,
                lambda pair: txn.replace(pair[0].table, pair[1]),
                zip(FEEDS, tables),
            )
            for feed in FEEDS:
                note_export_date(txn, feed, None)

    def run_build(build_no: int) -> list[tuple]:
        report = build_stored_tables(warehouse)
        snapshot = warehouse.snapshot()
        served_counts = {
            mart: spark.table(PUBLISHED_TABLE_NAMES[mart]).count()
            for mart in MARTS
            if PUBLISHED_TABLE_NAMES[mart] in snapshot
        }

        def summarize_checks(table_report: CheckReport) -> tuple[int, int, int]:
            return (
                len(table_report.outcomes),
                table_report.failed_checks,
                sum(result.failures for result in table_report.outcomes),
            )

        return [
            (
                build_no,
                table,
                report.row_counts[table],
                *summarize_checks(report.of(table)),
                report.passed,
                served_counts.get(table),
            )
            for table in ALL_TABLES
        ]

    if not _load_latest_valid_exports(warehouse, data_dir):
        overwrite_raw_tables([df.limit(0) for df in raw.values()])
    first_build = run_build(1)
    overwrite_raw_tables(list(raw.values()))
    return create_local_df(
        spark,
        first_build + run_build(2),
        "build_no int, table_name string, row_count bigint, checks_run bigint, failed_checks bigint, "
        "failures bigint, published boolean, served_rows bigint",
    )


def _load_latest_valid_exports(warehouse: Warehouse, data_dir: str) -> bool:
    """Load the latest archived date that a daily run would publish. Return ``False`` if there is none."""
    for export_date, exports in reversed(
        read_daily_exports(warehouse.spark, data_dir).items()
    ):
        with warehouse.draft() as txn:
            loads = map_parallel(
                warehouse.spark, lambda pair: load_feed(txn, *pair), exports.items()
            )
            # Successfully loaded records can only fail raw and staging checks.
            if all(load.accepted for load in loads):
                raw = read_stored_raw_tables(txn)
                if check_models(raw | build_staging_layer(raw)).passed:
                    for feed in FEEDS:
                        note_export_date(txn, feed, export_date)
                    return True
            txn.withdraw(*[feed.table for feed in FEEDS])
    return False
