"""The 55 data quality checks on the raw tables and models, and the reports built from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.feeds import CARRIERS, REGIONS, UNKNOWN_REGION
from tallydock.operators.checks import (
    WARN,
    Check,
    accepted_values,
    evaluate,
    get_failing_rows,
    get_failing_values,
    has_rows,
    never,
    not_null,
    unique,
)
from tallydock.operators.joins import COPIES_COLUMN, union_by_name
from tallydock.operators.linkage import MATCH_TYPES
from tallydock.plans.models.layers import (
    ALL_TABLES,
    RAW,
    Models,
    build_all_layers,
    read_raw_tables,
    build_staging_layer,
)
from tallydock.plans.models.marts import counted_unfulfilled_orders, fill_rate
from tallydock.plans.models.matching import read_order_linkage
from tallydock.session import map_parallel, scratch_table
from tallydock.sources.literals import create_local_df

log = logging.getLogger(__name__)

# Non-nullable columns, by table.
_NOT_NULL_COLUMNS = {
    "raw_orders": "order_id customer_code product_code ordered_qty order_date",
    "raw_fulfillment": "fulfillment_id sku shipped_qty",
    "stg_orders": "order_id customer_code product_code canonical_sku ordered_qty order_date region",
    "stg_fulfillment": "fulfillment_id raw_sku canonical_sku shipped_qty ship_date",
    "order_match_map": "match_type",
    "orders_fulfillment_joined": "match_type fill_qty",
    "mart_fill_rate": "fill_rate_id product_code region total_ordered_qty total_shipped_qty fill_rate_pct",
    "mart_unfulfilled_orders": "order_id qty_at_risk customer_code product_code region",
    "mart_unmatched_fulfillments": "fulfillment_id sku shipped_qty volume_at_risk",
}

# Unique key column, by table.
_UNIQUE_KEYS = {
    "raw_orders": "order_id",
    "stg_orders": "order_id",
    "stg_fulfillment": "fulfillment_id",
    "mart_fill_rate": "fill_rate_id",
    "mart_unfulfilled_orders": "order_id",
    "mart_unmatched_fulfillments": "fulfillment_id",
}

CHECKS = (
    *[
        not_null(table, column)
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns.split()
    ],
    *[unique(table, key) for table, key in _UNIQUE_KEYS.items()],
    accepted_values("stg_orders", "region", (*REGIONS, UNKNOWN_REGION)),
    accepted_values("stg_fulfillment", "carrier", CARRIERS),
    accepted_values("order_match_map", "match_type", MATCH_TYPES),
    accepted_values("orders_fulfillment_joined", "match_type", MATCH_TYPES),
    never("mart_fill_rate", "fill_rate_pct", "< 0", "fill_rate_non_negative"),
    never("mart_fill_rate", "fill_rate_pct", "> 1", "fill_rate_threshold", WARN),
    never("mart_unfulfilled_orders", "qty_at_risk", "<= 0", "qty_at_risk_positive"),
    *[has_rows(table) for table in RAW],
    not_null("stg_orders", "order_id", "null_primary_key"),
    not_null("stg_fulfillment", "fulfillment_id", "null_primary_key"),
)

# Tables that share the same rows are checked in one job, so Spark can reuse their identical shuffles.
_PAIRED_TABLES = {
    "stg_orders": "raw_orders",
    "orders_fulfillment_joined": "order_match_map",
}


class CheckResult(NamedTuple):
    """The result of one check. The counts are ``None`` if it was skipped."""

    table_name: str
    column_name: str
    check_name: str
    severity: str
    observed: int | None = None
    failures: int | None = None
    status: str = "skipped"


@dataclass(frozen=True)
class CheckReport:
    """The results of a set of checks, with any table row counts that were collected."""

    outcomes: list[CheckResult] = field(default_factory=list)
    row_counts: dict[str, int] = field(default_factory=dict)

    def __add__(self, other: CheckReport) -> CheckReport:
        return CheckReport(
            self.outcomes + other.outcomes, self.row_counts | other.row_counts
        )

    def of(self, table: str) -> CheckReport:
        """Return a report containing only the check results for ``table``."""
        return CheckReport(
            [result for result in self.outcomes if result.table_name == table]
        )

    @property
    def failed_checks(self) -> int:
        return sum(result.status == "fail" for result in self.outcomes)

    @property
    def passed(self) -> bool:
        """True if no error-severity check failed."""
        return not self.failed_checks

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        schema = (
            "table_name string, column_name string, check_name string, severity string, "
            "observed bigint, failures bigint, status string"
        )
        return create_local_df(spark, self.outcomes, schema).drop("observed")


def run_checks(models: Models, checks: Sequence[Check] = CHECKS) -> CheckReport:
    """Run checks in parallel, with one job per table or table pair. Only one row per check is collected."""
    checks_by_job: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_job.setdefault(
            _PAIRED_TABLES.get(check.table, check.table), []
        ).append(check)

    def run_job(job_checks: list[Check]) -> list[CheckResult]:
        return [CheckResult(*row) for row in evaluate(models, job_checks).collect()]

    job_results = map_parallel(
        models[checks[0].table].sparkSession,
        run_job,
        checks_by_job.values(),
        at_once=len(checks_by_job),
    )
    return CheckReport([result for results in job_results for result in results])


def check_models(models: Models) -> CheckReport:
    """Run all checks defined for the given tables and collect their row counts."""
    model_checks = [check for check in CHECKS if check.table in models]
    row_count_checks = [
        check for check in map(has_rows, models) if check not in model_checks
    ]
    results = {
        result[:3]: result
        for result in run_checks(models, model_checks + row_count_checks).outcomes
    }
    row_counts = {name: results[name, "*", "row_count"].observed for name in models}
    return CheckReport(
        [results[check.table, check.column, check.name] for check in model_checks],
        row_counts,
    )


def check_unmaterialized_model(model: str, df: DataFrame) -> CheckReport:
    """Materialize a model's checked columns and run :func:`check_models` on them.

    This stops the uniqueness check from recomputing an expensive model.
    """
    checked_columns = {
        COPIES_COLUMN,
        *[check.column for check in CHECKS if check.table == model],
    }
    return check_models(
        {
            model: scratch_table(
                df.select([name for name in df.columns if name in checked_columns])
            )
        }
    )


def log_report(report: CheckReport) -> None:
    """Log each failure or warning at its severity, followed by the overall status."""
    levels = {"fail": logging.ERROR, "warn": logging.WARNING}
    for table, column, check, _, _, failures, status in report.outcomes:
        if status in levels:
            log.log(
                levels[status],
                "%s.%s: %s has %d failures",
                table,
                column,
                check,
                failures,
            )
    log.log(
        logging.INFO if report.passed else logging.ERROR,
        "Checks %s",
        "passed" if report.passed else "failed",
    )


def _get_checks_by_name(*names: str) -> list[Check]:
    return [check for check in CHECKS if check.name in names]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity and result of all 55 checks, and log the overall status."""
    report = run_checks(build_all_layers(read_raw_tables(spark, data_dir)))
    log_report(report)
    return report.table(spark)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for the 38 non-nullable columns."""
    checks = [*_get_checks_by_name("not_null"), *map(has_rows, ALL_TABLES)]
    counts = evaluate(
        build_all_layers(read_raw_tables(spark, data_dir)), checks
    ).selectExpr(
        "table_name",
        "column_name",
        "max(if(check_name = 'row_count', observed, 0)) OVER (PARTITION BY table_name) AS row_count",
        "observed AS null_count",
    )
    return counts.filter("column_name != '*'")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values found in unique key columns."""
    duplicates = get_failing_values(
        build_all_layers(read_raw_tables(spark, data_dir)),
        _get_checks_by_name("unique"),
    )
    return duplicates.withColumnRenamed("value", "key_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, carriers and match types that are not accepted values."""
    invalid_values = get_failing_values(
        build_all_layers(read_raw_tables(spark, data_dir)),
        _get_checks_by_name("accepted_values"),
    )
    return invalid_values.withColumnRenamed("value", "bad_value")


def check_mart_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows with an out-of-range fill rate or a non-positive quantity at risk."""
    linkage = read_order_linkage(spark, data_dir)
    models = {
        "mart_fill_rate": fill_rate(linkage),
        "mart_unfulfilled_orders": counted_unfulfilled_orders(linkage),
    }
    range_checks = {
        "mart_fill_rate": _get_checks_by_name(
            "fill_rate_non_negative", "fill_rate_threshold"
        ),
        "mart_unfulfilled_orders": _get_checks_by_name("qty_at_risk_positive"),
    }
    return union_by_name(
        *[
            get_failing_rows(models[mart], checks, _UNIQUE_KEYS[mart])
            for mart, checks in range_checks.items()
        ]
    )


def check_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both raw tables are non-empty and neither staging primary key contains nulls."""
    raw = read_raw_tables(spark, data_dir)
    return evaluate(
        raw | build_staging_layer(raw),
        _get_checks_by_name("row_count", "null_primary_key"),
    ).select(
        "table_name",
        "check_name",
        "column_name",
        "observed",
        F.expr("failures = 0 AS passed"),
        "severity",
    )
