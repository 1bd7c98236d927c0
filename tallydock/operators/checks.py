"""Declarative data quality checks.

All checks on a table share one aggregation, except uniqueness checks, which each group by their column.
If a table has a ``copies`` column, it is used as the row weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import COPIES_COLUMN, expand_copies, union_by_name
from tallydock.sources.literals import sql_text

ERROR = "error"
WARN = "warn"


class FailureUnit(str, Enum):
    """The unit in which a check counts failures."""

    ROWS = "rows"
    VALUES = "values"
    REPEATED_VALUES = "repeated_values"
    EMPTINESS = "emptiness"


@dataclass(frozen=True)
class Check:
    """An assertion about a column. ``selects`` is a SQL predicate for the rows the check observes."""

    table: str
    column: str
    name: str
    selects: str
    counts: FailureUnit = FailureUnit.ROWS
    severity: str = ERROR


def not_null(table: str, column: str, name: str = "not_null") -> Check:
    """Build a check that counts one failure per row where ``column`` is null."""
    return Check(table, column, name, f"`{column}` IS NULL")


def unique(table: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(
        table, column, "unique", f"`{column}` IS NOT NULL", FailureUnit.REPEATED_VALUES
    )


def accepted_values(
    table: str, column: str, values: Sequence[str], where: str = "true"
) -> Check:
    """Build a check that counts distinct values outside ``values`` in rows matching ``where``. Nulls pass."""
    predicate = f"({where}) AND `{column}` NOT IN ({', '.join(map(sql_text, values))})"
    return Check(table, column, "accepted_values", predicate, FailureUnit.VALUES)


def never(
    table: str, column: str, comparison: str, name: str, severity: str = ERROR
) -> Check:
    """Build a check that counts one failure per row matching a comparison such as ``"< 0"``."""
    return Check(table, column, name, f"`{column}` {comparison}", severity=severity)


def has_rows(table: str) -> Check:
    """Build a check that counts one failure if the table is empty."""
    return Check(table, "*", "row_count", "true", FailureUnit.EMPTINESS)


def evaluate(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, including checks that pass.

    Each row has ``table_name``, ``column_name``, ``check_name``, ``severity``, the number of
    rows ``observed`` by the check, its ``failures``, and a ``status`` of pass, warn or fail.
    """
    results, checks_by_table = [], {}
    for check in checks:
        if check.counts is FailureUnit.REPEATED_VALUES:
            result_sql = _check_result_sql(
                check, "sum(occurrences)", "count_if(occurrences > 1)"
            )
            results.append(
                _count_values(tables[check.table], check).selectExpr(
                    f"array({result_sql}) AS tallies"
                )
            )
        else:
            checks_by_table.setdefault(check.table, []).append(check)
    for table, table_checks in checks_by_table.items():
        result_sql = ", ".join(
            _row_check_result_sql(tables[table], check) for check in table_checks
        )
        results.append(tables[table].selectExpr(f"array({result_sql}) AS tallies"))
    status_sql = f"CASE WHEN failures = 0 THEN 'pass' WHEN severity = '{WARN}' THEN 'warn' ELSE 'fail' END AS status"
    return (
        union_by_name(*results)
        .selectExpr("inline(tallies)")
        .selectExpr("*", status_sql)
    )


def get_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each ``value`` that fails a uniqueness or accepted-values check, with its ``occurrences``."""

    def get_check_failures(check: Check) -> DataFrame:
        value_counts = _count_values(tables[check.table], check)
        return value_counts.filter(
            "true" if check.counts is FailureUnit.VALUES else "occurrences > 1"
        ).selectExpr(
            f"{sql_text(check.table)} AS table_name",
            f"{sql_text(check.column)} AS column_name",
            "string(value) AS value",
            "occurrences",
        )

    return union_by_name(*map(get_check_failures, checks))


def get_failing_rows(
    df: DataFrame, checks: Sequence[Check], key_column: str
) -> DataFrame:
    """Return the ``row_key`` and ``bad_value`` of every failing row for each range check on one table."""
    failure_exprs = [f"""if({check.selects},
               struct('{check.name}' AS check_name, '{check.severity}' AS severity,
                      '{check.table}' AS table_name, '{check.column}' AS column_name,
                      string(`{key_column}`) AS row_key, double(`{check.column}`) AS bad_value),
               NULL)""" for check in checks]
    results = df.selectExpr(
        f"inline(array({', '.join(failure_exprs)}))",
        f"{_row_weight_sql(df)} AS {COPIES_COLUMN}",
    )
    return expand_copies(results.filter("check_name IS NOT NULL"))


def _row_weight_sql(df: DataFrame) -> str:
    return COPIES_COLUMN if COPIES_COLUMN in df.columns else "1L"


def _count_values(df: DataFrame, check: Check) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` in the rows the check selects, preserving its data type."""
    grouped = df.filter(check.selects).groupBy(
        F.col(f"`{check.column}`").alias("value")
    )
    return grouped.agg(F.expr(f"sum({_row_weight_sql(df)}) AS occurrences"))


def _row_check_result_sql(df: DataFrame, check: Check) -> str:
    """Build the :func:`_check_result_sql` expression for a check that needs no grouping."""
    observed_sql = (
        f"sum(if({check.selects}, {COPIES_COLUMN}, 0))"
        if COPIES_COLUMN in df.columns
        else f"count_if({check.selects})"
    )
    failures_sql_by_unit = {
        FailureUnit.ROWS: observed_sql,
        FailureUnit.VALUES: f"count(DISTINCT if({check.selects}, `{check.column}`, NULL))",
        FailureUnit.EMPTINESS: "bigint(count(*) = 0)",
    }
    return _check_result_sql(check, observed_sql, failures_sql_by_unit[check.counts])


def _check_result_sql(check: Check, observed_sql: str, failures_sql: str) -> str:
    """Build a SQL struct with a check's metadata and its ``observed`` and ``failures`` aggregates."""
    return f"""struct({sql_text(check.table)} AS table_name, {sql_text(check.column)} AS column_name,
                      {sql_text(check.name)} AS check_name, {sql_text(check.severity)} AS severity,
                      coalesce({observed_sql}, 0) AS observed, coalesce({failures_sql}, 0) AS failures)"""
