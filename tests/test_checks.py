"""Tests that each check type detects failures and that only error-severity checks fail the report."""

from collections import Counter

import pytest

from tallydock.operators.checks import (
    WARN,
    accepted_values,
    get_failing_rows,
    get_failing_values,
    has_rows,
    never,
    not_null,
    unique,
)
from tallydock.plans.quality.suite import CHECKS, run_checks
from tallydock.sources.literals import create_local_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "o'ok", 0.5, 1),
        (2, "bad", 1.5, 2),
        (3, "bad", -0.5, 1),
        (3, "Bad", 1.0, 1),
        (None, None, None, 3),
    ]
    lots_df = create_local_df(
        spark, rows, "id int, label string, rate double, copies bigint"
    )
    return {"lots": lots_df, "nothing": lots_df.limit(0)}


def test_failures_are_counted_by_row_or_by_value(tables):
    expected = {
        not_null("lots", "id"): (3, "fail"),
        unique("lots", "id"): (2, "fail"),
        accepted_values("lots", "label", ["o'ok"]): (2, "fail"),
        accepted_values("lots", "id", ["1", "2"], where="rate > 1"): (0, "pass"),
        never("lots", "rate", "< 0", "negative"): (1, "fail"),
        never("lots", "rate", "> 1", "too_high", WARN): (2, "warn"),
        has_rows("lots"): (0, "pass"),
        has_rows("nothing"): (1, "fail"),
        not_null("nothing", "id"): (0, "pass"),
    }
    actual = {
        outcome[:3]: outcome[-2:]
        for outcome in run_checks(tables, list(expected)).outcomes
    }
    assert actual == {
        (check.table, check.column, check.name): result
        for check, result in expected.items()
    }


def test_failing_values_and_rows_are_listed(tables):
    values_df = get_failing_values(
        tables,
        [unique("lots", "id"), accepted_values("lots", "label", ["o'ok", "bad"])],
    )
    assert_rows(
        values_df.drop("table_name"),
        [("id", "2", 2), ("id", "3", 2), ("label", "Bad", 1)],
    )
    rows_df = get_failing_rows(
        tables["lots"], [never("lots", "rate", "> 1", "too_high")], "id"
    )
    assert_rows(rows_df.select("row_key", "bad_value"), [("2", 1.5)] * 2)


@pytest.mark.parametrize(("rate", "passed"), [(1.5, True), (-0.1, False)])
def test_fill_rate_warns_above_one_and_fails_below_zero(spark, rate, passed):
    mart_df = create_local_df(spark, [[rate]], "fill_rate_pct double")
    report = run_checks(
        {"mart_fill_rate": mart_df},
        [check for check in CHECKS if check.column == "fill_rate_pct"],
    )
    assert sum(outcome.failures for outcome in report.outcomes) == 1
    assert report.passed == passed


def test_suite_has_55_distinct_checks():
    assert len(set(CHECKS)) == 55
    assert Counter(check.name for check in CHECKS) >= Counter(
        not_null=38, unique=6, accepted_values=4
    )
