"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tallydock.plans.quality import profiles
from tallydock.plans.reports import orders
from tests.support import fetch_sql_rows, read_table_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_profile(spark, data_dir):
    tables = {
        name: read_table_rows(data_dir, name)
        for name in ("raw_orders", "raw_fulfillment")
    }
    profile = profiles.approx_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 19
    for table, column, row_count, null_count, estimate in profile:
        values = [row[column] for row in tables[table]]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_close(estimate, len(set(values) - {None}))


def test_dominant_values(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, "SELECT parsed_sku, account_id FROM {{parsed_fulfillment}}"
    )
    counts = Counter(
        pair
        for row in rows
        for pair in zip(("canonical_sku", "account_id"), row)
        if pair[1] is not None
    )
    actual = {
        row[:2]: row
        for row in profiles.approx_dominant_values(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        value for value, count in counts.items() if count >= 0.01 * len(rows)
    }
    for value, row in actual.items():
        assert (
            counts[value] >= 0.005 * len(rows) >= abs(row.row_estimate - counts[value])
        )
        assert row.total_rows == len(rows)


def test_customers_at_risk(spark, data_dir):
    exact_sql = """SELECT region, period, count(*), count(DISTINCT customer_code), count(DISTINCT canonical_sku)
               FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM {{order_fill_status}})
               WHERE shortfall_qty > 0 AND order_date IS NOT NULL GROUP BY 1, 2"""
    actual = orders.approx_customers_at_risk(spark, data_dir).collect()
    for row, expected in zip(
        sorted(actual), sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert is_close(row.customer_estimate, expected[3]) and is_close(
            row.product_estimate, expected[4]
        )


def test_lead_time_quantiles(spark, data_dir):
    exact_sql = """SELECT region, date_trunc('month', order_date)::DATE, list_sort(list(first_ship_date - order_date))
               FROM {{order_fill_status}} WHERE first_ship_date - order_date IS NOT NULL GROUP BY 1, 2"""
    actual = orders.approx_lead_time_quantiles(spark, data_dir).collect()
    for row, (region, month, days) in zip(
        sorted(actual), sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == (region, month, len(days))
        assert row.p50_days <= row.p90_days <= row.p99_days
        tolerance = 0.01 * len(days) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(days, estimate) + 1
            max_rank = bisect_right(days, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(days) <= max_rank + tolerance
            )
