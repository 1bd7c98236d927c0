"""Tests that month-end metrics and exception cases match an independent reconciliation of each snapshot."""

import itertools
import random
from datetime import date

import pyarrow.compute as pc
import pytest

from tallydock.plans.changes.exceptions import track_exceptions
from tallydock.plans.changes.month_ends import backfill_month_ends
from tests.support import (
    to_export_record,
    assert_rows,
    get_fixture_dir,
    order,
    run_sql,
    shipment,
    fetch_sql_rows,
    read_typed_exports,
    write_tables,
)

METRICS_SQL = """
    SELECT count(DISTINCT fulfillment_id) FILTER (match_type = 'direct'),
           count(DISTINCT fulfillment_id) FILTER (match_type = 'inferred'),
           count(*) FILTER (order_id IS NULL), count(DISTINCT order_id) FILTER (fulfillment_id IS NULL),
           sum(ordered_qty) FILTER (fulfillment_id IS NOT NULL), sum(shipped_qty) FILTER (order_id IS NOT NULL),
           sum(ordered_qty) FILTER (fulfillment_id IS NULL), sum(shipped_qty) FILTER (order_id IS NULL)
    FROM {{orders_fulfillment_joined}}"""
OUTCOMES_SQL = """
    SELECT 'unmatched_order', order_id::VARCHAR, match_type, max(ordered_qty)
    FROM {{orders_fulfillment_joined}} WHERE order_id IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'unmatched_fulfillment', fulfillment_id, match_type, shipped_qty FROM {{linked_shipments}}"""


@pytest.fixture(scope="module")
def shifting_dir(tmp_path_factory):
    """Write tables with duplicate order IDs and few orders per SKU, so inferred links change over time."""
    rng = random.Random(1)

    def generate_fields() -> tuple[str, int, str]:
        return (
            f"P{rng.randrange(40)}",
            rng.randrange(-1, 9),
            f"2025-{rng.choice([1, 2, 3, 5, 6, 99])}-28",
        )

    orders, shipments = [], []
    for i in range(150):
        sku, quantity, day = generate_fields()
        orders.append(
            order(2**63 - 1 - rng.randrange(70), sku, quantity, order_date=day)
        )
        sku, quantity, day = generate_fields()
        order_ref = rng.choice([None, 2**63 - 1 - rng.randrange(80)])
        shipments.append(shipment(i, order_ref, sku, quantity, ship_date=day))
    return write_tables(
        tmp_path_factory.mktemp("shifting"),
        raw_orders=orders,
        raw_fulfillment=shipments,
    )


@pytest.mark.parametrize(
    "tables", ["shifting_dir", "awkward_dir", "empty_dir", "sf0.001"]
)
def test_month_end_backfill_matches_point_in_time_reconciliation(
    request, spark, tables
):
    data_dir = (
        request.getfixturevalue(tables)
        if tables.endswith("_dir")
        else get_fixture_dir(tables)
    )
    sources = {
        "raw_orders": "SELECT *, last_day(parsed_order_date) AS month_end FROM {{parsed_orders}}",
        "raw_fulfillment": """SELECT *, last_day(parsed_date) AS month_end
                              FROM {{parsed_fulfillment}} WHERE version_rank = 1""",
    }
    sources = {name: run_sql(data_dir, sql) for name, sql in sources.items()}
    columns = {
        name: run_sql(data_dir, f"FROM {name} LIMIT 0").column_names for name in sources
    }
    expected = []
    for month_end in {
        day
        for table in sources.values()
        for day in table["month_end"].drop_null().to_pylist()
    }:
        as_of_filter = pc.field("month_end") <= month_end
        snapshot = {
            name: table.filter(as_of_filter).select(columns[name])
            for name, table in sources.items()
        }
        expected.append(
            (
                month_end,
                *[
                    int(metric or 0)
                    for metric in fetch_sql_rows(data_dir, METRICS_SQL, **snapshot)[0]
                ],
            )
        )
    assert_rows(backfill_month_ends(spark, data_dir), expected)


def test_exception_cases_span_consecutive_unmatched_runs(spark, data_dir):
    export_dates = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT export_date FROM {{load_sources}} WHERE status = 'loaded' ORDER BY 1",
    )
    runs = {
        day: {
            row[:2]: row[2:]
            for row in fetch_sql_rows(
                data_dir, OUTCOMES_SQL, **read_typed_exports(data_dir, day)
            )
        }
        for (day,) in export_dates
    }

    expected = []
    for key in set().union(*runs.values()):
        states = [
            (day, *outcomes.get(key, ("removed", None)))
            for day, outcomes in runs.items()
        ] + [(None, None)]
        intervals = [
            list(group)
            for _, group in itertools.groupby(states, lambda state: state[1] == key[0])
        ]
        for interval, next_interval in itertools.pairwise(intervals):
            if interval[0][1] == key[0]:
                expected.append(
                    (*key, interval[0][0], *next_interval[0][:2], interval[-1][2])
                )
    assert_rows(track_exceptions(spark, data_dir), expected)


def test_exception_tracking_reopens_cases_and_is_idempotent(spark, warehouse, tmp_path):
    days = [date(2026, 1, day) for day in range(1, 6)]
    orders = [
        [order(1), order(2, "B")],
        [order(1, ordered_qty=7)],
        [order("bad")],
        [order(1), order(3)],
        [order(1)],
    ]
    shipments = [
        [shipment(1, 3)],
        [shipment(1, 3)],
        [],
        [shipment(1, 3), shipment(2)],
        [],
    ]

    def build_archive(exports):
        records = [
            to_export_record(record) | {"export_date": day}
            for day, export in zip(days, exports)
            for record in export
        ]
        return [record | {"row_id": row_id} for row_id, record in enumerate(records)]

    data_dir = write_tables(
        tmp_path / "in",
        order_export=build_archive(orders),
        fulfillment_export=build_archive(shipments),
    )
    expected = [
        ("unmatched_order", "1", days[0], days[3], "inferred", 7),
        ("unmatched_order", "1", days[4], None, None, 10),
        ("unmatched_order", "2", days[0], days[1], "removed", 10),
        ("unmatched_fulfillment", "F-0001", days[0], days[3], "direct", 10),
    ]
    for _ in range(2):
        assert_rows(track_exceptions(spark, data_dir, warehouse.location), expected)
