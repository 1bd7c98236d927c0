"""Test each report and audit on a few synthetic edge-case rows against hand-calculated results.

Unless overridden, an order is 10 units of A-1 for C-1 in the WEST region on 1 January 2025, and a
shipment is 10 units of A1 by UPS on Sunday, 5 January.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tallydock.plans.changes import month_ends
from tallydock.plans.ingest import violations
from tallydock.plans.masterdata import products
from tallydock.plans.quality import feed_audits, match_audits
from tallydock.plans.reports import orders, recalls, shipments
from tests.support import assert_rows, make_late_arrival, order, shipment, write_tables

JAN_1, JAN_5, JAN_6, FEB_1, APR_1 = (
    date(2025, *month_day) for month_day in ((1, 1), (1, 5), (1, 6), (2, 1), (4, 1))
)


def days_before_2026(days: int) -> str:
    return str(date(2026, 1, 1) - timedelta(days))


def case(
    expected: list[tuple], raw_orders=(), raw_fulfillment=(), **tables
) -> tuple[dict, list[tuple]]:
    return {
        "raw_orders": raw_orders,
        "raw_fulfillment": raw_fulfillment,
        **tables,
    }, expected


SAMPLED_IDS = sorted(
    (f"F-{i:04d}" for i in range(26)),
    key=lambda fid: hashlib.md5(fid.encode()).digest(),
)[:25]

CASES = {
    orders.order_fill_status: case(
        [
            (
                1,
                "C-1",
                "A1",
                "WEST",
                JAN_1,
                None,
                10,
                2,
                10,
                0,
                10,
                JAN_5,
                JAN_5,
                "complete",
            ),
            (
                1,
                "C-1",
                "A1",
                "WEST",
                JAN_1,
                None,
                11,
                2,
                10,
                1,
                10,
                JAN_5,
                JAN_5,
                "partial",
            ),
            (
                2,
                "C-1",
                "B",
                "UNKNOWN",
                JAN_1,
                None,
                9,
                1,
                10,
                0,
                9,
                JAN_5,
                JAN_5,
                "overfilled",
            ),
            (
                3,
                "C-1",
                "C",
                "WEST",
                JAN_1,
                None,
                -2,
                0,
                0,
                0,
                -2,
                None,
                None,
                "unfulfilled",
            ),
        ],
        [
            order(1),
            order(1, ordered_qty=11),
            order(2, "B", 9, region=None),
            order(3, "C", -2),
        ],
        [
            shipment(1, 1, shipped_qty=4),
            shipment(2, 1, shipped_qty=6, ship_date="soon"),
            shipment(3, sku="B"),
        ],
    ),
    orders.fill_rate_all_orders: case(
        [
            ("product_region", "A1", "WEST", 2, 20, 15, 0.75, 0.75),
            ("product_region", "A1", "UNKNOWN", 1, 10, 0, 0.0, None),
            ("region", None, "WEST", 2, 20, 15, 0.75, 0.75),
            ("region", None, "UNKNOWN", 1, 10, 0, 0.0, None),
            ("product", "A1", None, 3, 30, 15, 0.5, 0.75),
            ("total", None, None, 3, 30, 15, 0.5, 0.75),
        ],
        [order(1), order(2), order(3, region=None), order(4, "B", 0)],
        [shipment(1, 1, shipped_qty=30), shipment(2, 2, shipped_qty=5)],
    ),
    orders.fill_rate_by_home_region: case(
        [("SOUTH", 2, 1, 20, 10, 0.5), ("UNKNOWN", 1, 0, 10, 0, 0.0)],
        [
            order(1, region="SOUTH"),
            order(2, region=None),
            order(3, region=None, customer_code="C-2"),
        ],
        [shipment(1, 2)],
    ),
    orders.fill_rate_monthly_trend: case(
        [("A1", JAN_1, 10, 10, 1.0, None, 1.0), ("A1", FEB_1, 10, 5, 0.5, 1.0, 0.75)]
        + [("A1", APR_1, 10, 0, 0.0, None, 0.25)],
        [
            order(i, order_date=day)
            for i, day in enumerate(["1/31/2025", "2025-2-1", "4/30/2025", "never"])
        ],
        [shipment(1, 0), shipment(2, 1, shipped_qty=5)],
    ),
    orders.backlog_aging: case(
        [
            ("WEST", "no_date", 1, 10, 0, 10),
            ("WEST", "not_due", 1, 10, 0, 10),
            ("WEST", "1-7", 2, 10, 6, 16),
        ]
        + [
            ("WEST", "8-30", 2, 20, 0, 20),
            ("WEST", "31-90", 2, 20, 0, 20),
            ("WEST", "over_90", 1, 10, 0, 10),
        ],
        [
            order(-1),
            *[
                order(age, requested_ship_date=days_before_2026(age))
                for age in (0, 1, 7, 8, 30, 31, 90, 91)
            ],
        ],
        [shipment(1, 7, shipped_qty=4)],
    ),
    orders.top_products_at_risk: case(
        [
            ("WEST", 1, "Z", 10, 2, 0.5),
            *[("WEST", i + 2, f"P{i}", 1, 1, 0.05) for i in range(9)],
        ],
        [
            order(20, "Z", 5),
            order(21, "Z", 5),
            *[order(i, f"P{i}", 1) for i in range(10)],
        ],
    ),
    orders.customer_scorecard: case(
        [("C-1", 4, 1, 10, 0.75, 4, 1, 0.25), ("c-1", 1, 1, 10, 0.0, 0, 0, None)],
        [
            *[order(i, requested_ship_date="1/5/2025") for i in range(4)],
            order(9, customer_code="c-1"),
        ],
        [
            shipment(1, 1),
            shipment(2, 2, ship_date="2025-01-06"),
            shipment(3, 3, ship_date="soon"),
        ],
    ),
    shipments.daily_backlog: case(
        [("A1", JAN_1, 20, 3, 17), ("A1", JAN_5, 0, 25, -8)],
        [order(1), order(1), order(2, order_date="never")],
        [
            shipment(1, 9, shipped_qty=3, ship_date="2025-01-01"),
            shipment(2, shipped_qty=25),
            shipment(2),
        ],
    ),
    shipments.carrier_confirmation_rates: case(
        [("UPS", JAN_1, 2, 20, 1, 1, 0, 0.5, 1), (None, None, 1, 10, 0, 0, 1, 0.0, 0)],
        [],
        [
            shipment(1, delivery_confirmed=True),
            shipment(2, delivery_confirmed=False),
            shipment(2),
        ]
        + [shipment(3, carrier=None, ship_date="soon")],
    ),
    shipments.weekly_match_rate: case(
        [
            (date(2024, 12, 30), 2, 1, 0, 1, 0, 10, 0.5),
            (JAN_6, 1, 0, 1, 0, 1, 0, 1.0),
            (None, 1, 0, 0, 1, 1, 10, 0.0),
        ],
        [order(1), order(1), order(2)],
        [shipment(1, 1), shipment(2, 9), shipment(3, "none", ship_date="2025-01-06")]
        + [shipment(4, sku="B", ship_date="soon")],
    ),
    recalls.recall_trace: case(
        [
            ("B", "C-1", 2, 14, 10, 1, JAN_5, JAN_6),
            ("A1", None, 1, 10, 0, 1, None, None),
        ],
        [order(1), order(2), order(2, customer_code="C-2")],
        [
            shipment(1, 1, "B", account_id="X", delivery_confirmed=True),
            shipment(3, 2, ship_date="soon"),
        ]
        + [shipment(2, None, "B", 4, account_id="X", ship_date="2025-01-06")],
    ),
    month_ends.backfill_month_ends: case(
        [
            (date(2025, 1, 31), 0, 1, 1, 0, 10, 4, 0, 10),
            (date(2025, 3, 31), 1, 0, 1, 2, 10, 10, 20, 4),
        ],
        [
            order(1),
            order(2, order_date="3/1/2025"),
            order(3, order_date="3/31/2025"),
            order(4, order_date="never"),
        ],
        [shipment(1, shipped_qty=4), shipment(2, 3)],
    ),
    feed_audits.unreadable_values: case(
        [
            ("raw_orders", "order_date", "2/30/2025", 1, "error"),
            ("raw_orders", "requested_ship_date", "", 1, "warn"),
        ]
        + [
            ("raw_fulfillment", "order_ref", "1.0", 2, "warn"),
            ("raw_fulfillment", "ship_date", "1/5/25", 1, "error"),
        ],
        [
            order(1, order_date="2/30/2025", requested_ship_date=""),
            order(2, order_date="2/29/2024"),
        ],
        [shipment(1, "1.0"), shipment(1, "1.0", ship_date="1/5/25"), shipment(2)],
    ),
    feed_audits.superseded_fulfillments: case(
        [
            ("F-0001", 2, 1, 10, 10, ()),
            ("F-0002", 3, 2, 3, 20, ("notes", "ship_date", "shipped_qty")),
        ],
        [],
        [shipment(1), shipment(2)] * 2
        + [shipment(2, shipped_qty=3, ship_date="2025-1-1", notes="x"), shipment(3)],
    ),
    feed_audits.repeated_orders: case(
        [
            (1, 2, 1, "copies", ()),
            (2, 2, 2, "amended", ("product_code",)),
            (3, 2, 2, "reused", ("product_code",)),
        ],
        [
            order(1),
            order(1),
            order(2),
            order(2, "a1"),
            order(3),
            order(3, "B"),
            order(4),
        ],
    ),
    feed_audits.quantity_outliers: case(
        [("F-0041", "A1", 41, 2, 6)],
        [],
        [shipment(quantity, shipped_qty=quantity) for quantity in (0, 1, 2, 3, 40, 41)]
        + [
            shipment(100 + quantity, None, "B", quantity) for quantity in (1, 2, 3, 900)
        ],
    ),
    feed_audits.suspected_double_shipments: case(
        [
            ("F-0002", "F-0003", 9, "A1", 10, JAN_5, 3),
            ("F-0004", "F-0002", 9, "A1", 10, JAN_5, 0),
        ],
        [],
        [
            shipment(i, 9, ship_date=f"2025-01-0{day}")
            for i, day in enumerate([9, 5, 2, 5], 1)
        ]
        + [shipment(5), shipment(6), shipment(7, 9, shipped_qty=9)],
    ),
    feed_audits.late_arrival_profile: case(
        [
            ("orders", False, "early", 1, 0, -1),
            ("orders", True, "0-1", 1, 0, 1),
            ("orders", False, "2-7", 2, 1, 7),
        ]
        + [
            ("orders", False, "over_90", 1, 0, 91),
            ("fulfillment", False, "unknown", 1, 0, None),
        ],
        [order(1)],
        late_orders=[
            make_late_arrival(lag, order(lag, order_date=days_before_2026(lag)))
            for lag in (-1, 1, 2, 7, 7, 91)
        ],
        late_fulfillment=[make_late_arrival(1, shipment(1, ship_date="soon"))],
    ),
    match_audits.control_totals: case(
        [
            ("orders", "direct", 2, 20),
            ("orders", "inferred", 0, 0),
            ("orders", "unmatched_order", 1, -3),
        ]
        + [
            ("fulfillment", "direct", 1, 10),
            ("fulfillment", "inferred", 0, 0),
            ("fulfillment", "superseded", 1, 4),
        ]
        + [("fulfillment", "unmatched_fulfillment", 1, 10)],
        [order(1), order(1), order(2, ordered_qty=-3)],
        [shipment(1, 1), shipment(1, 2, shipped_qty=4), shipment(2, 9)],
    ),
    match_audits.overfilled_products: case(
        [("A1", "WEST", 20, 25, 5, 1.25, 1)],
        [order(1), order(2, "B"), order(3, "C", 0)],
        [
            shipment(1, 1, shipped_qty=15),
            shipment(2, 1),
            shipment(3, 2),
            shipment(4, 3),
        ],
    ),
    match_audits.direct_match_conflicts: case(
        [
            ("F-0002", 1, "A1", "B", True, False, True),
            ("F-0003", 1, "A1", "A1", False, True, False),
        ],
        [order(1)],
        [
            shipment(1, 1, "a-1", ship_date="2025-01-01"),
            shipment(2, 1, "B", 11, ship_date="soon"),
        ]
        + [shipment(3, 1, ship_date="2024-12-31")],
    ),
    match_audits.backorder_notes_check: case(
        [("F-0002", 1, 3, 3, True, True), ("F-0001", 1, 1, -7, False, False)],
        [order(1), order(1, ordered_qty=8)],
        [
            shipment(1, 1, ship_date="soon", notes="1 on backorder"),
            shipment(3, 1, "A1", 2, ship_date="2025-01-02"),
        ]
        + [
            shipment(
                2, 1, shipped_qty=5, notes="Partial: 3 ON BACKORDER, 9 on backorder"
            )
        ]
        + [
            shipment(4, 1, shipped_qty=0, notes="1234567890 on backorder"),
            shipment(5, 9, notes="2 on backorder"),
        ],
    ),
    match_audits.inference_backtest: case(
        [(JAN_1, 4, 1, 1, 2, 0.5)],
        [order(1), order(2, "B"), order(3, "C"), order(4, "D")],
        [shipment(1, 1), shipment(2, 2, "C"), shipment(3, 4, "D"), shipment(4, 4, "D")],
    ),
    match_audits.audit_sample: case(
        [(fid, "direct", JAN_1, 1, rank, 26) for rank, fid in enumerate(SAMPLED_IDS, 1)]
        + [("F-0099", "unmatched_fulfillment", None, None, 1, 1)],
        [order(1), order(1)],
        [*[shipment(i, 1) for i in range(26)], shipment(99, ship_date="soon")],
    ),
    products.product_substitutions: case(
        [
            ("A1", "A2", "substitute", 1, 10),
            ("A1", "A7", "typo", 2, 20),
            ("A1", "ZZ", "unknown", 1, 10),
        ],
        [order(1), order(2, "A-2"), order(2, "B")],
        [shipment(i, 1, sku) for i, sku in enumerate(["a-1", "A2", "A7", "A7", "ZZ"])]
        + [shipment(9, 2)],
    ),
    violations.export_size_changes: case(
        [("orders", JAN_1, 5, None, None, False), ("orders", JAN_5, 4, 5, -0.2, False)]
        + [("orders", JAN_6, 5, 4, 0.25, True)],
        order_export=[
            {"export_date": day} for day in [JAN_1] * 5 + [JAN_5] * 4 + [JAN_6] * 5
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run all selected cases concurrently, since a single query on so few rows can't saturate the cores."""

    def run_case(query, data_dir):
        tables, expected = CASES[query]
        assert_rows(query(spark, write_tables(data_dir, **tables)), expected)

    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_case, query, tmp_path_factory.mktemp("case"))
            for query in selected
        }


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(comparisons, query):
    comparisons[query].result()
