"""Tests for the staging, matching and mart rules, each using a minimal dataset."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallydock.operators.linkage import MATCH_TYPES, Linkage
from tallydock.plans.models import marts, staging
from tallydock.plans.models.layers import build_shared_linkage
from tallydock.plans.models.matching import (
    join_details,
    build_match_map,
    orders_fulfillment_joined,
)
from tallydock.specification import load_specification
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_input_df,
    order,
    rows_of,
    shipment,
    write_tables,
)


@pytest.fixture
def link(spark):
    def build_linkage(orders, shipments):
        orders_df = make_input_df(spark, "raw_orders", orders)
        shipments_df = make_input_df(spark, "raw_fulfillment", shipments)
        return Linkage(
            staging.stage_orders(orders_df), staging.stage_fulfillment(shipments_df)
        )

    return build_linkage


CASES = {
    "a reference wins whatever the SKU": (
        [order(1)],
        [shipment(1, 1, sku="B1")],
        [(1, "F-0001", "direct")],
    ),
    "the only open order is inferred": (
        [order(1), order(2)],
        [shipment(1, 1), shipment(2, sku="a-1")],
        [(1, "F-0001", "direct"), (2, "F-0002", "inferred")],
    ),
    "several shipments may claim one order, also with a junk reference": (
        [order(1)],
        [shipment(1), shipment(2, "none")],
        [(1, "F-0001", "inferred"), (1, "F-0002", "inferred")],
    ),
    "two open orders are ambiguous": (
        [order(1), order(2)],
        [shipment(1)],
        [
            (1, None, "unmatched_order"),
            (2, None, "unmatched_order"),
            (None, "F-0001", "unmatched_fulfillment"),
        ],
    ),
    "a reference to a missing order is never inferred": (
        [order(1)],
        [shipment(1, 9)],
        [(1, None, "unmatched_order"), (None, "F-0001", "unmatched_fulfillment")],
    ),
    "a partly shipped order is closed": (
        [order(1)],
        [shipment(1, 1, shipped_qty=4), shipment(2)],
        [(1, "F-0001", "direct"), (None, "F-0002", "unmatched_fulfillment")],
    ),
    "a superseded row closes no order": (
        [order(1)],
        [shipment(1, 1), shipment(1, ship_date="2025-01-06")],
        [(1, "F-0001", "inferred")],
    ),
    "a repeated id pairs only its rows with the inferred SKU": (
        [order(1), order(1), order(1, "B-1")],
        [shipment(1)],
        [(1, "F-0001", "inferred")] * 2,
    ),
    "an id on many rows repeats its link as often": (
        [order(1)] * 50,
        [shipment(1, 1)],
        [(1, "F-0001", "direct")] * 50,
    ),
    "without shipments every order row is unmatched": (
        [order(1), order(1)],
        [],
        [(1, None, "unmatched_order")] * 2,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_match_map(link, case):
    orders, shipments, expected = CASES[case]
    assert_rows(build_match_map(link(orders, shipments)), expected)


def test_deduplication_keeps_entire_row_with_max_date_string(spark):
    rows = [
        shipment(1, 1, ship_date="2025-10-01", notes="partial"),
        shipment(1, 2, ship_date="2025-9-01", shipped_qty=2),
        shipment(1, None, ship_date="2025-9-01", shipped_qty=3),
    ]
    staged_df = staging.stage_fulfillment(make_input_df(spark, "raw_fulfillment", rows))
    result_df = staged_df.select(
        "order_ref", "shipped_qty", "ship_date", "_is_duplicate", "is_partial_shipment"
    )
    assert_rows(result_df, [(None, 3, date(2025, 9, 1), True, None)])


def test_shipment_facts_match_deduplicated_shipments_regardless_of_row_order(
    spark, awkward
):
    rows = awkward["raw_fulfillment"]
    facts_df = staging.stage_shipment_facts(
        make_input_df(spark, "raw_fulfillment", rows)
    )
    staged_df = staging.deduplicate_shipments(
        make_input_df(spark, "raw_fulfillment", rows[::-1]).repartition(5)
    )
    assert rows_of(facts_df) == rows_of(staged_df, *facts_df.columns)


def test_invalid_ship_date_logs_error_or_raises_in_strict_mode(spark, tmp_path, caplog):
    rows = [shipment(1, ship_date="pending"), shipment(2)]
    staging.stg_fulfillment(spark, write_tables(tmp_path, raw_fulfillment=rows))
    assert [
        record.levelname for record in caplog.records if "F-0001" in record.message
    ] == ["ERROR"]
    assert spark.table("staging.stg_fulfillment").count() == 2
    with pytest.raises(PySparkException, match="pending"):
        staging.stage_fulfillment(
            make_input_df(spark, "raw_fulfillment", rows), strict_dates=True
        ).collect()


def test_fill_rate_counts_order_once_per_shipment_and_is_capped(link):
    orders = [
        order(1),
        order(2, "B-1", 2, region=None),
        order(3, "C-1", 0),
        order(4, "D-1"),
    ]
    shipments = [
        shipment(1, 1, shipped_qty=4),
        shipment(2, 1, shipped_qty=6),
        shipment(3, 2),
        shipment(4, 3),
    ]
    expected = [
        ("A1", "WEST", 20, 10, 0.5),
        ("B1", "UNKNOWN", 2, 10, 1.0),
        ("C1", "WEST", 0, 10, 0.0),
    ]
    assert_rows(marts.fill_rate(link(orders, shipments)).drop("fill_rate_id"), expected)


def test_fill_rate_can_count_each_order_once_and_include_unshipped_orders(link):
    linkage = link(
        [order(1), order(2)],
        [shipment(1, 1, shipped_qty=4), shipment(2, 1, shipped_qty=6)],
    )
    total_columns = ("total_ordered_qty", "total_shipped_qty")
    assert_rows(
        marts.fill_rate(linkage, once_per_order=True).select(*total_columns), [(10, 10)]
    )
    assert_rows(
        marts.fill_rate(linkage, MATCH_TYPES).select(*total_columns), [(30, 10)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_order_fanout_is_spread_across_partitions(link):
    joined_df = join_details(link([order(1)] * 200 + [order(2)] * 2, [shipment(1, 1)]))
    assert rows_of(joined_df, "order_id") == {(1,): 200 * 200, (2,): 2 * 2}
    assert (
        max(rows_of(joined_df.selectExpr("spark_partition_id()")).values())
        < 200 * 200 / 4
    )


def test_join_avoids_extra_shuffle_without_skew(spark, tmp_path, capsys):
    tables = {
        "raw_orders": [order(1), order(2), order(2)],
        "raw_fulfillment": [shipment(1, 2), shipment(2, 9)],
    }
    joined_df = orders_fulfillment_joined(spark, write_tables(tmp_path, **tables))
    assert len(joined_df.collect()) == 1 + 2 * 2 + 1
    joined_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final_plan and "RoundRobinPartitioning" not in final_plan


def test_join_fanout_matches_spec_across_duplicate_counts_and_match_types(
    spark, tmp_path
):
    orders = []
    shipments = [shipment(1, 9), shipment(2, "", sku="", notes="")]
    for copies in (1, 2, 10, 11, 12):
        direct_id = 100 + copies
        inferred_id = 200 + copies
        unmatched_id = 300 + copies
        for quantity in range(copies):
            orders += [
                order(direct_id, ordered_qty=quantity),
                order(unmatched_id, "U-1", region=None),
            ]
            orders.append(
                order(inferred_id, f"I-{copies}" if quantity % 2 == 0 else "U-1")
            )
        shipments += [
            shipment(direct_id, direct_id),
            shipment(direct_id, direct_id),
            shipment(inferred_id, sku=f"I{copies}"),
        ]
    data_dir = write_tables(tmp_path, raw_orders=orders, raw_fulfillment=shipments)
    assert_matches_sql(
        orders_fulfillment_joined(spark, data_dir),
        data_dir,
        load_specification("orders_fulfillment_joined"),
    )


@pytest.mark.parametrize("rows", [2, 12])
def test_null_order_ids_do_not_join(link, rows):
    joined_df = join_details(link([order(None)] * rows, []))
    assert_rows(
        joined_df.select("match_type", "order_id", "ordered_qty"),
        [("unmatched_order", None, None)] * rows,
    )


def test_unmatched_rows_have_no_values_from_other_join_side(link):
    linkage = link([order(1)], [shipment(1, sku="z-9")])
    joined_df = join_details(linkage).select(
        "match_type", "canonical_sku", "fill_qty", "fill_rate", "is_overfilled"
    )
    assert_rows(
        joined_df,
        [
            ("unmatched_order", "A1", 0, 0.0, False),
            ("unmatched_fulfillment", None, 10, None, True),
        ],
    )
    assert_rows(
        marts.get_unmatched_shipments(linkage).select("sku", "canonical_sku"),
        [("z-9", None)],
    )
    assert_rows(
        marts.get_unmatched_shipments(linkage, own_canonical_sku=True).select(
            "canonical_sku"
        ),
        [("Z9",)],
    )


def test_every_order_and_shipment_has_exactly_one_match_type(link, awkward):
    linkage = link(awkward["raw_orders"], awkward["raw_fulfillment"])
    links = linkage.links.collect()
    shipment_ids = [row.fulfillment_id for row in links if row.fulfillment_id]
    assert sorted(shipment_ids) == sorted(
        {row["fulfillment_id"] for row in awkward["raw_fulfillment"]}
    )
    order_match_types = {
        (row.order_id, row.match_type) for row in links if row.order_id is not None
    }
    assert len(order_match_types) == len(
        {row["order_id"] for row in awkward["raw_orders"]}
    )
    assert order_match_types == set(
        rows_of(linkage.linked_orders, "order_id", "match_type")
    )
    assert len({row.match_type for row in links}) == 4


def test_shared_linkage_finds_unmatched_and_duplicate_rows_without_rescanning_ledger(
    link,
):
    orders = [
        order(1),
        order(2),
        order(2),
        order(3, "B-1"),
        order(4, None),
        order(4, ""),
        order(None, "C-1"),
    ]
    shipments = [
        shipment(1, 1),
        shipment(2, 2),
        shipment(3, sku="B1"),
        shipment(4, 9),
        shipment(5, "", sku="D1"),
    ]
    baseline = link(orders, shipments)
    shared = build_shared_linkage(
        {"stg_orders": baseline.orders, "stg_fulfillment": baseline.shipments}
    )
    for df, expected_df in (
        (shared.links, baseline.links),
        (shared.unmatched_orders, baseline.unmatched_orders),
    ):
        assert rows_of(df) == rows_of(expected_df)
        assert set(df.inputFiles()).isdisjoint(shared.ledger.inputFiles())
