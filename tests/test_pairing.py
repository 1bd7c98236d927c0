"""Test one-to-one matching of unmatched shipments and orders against a brute-force reference."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallydock.plans.leftovers import recovery
from tallydock.specification import load_specification
from tests.support import (
    assert_matches_sql,
    assert_rows,
    order,
    shipment,
    fetch_sql_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def day(offset: int) -> str:
    return str(date(2024, 1, 1) + timedelta(offset))


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write only unmatched records, skewed by product, with one product forming a chain of 40 dependent matches."""
    rng, orders, shipments = random.Random(3), [], []

    def random_date():
        return rng.choice(["unknown", *[day(5 * rng.randrange(60))] * 20])

    for product, size in enumerate([3, 6, 10, 14, 20, 30] * 5 + [400]):
        for _ in range(size):
            orders.append(
                order(
                    len(orders),
                    f"P{product}",
                    rng.choice([1, 1, 2]),
                    order_date=random_date(),
                )
            )
            shipments.append(
                shipment(
                    len(orders),
                    None,
                    f"P{product}",
                    rng.choice([1, 1, 2]),
                    ship_date=random_date(),
                )
            )
    for step in range(40):
        orders.append(order(len(orders), "CHAIN", order_date=day(30 * step)))
        shipments.append(shipment(len(orders), None, "CHAIN", ship_date=day(30 * step)))
    return write_tables(
        tmp_path_factory.mktemp("crowded"), raw_orders=orders, raw_fulfillment=shipments
    )


def find_candidate_orders(data_dir: str) -> dict[str, set[int]]:
    query = """SELECT fulfillment_id, o.order_id
               FROM {{leftover_shipments}} JOIN {{leftover_orders}} o USING (canonical_sku)
               WHERE shipped_qty = ordered_qty AND ship_date - order_date BETWEEN 0 AND 30"""
    candidates = defaultdict(set)
    for fulfillment_id, order_id in fetch_sql_rows(data_dir, query):
        candidates[fulfillment_id].add(order_id)
    return candidates


def check_elimination(spark, data_dir) -> int:
    candidates, expected = find_candidate_orders(data_dir), []
    for iteration in itertools.count(1):
        matches = {
            min(candidates[fid]): fid
            for fid in sorted(candidates, reverse=True)
            if len(candidates[fid]) == 1
        }
        if not matches:
            break
        expected += [(fid, order_id, iteration) for order_id, fid in matches.items()]
        candidates = {
            fid: order_ids - matches.keys() for fid, order_ids in candidates.items()
        }
    assert_rows(recovery.match_by_elimination(spark, data_dir), expected)
    return iteration - 1


def check_assignment(spark, data_dir) -> None:
    candidates = find_candidate_orders(data_dir)
    shipment_by_order = {}

    def augment_matching(fid, visited) -> bool:
        for order_id in candidates[fid]:
            if order_id not in visited:
                visited.add(order_id)
                if order_id not in shipment_by_order or augment_matching(
                    shipment_by_order[order_id], visited
                ):
                    shipment_by_order[order_id] = fid
                    return True
        return False

    skus = dict(
        fetch_sql_rows(
            data_dir, "SELECT fulfillment_id, canonical_sku FROM {{leftover_shipments}}"
        )
    )
    max_pairs_by_sku = Counter(
        sku for fid, sku in skus.items() if augment_matching(fid, set())
    )

    actual_rows = recovery.assign_one_to_one(spark, data_dir).collect()
    matched_rows = [row for row in actual_rows if row.order_id is not None]
    assert sorted(
        (row.fulfillment_id, row.canonical_sku) for row in actual_rows
    ) == sorted(skus.items())
    assert all(
        row.sku_pairs == max_pairs_by_sku[row.canonical_sku] for row in actual_rows
    )
    assert all(row.order_id in candidates[row.fulfillment_id] for row in matched_rows)
    assert (
        len({row.order_id for row in matched_rows})
        == len(matched_rows)
        == max_pairs_by_sku.total()
    )


def test_elimination_matches_brute_force(spark, data_dir):
    check_elimination(spark, data_dir)


def test_elimination_resolves_long_dependency_chain(spark, crowded_dir):
    assert check_elimination(spark, crowded_dir) == 40


def test_assignment_finds_maximum_matching(spark, data_dir):
    check_assignment(spark, data_dir)


def test_assignment_handles_skewed_products(spark, crowded_dir):
    check_assignment(spark, crowded_dir)


@pytest.mark.parametrize(
    "query", [recovery.match_nearest_orders, recovery.allocate_oldest_first]
)
def test_query_matches_sql_when_groups_span_partitions(spark, crowded_dir, query):
    assert_matches_sql(
        query(spark, crowded_dir), crowded_dir, load_specification(query.__name__)
    )
