"""Tests for the generic operators against brute-force Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from tallydock.operators.components import find_connected_components
from tallydock.operators.dedup import flag_duplicates, deduplicate_by_max
from tallydock.operators.joins import (
    KeySet,
    semi_join,
    expand_copies,
    lookup_join,
    anti_join,
)
from tallydock.operators.running import add_preceding_aggregates
from tallydock.operators.spelling import join_on_edit_distance_one
from tallydock.sources.literals import create_local_df
from tests.support import assert_rows, rows_of


def test_joins_match_null_keys(spark):
    df = create_local_df(spark, [[0], [1], [1], [None]], "key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"]),
        [(0, None), (1, "one"), (1, "one"), (None, "none")],
    )
    assert_rows(semi_join(df, lookup_df.select("key")), [(1,), (1,), (None,)])
    assert_rows(anti_join(df, lookup_df.select("key")), [(0,)])


@pytest.mark.parametrize(
    ("as_key", "wanted"),
    [
        ("number", []),
        ("number", [None]),
        ("number", [7]),
        ("number", range(0, 39, 3)),
        ("number", [None, *range(0, 42, 3)]),
        ("concat(if(number % 2 = 0, 'é', 'Z'), number)", range(0, 60, 3)),
        ("date_from_unix_date(number)", range(0, 60, 3)),
        ("timestamp_seconds(number)", range(0, 60, 3)),
    ],
)
def test_key_set_selects_all_keys_including_outliers(spark, tmp_path, as_key, wanted):
    def make_df(numbers):
        return create_local_df(
            spark, [[number] for number in numbers], "number int"
        ).selectExpr(f"{as_key} AS key", "*")

    make_df([None, *range(60)]).write.parquet(str(tmp_path / "stored"))
    result_df = KeySet(make_df(wanted).select("key"), stragglers=12).select(
        spark.read.parquet(str(tmp_path / "stored"))
    )
    assert_rows(result_df.select("number"), [(number,) for number in wanted])


def test_expand_copies_at_chunk_boundaries(spark):
    counts = {"a": 1, "b": 3, "c": 4, "d": 5, None: 13}
    df = create_local_df(spark, counts.items(), "name string, copies bigint")
    assert rows_of(expand_copies(df, chunk_rows=4)) == {
        (name,): count for name, count in counts.items()
    }


def test_flags_and_removes_duplicates(spark):
    df = create_local_df(
        spark, [(1, None), (1, "a"), (2, None)], "key int, value string"
    )
    assert_rows(
        flag_duplicates(df, ["key"]),
        [(1, None, True), (1, "a", True), (2, None, False)],
    )
    assert_rows(deduplicate_by_max(df, ["key"], ["value"]), [(1, "a"), (2, None)])


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "z", None]), position, rng.randrange(-9, 99))
        for position in range(900)
    ]
    expected = []
    for group, position, value in rows:
        preceding = [
            prev_value
            for prev_group, _, prev_value in rows[:position]
            if prev_group == group
        ]
        expected.append(
            (group, position, value, sum(preceding), max(preceding, default=None))
        )
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, place int, value bigint"
    )
    assert_rows(
        add_preceding_aggregates(
            df, ["name"], ["place"], {"total": "value"}, {"greatest": "value"}
        ),
        expected,
    )


@pytest.mark.parametrize(
    "shape", ["shuffled chain", "hub with the greatest id", "sparse"]
)
def test_connected_components(spark, shape):
    rng = random.Random(2)
    edges = {
        "shuffled chain": list(itertools.pairwise(rng.sample(range(200), 200))),
        "hub with the greatest id": [(200, node) for node in range(201)],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(110)],
    }[shape]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows(
        find_connected_components(create_local_df(spark, edges, "one int, other int")),
        expected,
    )


def test_edit_distance_one_join_returns_each_pair_once(spark):
    alphabet = "AB\N{ADHESIVE BANDAGE}"
    codes = [
        "".join(code)
        for length in range(5)
        for code in itertools.product(alphabet, repeat=length)
    ]

    def generate_edits(code):
        splits = [
            (code[:i], code[i + skip :])
            for i in range(len(code) + 1)
            for skip in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ["", *alphabet]
        } - {code}

    df = create_local_df(spark, [[code] for code in codes], "code string")
    expected = Counter(
        (code, variant)
        for code in codes
        for variant in generate_edits(code)
        if len(variant) < 5
    )
    assert (
        rows_of(join_on_edit_distance_one(df, "code", df.toDF("other"), "other"))
        == expected
    )
