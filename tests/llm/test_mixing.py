"""Tests that the data mix meets its targets and its schedule matches a reference van der Corput ordering."""

from collections import Counter, defaultdict

import pytest

from tallydock.llm import queries
from tallydock.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from tallydock.sources.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, rows_of, read_table_rows


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if level * uncapped[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_source_mix_meets_per_source_targets(spark):
    data_dir = get_fixture_dir("sf0.001")
    rows = read_table_rows(data_dir, "documents")
    documents = {
        row["doc_id"]: (row["source"], len(row["text"].encode().split()))
        for row in rows
    }
    sizes, sampled_words = Counter(), Counter()
    for source, size in documents.values():
        sizes[source] += size
    targets = allocate_by_water_filling(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )

    actual = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, (row.source, row.size)) for row in actual) == sorted(
        documents.items()
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            (row.size if row.target >= row.source_size else 0)
            <= row.taken
            <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_schedule_follows_van_der_corput_sequence(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 1 + doc_id % 23), "aabc"[doc_id % 4])
        for doc_id in range(120)
    ]
    weights = create_local_df(
        spark,
        [("a", 1.0), ("b", 6.0), ("c", 1.0), ("c", 1.0)],
        "source string, weight double",
    )
    sizes = compute_document_sizes(
        corpus(spark, [*rows, (200, "left out", "d")], "source string")
    )
    schedule = plan_mix(
        sizes, weights, budget=1.2, max_epochs=2, block_words=8
    ).schedule.collect()

    blocks, word_counts = defaultdict(list), Counter()
    for segment in sorted(
        schedule, key=lambda segment: (segment.position, segment.block_offset)
    ):
        assert (
            segment.block_offset == len(blocks[segment.position])
            and segment.first_word + segment.n_words <= segment.size
        )
        blocks[segment.position] += [segment.source] * segment.n_words
        word_counts.update(
            (segment.doc_id, segment.epoch, segment.first_word + offset)
            for offset in range(segment.n_words)
        )
    assert list(blocks) == list(range(len(blocks))) and max(word_counts.values()) == 1
    assert all(len(set(block)) == 1 for block in blocks.values())
    assert sum(len(block) != 8 for block in blocks.values()) <= 3

    sources = [block[0] for block in blocks.values()]
    sorted_sources = sorted(sources)
    bits = len(sources).bit_length()
    points = [int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)]
    assert sources == [
        sorted_sources[point] for point in points if point < len(sorted_sources)
    ] and set(sources) == set("abc")
    share = sources.count("b") / len(sources)
    assert all(
        abs(sources[:length].count("b") - share * length) < 3
        for length in range(len(sources))
    )

    repartitioned_schedule = plan_mix(
        sizes.repartition(2), weights, budget=1.2, max_epochs=2, block_words=8
    ).schedule.collect()
    assert sorted(repartitioned_schedule) == sorted(schedule)


def test_source_mix_returns_interleaved_positions_per_document(spark):
    source_by_position = {}
    for row in queries.source_mix(spark, get_fixture_dir("sf0.001")).collect():
        assert row.positions == sorted(set(row.positions)) and bool(
            row.positions
        ) == bool(row.taken)
        assert row.taken <= 2_048 * len(row.positions)
        assert all(
            source_by_position.setdefault(position, row.source) == row.source
            for position in row.positions
        )

    sources = [
        source_by_position[position] for position in range(len(source_by_position))
    ]
    sorted_sources = sorted(sources)
    bits = len(sources).bit_length()
    points = [int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)]
    assert (
        sources
        == [sorted_sources[point] for point in points if point < len(sorted_sources)]
        != sorted_sources
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "é", "￿", "😀", None]
    sizes = compute_document_sizes(
        corpus(
            spark, [(1, "x", source) for source in reversed(sources)], "source string"
        )
    )
    assert_rows(
        assign_cyclic_weights(sizes, (5, 2, 1)), zip(sources, [5, 2, 1, 5, 2, 1, 5])
    )


def test_mix_upsamples_whole_rows_and_preserves_input_columns(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "a"),
        (7, "twice", "a"),
        (7, "twice", "a"),
        (8, generate_prose(1, 50_000), "b"),
        (9, None, "c"),
    ]
    documents = with_conflicting_columns(corpus(spark, rows, "source string"), "size")
    sizes = compute_document_sizes(documents)
    mixed_df = plan_mix(
        sizes, assign_cyclic_weights(sizes, [1]), budget=5, max_epochs=2
    ).apply(documents)
    assert mixed_df.columns == documents.columns
    expected = {
        (*row, "mine", "mine"): 2 for row in rows if (row[1] or "").encode().split()
    }
    assert (
        rows_of(mixed_df, "doc_id", "text", "source", "text_key", "copies") == expected
    )


def test_empty_input_returns_empty_mix(spark):
    documents = corpus(spark, [], "source string")
    mix = queries.plan_training_mix(documents)
    assert mix.per_document().isEmpty() and mix.apply(documents).isEmpty()
