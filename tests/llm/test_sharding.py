"""Tests that shards contain each row exactly once and are balanced by byte size, regardless of partitioning."""

import itertools
import zlib
from collections import Counter, defaultdict

import pytest

from tallydock.llm import queries
from tallydock.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_fixture_dir, rows_of, read_table_rows


def assert_valid_shards(rows, n_shards: int, tolerance: float = 0.002) -> None:
    """Assert that ``(size, shard, slot)`` rows form balanced shards with contiguous slots."""
    sizes, slots = Counter(), defaultdict(list)
    for size, shard, slot in rows:
        sizes[shard] += size
        slots[shard].append(slot)
    assert set(slots) <= set(range(n_shards)) and all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    mean_size = sizes.total() / n_shards
    max_deviation = max(tolerance * mean_size, max(size for size, _, _ in rows) / 2) + 1
    cumulative_sizes = itertools.accumulate(sizes[shard] for shard in range(n_shards))
    assert all(
        abs(n_bytes - i * mean_size) <= max_deviation
        for i, n_bytes in enumerate(cumulative_sizes, 1)
    )


def test_query_assigns_all_documents_to_balanced_shards(spark):
    data_dir = get_fixture_dir("sf0.01")
    actual = queries.balanced_shards(spark, data_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in actual) == expected
    assert_valid_shards([(row.size, row.shard, row.slot) for row in actual], 24)


def test_splits_skewed_key_and_keeps_small_groups_together(spark):
    texts = ["the same"] * 1_500 + [
        generate_prose(i // 2, 1 + i // 2 % 3) for i in range(3_000)
    ]
    sharded = shard_documents(corpus(spark, enumerate(texts)), 12, tolerance=0.02)
    actual = sharded.collect()
    assert_valid_shards([(row.size, row.shard, row.slot) for row in actual], 12, 0.02)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in actual}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same"
    ]
    assert get_physical_plan(sharded).count("Exchange") == 1


def test_result_is_independent_of_partitioning(spark):
    documents = corpus(spark, [(i, generate_prose(i, i % 20)) for i in range(500)])
    small_task_result = shard_documents(documents.repartition(5), 3, task_bytes=4_000)
    assert rows_of(small_task_result) == rows_of(shard_documents(documents, 3))
    assert (
        max(rows_of(small_task_result.selectExpr("spark_partition_id()")).values())
        < 100
    )


def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, None),
        (1, ""),
        (99, "long " * 200_000),
    ]
    documents = with_conflicting_columns(corpus(spark, rows), "size", "Shard")
    write_shards(documents, str(tmp_path / "shards"), 4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "mine") for doc_id, text in rows
    ]
    assert rows_of(stored, "doc_id", "text", "size", "part") == Counter(expected)
    assert_valid_shards(list(rows_of(stored, "size", "shard", "slot").elements()), 4)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_documents(corpus(spark, []), 5).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        shard_documents(corpus(spark, []), 0)
