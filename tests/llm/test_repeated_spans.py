"""Tests for suffix sorting and repeated span removal against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallydock.llm import queries
from tallydock.llm.repeated_spans import remove_repeated_spans
from tallydock.llm.suffix_sorting import iter_suffix_array_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, read_table_rows


def brute_force_span_dedup(rows, width: int = 50) -> list[tuple]:
    """Return the document ID, original bytes, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_ids |= {
            text[start : start + width]: doc_id
            for start in range(len(text) - width + 1)
        }
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if doc_id is not None and first_ids[text[start : start + width]] < doc_id:
                mask[start : start + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                text,
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return results


def check_against_brute_force(spark, rows, width: int = 50, **options) -> None:
    documents = with_conflicting_columns(
        corpus(spark, rows), "removed_spans", "anchors"
    ).repartition(3)
    actual = remove_repeated_spans(documents, width, **options).collect()
    actual = [
        (
            row.doc_id,
            (row.text or "").encode(),
            tuple(map(tuple, row.removed_spans)),
            row.kept_bytes,
        )
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_span_dedup(rows, width), key=repr
    )


@pytest.mark.parametrize("alphabet", [b"\0", b"a\0", b"ab", b"aaaaaab", b"\xff\0c"])
def test_buckets_are_in_suffix_order(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        text = bytes(rng.choices(alphabet, k=rng.randrange(60))) * rng.randint(1, 5)
        starts = np.array(
            [start for start in range(len(text)) if rng.random() < 0.8], np.int64
        )
        buckets = iter_suffix_array_buckets(
            np.frombuffer(text, np.uint8), starts, rng.choice([3, 16, 1_000])
        )
        assert starts[np.concatenate(list(buckets))].tolist() == sorted(
            starts, key=lambda start: text[start:]
        )


def test_buckets_stay_below_twice_target_size():
    text = np.frombuffer(generate_prose(1, 20_000).encode(), np.uint8)
    assert (
        max(map(len, iter_suffix_array_buckets(text, np.arange(len(text)), 4_096)))
        < 2 * 4_096
    )


def test_query_matches_brute_force(spark):
    data_dir = get_fixture_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force_span_dedup(rows)
    ]
    assert_rows(queries.repeated_span_removal(spark, data_dir), expected)


@pytest.mark.parametrize(("width", "crowd"), [(50, 128), (50, 3), (17, 1), (8, 5)])
def test_overlapping_repeats_match_brute_force_regardless_of_partitioning(
    spark, width, crowd
):
    rng = random.Random(width + crowd)
    passages = [generate_prose(seed, 12) for seed in range(6)] + [
        "a" * 70,
        "ab" * 40,
        "é" * 30,
        "è" * 30,
    ]

    def sample_fragment() -> str:
        return rng.choice(passages)[rng.randrange(15) :][: rng.randrange(20, 90)]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(5))) for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(-300, 300), 230), texts + texts[:30]))
    check_against_brute_force(spark, rows, width, bucket_bytes=6_000, crowd=crowd)


def test_edge_case_rows_and_window_boundaries_match_brute_force(spark):
    passage = generate_prose(1, 40).encode("ascii", "ignore").decode()
    long_text = generate_prose(2, 90_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (10, passage),
        (10, passage),
        (10, f"{passage}!"),
    ]
    rows += [
        (11, passage[:49]),
        (12, passage[:49]),
        (13, passage[:50]),
        (14, f"<{passage[5:55]}{passage[90:140]}>"),
    ]
    rows += [
        (15, "x" * 30),
        (16, "y" * 30),
        (17, "x" * 30 + "y" * 30),
        (18, generate_prose(3, 20) * 3),
    ]
    rows += [
        (20, long_text),
        (21, replace_words(long_text, 5, 50_000, 89_999)),
        (22, f"{passage}é"),
        (23, f"{passage}è"),
    ]
    check_against_brute_force(spark, rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(corpus(spark, [])).isEmpty()
