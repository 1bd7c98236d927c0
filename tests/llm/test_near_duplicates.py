"""Tests for sketch accuracy and near-duplicate clustering against an all-pairs reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydock.llm import near_duplicates, queries, set_sketch
from tallydock.llm.arrays import mixed
from tallydock.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallydock.llm.shingles import hash_shingles, shingle_set
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, fetch_sql_rows


def sketches(*sets: range) -> np.ndarray:
    elements = np.array(list(itertools.chain(*sets)), np.uint64)
    return set_sketch.compute_sketches(
        mixed(elements), np.array([len(members) for members in sets])
    )


def brute_force_clusters(texts, config: SimilarityConfig) -> list[tuple]:
    sets = [shingle_set((text or "").encode(), config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(sets), 2
    ):
        if left and 100 * len(left & right) >= config.percent * len(left | right):
            pair_labels = labels[left_id], labels[right_id]
            labels = [
                min(pair_labels) if label in pair_labels else label for label in labels
            ]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_merged_sketches_equal_sketch_of_union():
    empty, singleton, left, right, union = sketches(
        range(0), range(1), range(1, 700), range(500, 5_000), range(5_000)
    )
    assert not empty.any() and singleton.all()
    assert (set_sketch.merge(set_sketch.merge(singleton, left), right) == union).all()


@pytest.mark.parametrize(
    ("left", "right", "similarity"),
    [(9, 9, 0.8), (900, 900, 0.8), (400, 500, 0.8), (600, 600, 0.2)],
)
def test_joint_estimate_is_unbiased_with_no_false_negatives(left, right, similarity):
    overlap = round((left + right) * similarity / (1 + similarity))
    starts = range(0, 400_000, 2_000)
    left_sketches = sketches(*[range(start, start + left) for start in starts])
    right_sketches = sketches(
        *[
            range(start + left - overlap, start + left - overlap + right)
            for start in starts
        ]
    )
    estimate = set_sketch.JointEstimate(
        left_sketches,
        right_sketches,
        np.full(len(starts), left),
        np.full(len(starts), right),
    )
    assert (
        estimate.similarity.mean() == pytest.approx(similarity, abs=0.01)
        and estimate.similarity.std() < 0.045
    )
    assert set(estimate.could_reach(0.8)) == {similarity >= 0.8}


def test_shingles_normalize_only_ascii_case_and_whitespace():
    assert shingle_set("A  b\nÉ a B É".encode(), 2) == {
        (b"a", b"b"),
        (b"b", "É".encode()),
        ("É".encode(), b"a"),
    }
    texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            "a b c d",
            "a b c d e",
            "a " * 9,
            generate_prose(1, 50),
        ]
    ]
    assert hash_shingles(pa.array(texts), 4)[1].tolist() == [
        len(shingle_set(text, 4)) for text in texts
    ]


def test_query_matches_reference_sql(spark):
    data_dir = get_fixture_dir("sf0.001")
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    expected = fetch_sql_rows(
        data_dir, "FROM {{near_duplicate_components}}", documents=documents
    )
    assert_rows(queries.near_duplicate_components(spark, data_dir), expected)


def generate_borderline_texts() -> list[str]:
    """Generate groups of texts that straddle the similarity threshold, with outliers at the lowest IDs."""
    rng = random.Random(1)
    base = generate_prose(1, 100)
    passage = generate_prose(2, 60)
    texts = [
        replace_words(base, *rng.sample(range(100), rng.randint(2, 4)))
        for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(f'tail {i}', 30 - i // 4)}" for i in range(110)
    ]
    texts += [
        replace_words(generate_prose(3, 100), *range(0, step * 10, 10))
        for step in range(10)
    ]
    return [
        *texts,
        generate_prose(4, 44),
        generate_prose(4, 54),
        generate_prose(5, 43),
        generate_prose(5, 54),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
    ]


def test_borderline_clusters_match_brute_force(spark):
    texts = generate_borderline_texts()
    clusters = cluster_near_duplicates(corpus(spark, enumerate(texts)))
    assert_rows(
        clusters.drop("text_key"), brute_force_clusters(texts, SimilarityConfig())
    )


def test_finds_all_matches_when_bucket_leader_is_dissimilar(spark, monkeypatch):
    def assign_single_bucket(sketched, band_width):
        return sketched.selectExpr(
            "0L AS bucket", "doc_id", "0L AS leader", "999L AS n_members"
        )

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_single_bucket)
    rng = random.Random(2)
    config = SimilarityConfig(shingle_words=1, percent=70)
    texts = [
        "stranger",
        *[
            " ".join(rng.sample("abcdefghijklmno", rng.randint(4, 10)))
            for _ in range(200)
        ],
    ]
    expected = brute_force_clusters(texts, config)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 180
    assert_rows(
        cluster_near_duplicates(corpus(spark, enumerate(texts)), config).drop(
            "text_key"
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 100)
    long_text = generate_prose(2, 60_000)
    expected = [
        (1, text),
        (1, "same id"),
        (None, text),
        (3, None),
        (4, None),
        (5, long_text),
    ]
    rows = [
        *expected,
        (1, text),
        (2, replace_words(text, 50).replace("the", "THE")),
        (6, replace_words(long_text, 59_999)),
    ]
    documents = with_conflicting_columns(corpus(spark, rows), "kept", "label")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
