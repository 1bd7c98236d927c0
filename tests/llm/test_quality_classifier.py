"""Tests that the label model recovers accuracies and the classifier predicts labels without ground truth."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydock.llm import queries
from tallydock.llm.quality_classifier import fit_quality, score_quality
from tallydock.llm.weak_labels import ABSTAIN, GOOD, JUNK, LabelModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    generate_prose,
    positive_rate_by_label,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir


def generate_low_quality_text(seed: int) -> str:
    """Generate symbol-heavy, uppercase or repetitive text, depending on the seed."""
    words = generate_prose(seed, 60).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 15)),
    ][seed % 3]


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(30_000) < 0.7
    voted_good = (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random(voted_good.shape) < 0.3, ABSTAIN, np.where(voted_good, GOOD, JUNK)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.02


def test_query_agrees_with_unseen_labels(spark):
    data_dir = get_fixture_dir("sf0.01")
    result = queries.quality_scores(spark, data_dir)
    keep_rates = positive_rate_by_label(result, data_dir, "quality", "kept")
    assert result.count() == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_scores_unseen_and_edge_case_texts_independently(spark):
    train_texts = [generate_prose(seed, 60) for seed in range(300)] + [
        generate_low_quality_text(seed) for seed in range(90)
    ]
    model = fit_quality(
        with_conflicting_columns(
            corpus(spark, enumerate(train_texts + EDGE_CASE_TEXTS * 2))
        ),
        training_texts=250,
    )
    texts = [
        generate_prose("new", 8),
        generate_prose("new", 100_000),
        generate_low_quality_text(1_000),
        generate_low_quality_text(1_001),
        generate_low_quality_text(1_002),
        *EDGE_CASE_TEXTS,
    ]
    scored = score_quality(
        with_conflicting_columns(
            corpus(spark, [(None, text) for text in texts]), "quality"
        ),
        model,
    )
    scores = [row.quality for row in scored.collect()]
    assert min(scores[:2]) > 0.8 and max(scores[2:5]) < 0.2 and scores[5:8] == [0, 0, 0]
    assert scores == pytest.approx(
        [model.assess(pa.array([(text or "").encode()]))[1][0] for text in texts]
    )
    assert "Exchange" not in get_physical_plan(scored)


def test_model_fit_on_empty_corpus_returns_neutral_score(spark):
    model = fit_quality(corpus(spark, []))
    assert_rows(
        score_quality(corpus(spark, [(1, "some words")]), model).select("quality"),
        [(0.5,)],
    )
    assert score_quality(corpus(spark, []), model).isEmpty()
