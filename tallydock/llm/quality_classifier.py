"""A quality classifier trained with weak supervision.

The labelling functions in ``weak_labels`` vote on every document, and the label model converts the votes
into probabilistic labels. These train a linear classifier on hashed features, which also scores texts on
which the labellers abstain or disagree. See Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    sigmoid,
    mixed,
    lengths_to_offsets,
    sum_runs,
    rebatch_texts,
)
from tallydock.llm.corpus import text_bytes
from tallydock.llm.transport import CachedBroadcast
from tallydock.llm.weak_labels import LABELLERS, Labeller, LabelModel, WordTraits

N_FEATURES = 1 << 18

_TEXTS_PER_TASK = 1_000
_TRAINING_STEPS = 200
_L2_PENALTY = 1e-5
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """The labellers, the label model of their accuracies, and the classifier weights (1 MB)."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the label model's and the classifier's probabilities that each UTF-8 text is high quality."""
        traits = WordTraits(texts)
        n_words = traits.words.counts
        margins = sum_runs(
            self.weights[_extract_features(traits)].sum(axis=0, dtype=np.float64),
            traits.words.offsets,
        )
        scores = np.where(n_words > 0, sigmoid(margins / np.maximum(n_words, 1)), 0.0)
        return self.label_model.posterior(traits.votes(self.labellers)), scores


def fit_quality(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_texts: int = 24_000,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a sample of about ``training_texts``.

    Only the vote pattern counts and the weights are collected to the driver. The sample is hash-based
    and deduplicated, so reruns give the same result. Each task trains on about 1,000 texts, and Spark
    averages the resulting weights. Only the ``text`` column is read, with null treated as empty.
    If the input has no rows, the classifier predicts 0.5.
    """
    texts = documents.select(text_bytes())
    vote_patterns, pattern_counts = _count_vote_patterns(texts, labellers)
    label_model = LabelModel.fit(vote_patterns, pattern_counts)

    def train_group(group: pa.Table) -> pa.Table:
        weights = _train_weights(
            group["bytes"].combine_chunks().sort(), labellers, label_model
        )
        features = np.flatnonzero(weights)
        return pa.table({"feature": features, "weight": weights[features]})

    sample_size = min(training_texts, int(pattern_counts.sum()))
    n_tasks = max(math.ceil(sample_size / _TEXTS_PER_TASK), 1)
    sample = texts.filter(
        F.pmod(F.xxhash64("bytes"), max(int(pattern_counts.sum()), 1)) < sample_size
    ).distinct()
    task_weights = sample.groupBy(F.pmod(F.hash("bytes"), n_tasks)).applyInArrow(
        train_group, "feature bigint, weight double"
    )
    # Sum as decimals so that the result doesn't depend on aggregation order.
    weight_sums = (
        task_weights.groupBy("feature")
        .agg(F.expr("double(sum(CAST(weight AS decimal(20, 10)))) AS weight"))
        .toArrow()
    )
    mean_weights = np.zeros(N_FEATURES, np.float32)
    mean_weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_tasks
    )
    return QualityModel(tuple(labellers), label_model, mean_weights)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the label model's ``weak_label`` and the classifier's ``quality`` for each ``text``, without a shuffle.

    Both are probabilities that the full text is high quality. Null or empty text has a quality of 0, and
    identical texts get identical values. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    output_columns = ["weak_label", "quality"]

    @F.arrow_udf("weak_label double, quality double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.hstack(
            [
                np.empty((2, 0)),
                *map(broadcast_model.get().assess, rebatch_texts(texts, _CHUNK_BYTES)),
            ]
        )
        return pa.StructArray.from_arrays(list(scores), output_columns)

    return documents.drop(*output_columns).select(
        "*", F.inline(F.array(score_texts(text_bytes())))
    )


def _extract_features(traits: WordTraits) -> np.ndarray:
    """Return three hashed features per word: the word, its shape with repetition flags, and its shape bigram."""
    shapes, flags = traits.shapes, traits.flags
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[traits.words.offsets[:-1][traits.words.counts > 0]] = 0
    flagged_shapes = (
        shapes << np.uint64(2)
        | flags["repeats_word_pair"] * np.uint64(2)
        | flags["repeats_last_word"]
    )
    hashes = np.stack(
        [
            traits.hashes,
            mixed(flagged_shapes),
            mixed(shapes << np.uint64(32) | prev_shapes),
        ]
    )
    return hashes.view(np.int64) & (N_FEATURES - 1)


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns, at most ``3 ** len(labellers)``, and the number of texts with each."""

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            votes = WordTraits(chunk["bytes"]).votes(labellers).astype(np.uint8)
            yield pa.record_batch(
                {
                    "votes": to_binary_array(
                        votes.ravel(), np.arange(len(chunk) + 1) * len(labellers)
                    )
                }
            )

    pattern_counts = (
        texts.mapInArrow(compute_votes, "votes binary")
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    return (
        flatten_binary(pattern_counts["votes"].combine_chunks())[0].reshape(
            -1, len(labellers)
        ),
        pattern_counts["count"].to_numpy(),
    )


def _train_weights(
    texts: pa.Array, labellers: Sequence[Labeller], label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression of the posterior labels on feature frequencies, using Nesterov's accelerated gradient."""
    chunk_results = []
    for chunk in rebatch_texts(texts, _CHUNK_BYTES):
        traits = WordTraits(chunk)
        flat_indices, counts = np.unique(
            traits.text_numbers * N_FEATURES + _extract_features(traits),
            return_counts=True,
        )
        rows, features = np.divmod(flat_indices, N_FEATURES)
        labels = label_model.posterior(traits.votes(labellers))
        chunk_results.append(
            (
                labels,
                np.bincount(rows, minlength=len(chunk)),
                features,
                counts / traits.words.counts[rows],
            )
        )
    labels, row_lengths, features, frequencies = map(
        np.concatenate, zip(*chunk_results)
    )
    offsets = lengths_to_offsets(row_lengths)

    # A feature vector's squared norm is at most about 3, which bounds the loss curvature by 3/4: hence the 4/3 step size.
    weights = lookahead = np.zeros(N_FEATURES)
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(sum_runs(lookahead[features] * frequencies, offsets)) - labels
        ) / len(labels)
        gradient = (
            np.bincount(features, errors.repeat(row_lengths) * frequencies, N_FEATURES)
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - gradient * 4 / 3, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
