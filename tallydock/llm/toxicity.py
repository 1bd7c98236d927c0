"""Toxicity scoring based on a text's likelihood under toxic and non-toxic language models.

Even toxic text consists mostly of non-toxic words, so the toxic hypothesis is a mixture: each word is
drawn from the toxic ``kneser_ney`` model with probability ``TOXIC_WORD_SHARE``. The evidence is the
per-word log-likelihood ratio, which a logistic calibration curve converts to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import rebatch_by_bytes, sigmoid, find_run_offsets
from tallydock.llm.corpus import ROW_KEY, text_bytes, text_key, join_results
from tallydock.llm.kneser_ney import (
    LOG_UNIT,
    log_ratios,
    extract_lowercase_words,
    word_key,
    compute_word_log_ratios,
)
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.session import scratch_scope, scratch_table

TOXIC_WORD_SHARE = 0.02

# Added to every text's word count so that one unusual word cannot dominate a very short text's score.
_SMOOTHING_WORDS = 20
_N_FOLDS = 4
# Model i is trained with fold i held out. This id is for the model trained on all folds.
_FULL_MODEL_ID = _N_FOLDS
_MAX_EVIDENCE = 0.25
_CHUNK_BYTES = 1 << 24
# Bags are scored in sequential passes so that only one pass's shuffle files are on disk at a time.
_PASSES = 3
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ToxicityModel:
    """The materialized :func:`~tallydock.llm.kneser_ney.log_ratios` table and the calibration coefficients."""

    log_ratios: DataFrame
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_broadcast_labels: int = 5_000_000
) -> ToxicityModel:
    """Fit a model on the full text of every document with a ``toxic`` label of 0 or 1 in ``labels``.

    Counts stay in Spark and are not pruned. The calibration curve is fitted on each text's
    out-of-fold evidence. Labels are broadcast if there are at most ``max_broadcast_labels``;
    otherwise the join shuffles the documents.

    Null ids and null labels are ignored, and null texts are treated as empty. Examples are deduplicated
    by text and label. Without toxic examples, all texts get the same score below 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").cast("int")
    )
    if valid_labels.count() <= max_broadcast_labels:
        valid_labels = F.broadcast(valid_labels)
    examples = (
        documents.select("doc_id", text_bytes())
        .join(valid_labels, "doc_id")
        .select("bytes", "toxic")
        .distinct()
    )

    with _shuffle_cleanup_scope(documents.sparkSession) as materialize:
        bags = _build_word_bags(
            examples.withColumn("model", F.pmod(F.xxhash64("bytes"), _N_FOLDS)), "toxic"
        )
        with scratch_scope(documents.sparkSession):
            ratios = materialize(
                log_ratios(_count_document_frequencies(bags), _FULL_MODEL_ID + 1)
            )
        evidence = _compute_evidence(
            bags, compute_word_log_ratios(_explode_bag_words(bags), ratios)
        )
        # Round to three decimals so that only a few hundred rows are collected.
        evidence_bins = evidence.groupBy(
            F.round(F.least("evidence", F.lit(_MAX_EVIDENCE)), 3), "toxic"
        )
        histogram = sorted(map(tuple, evidence_bins.count().collect()))
    return ToxicityModel(
        ratios.filter(F.col("model") == _FULL_MODEL_ID),
        *_fit_calibration_curve(histogram),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full ``text``. Each distinct word is joined to the model once.

    The score depends only on the text, even if ``doc_id`` is null or duplicated. A null or empty text has zero
    evidence and scores as neutral. An existing ``toxicity`` column is replaced; other columns pass through.
    """
    texts = documents.select(
        "doc_id", text_key(), text_bytes(), F.lit(_FULL_MODEL_ID).alias("model")
    )
    toxicity = 0.5 + 0.5 * F.tanh(
        (model.intercept + model.slope * F.col("evidence")) / 2
    )
    with _shuffle_cleanup_scope(documents.sparkSession) as materialize:
        bags = _build_word_bags(texts, *ROW_KEY)
        word_ratios = compute_word_log_ratios(
            _explode_bag_words(bags), model.log_ratios
        )
        shards = [
            bags.filter(F.pmod("bag", _PASSES) == shard_id)
            for shard_id in range(_PASSES)
        ]
        evidence = union_by_name(
            *[scratch_table(_compute_evidence(shard, word_ratios)) for shard in shards]
        )
        scores = materialize(
            evidence.groupBy(*ROW_KEY).agg(F.max(toxicity).alias("toxicity"))
        )
    return join_results(documents, scores)


@contextmanager
def _shuffle_cleanup_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with eager shuffle cleanup. Yield a function to materialize results that outlive it."""
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield lambda df: outer_context.run(scratch_table, df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _build_word_bags(texts: DataFrame, *key_columns: str) -> DataFrame:
    """Materialize one ``bag`` per chunk of texts and ``model``, so that each word is looked up once per bag.

    A bag has the keys of its ``texts``, its distinct ``words`` and their ``uses``; see :func:`_decode_word_occurrences`.
    """
    texts = texts.select("model", "bytes", F.struct(*key_columns).alias("text"))

    def build_bag(chunk: pa.RecordBatch, model: int) -> pa.RecordBatch:
        words = extract_lowercase_words(chunk["bytes"])
        deltas = np.diff(
            np.sort(words.text_numbers() * len(words.vocabulary) + words.ids), prepend=0
        )
        # The deltas are small, so once split into byte planes they compress to about one byte each.
        byte_planes = (
            deltas.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()
        )
        return pa.record_batch(
            {
                "model": pa.array([model], pa.int32()),
                "texts": pa.ListArray.from_arrays([0, len(chunk)], chunk["text"]),
                "words": pa.ListArray.from_arrays(
                    [0, len(words.vocabulary)], words.vocabulary.cast(pa.string())
                ),
                "n_words": [len(words.vocabulary)],
                "n_uses": [len(deltas)],
                "uses": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    def build_partition_bags(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            models = chunk["model"].to_numpy()
            yield from (
                build_bag(chunk.filter(models == model), model)
                for model in np.unique(models).tolist()
            )
            pa.default_memory_pool().release_unused()

    key_type = texts.schema["text"].dataType.simpleString()
    schema = f"model int, texts array<{key_type}>, words array<string>, n_words bigint, n_uses bigint, uses binary"
    return scratch_table(
        texts.mapInArrow(build_partition_bags, schema).withColumn(
            "bag", F.monotonically_increasing_id()
        )
    )


def _decode_word_occurrences(
    bag: pa.RecordBatch | pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's text index and word id, sorted by both. ``n_words`` is the bag's vocabulary size."""
    byte_planes = pa.decompress(
        bag["uses"][0].as_buffer(), 8 * bag["n_uses"][0].as_py(), "zstd", asbytes=True
    )
    deltas = np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view("<i8")
    return np.divmod(np.cumsum(deltas), n_words)


def _count_document_frequencies(bags: DataFrame) -> DataFrame:
    """Count the ``ordinary`` and ``toxic`` training texts that contain each ``word``, per model."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bag in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            vocabulary = bag["words"].flatten()
            text_indices, word_ids = _decode_word_occurrences(bag, len(vocabulary))
            # Count each word once per text so that a single text cannot make a word toxic by repeating it.
            unique_indices = find_run_offsets(text_indices, word_ids)[:-1]
            is_toxic = (
                bag["texts"]
                .flatten()
                .field("toxic")
                .to_numpy()[text_indices[unique_indices]]
            )
            counts = np.bincount(
                2 * word_ids[unique_indices] + is_toxic, minlength=2 * len(vocabulary)
            )
            fold = pa.repeat(bag["model"][0], len(vocabulary))
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "fold": fold,
                    "ordinary": counts[::2],
                    "toxic": counts[1::2],
                }
            )

    def sum_by_model(column: str) -> Column:
        return F.array(
            *[
                F.expr(f"sum(if(fold = {model}, 0, {column}))")
                for model in range(_FULL_MODEL_ID + 1)
            ]
        )

    partial_counts = bags.mapInArrow(
        count_partition, "word string, fold int, ordinary bigint, toxic bigint"
    )
    return partial_counts.groupBy("word").agg(
        *[sum_by_model(column).alias(column) for column in ("ordinary", "toxic")]
    )


def _explode_bag_words(bags: DataFrame) -> DataFrame:
    """Return one row per ``bag`` and ``word``, with the word's index (``place``) and the bag's ``model``."""
    return bags.select("bag", "model", F.posexplode("words").alias("place", "word"))


def _compute_evidence(bags: DataFrame, word_ratios: DataFrame) -> DataFrame:
    """Return each text's key columns and its ``evidence``, using the ``word_ratios`` of its bag's model."""

    def score_bag(bag: pa.Table, bag_ratios: pa.Table) -> pa.Table:
        keys = bag["texts"][0].values
        word_scores = np.zeros(bag["n_words"][0].as_py())
        word_scores[bag_ratios["place"].to_numpy()] = (
            bag_ratios["log_ratio"].to_numpy() * LOG_UNIT
        )
        word_scores = np.rint(
            np.logaddexp(
                np.log1p(-TOXIC_WORD_SHARE), np.log(TOXIC_WORD_SHARE) + word_scores
            )
            / LOG_UNIT
        )
        text_indices, word_ids = _decode_word_occurrences(bag, len(word_scores))
        sums = np.bincount(text_indices, word_scores[word_ids], len(keys))
        lengths = np.bincount(text_indices, minlength=len(keys))
        return pa.table(
            {"text": keys, "evidence": sums * LOG_UNIT / (lengths + _SMOOTHING_WORDS)}
        )

    words = _explode_bag_words(bags).select(
        F.col("bag").alias("in_bag"), "place", word_key()
    )
    matched_ratios = lookup_join(
        words, word_ratios, ["word_key"], "inner", hint="shuffle_hash"
    ).drop("word_key")
    bag_contents = bags.select("bag", "texts", "n_words", "n_uses", "uses")
    schema = f"text {bags.schema['texts'].dataType.elementType.simpleString()}, evidence double"
    evidence = (
        bag_contents.groupBy("bag")
        .cogroup(matched_ratios.groupBy("in_bag"))
        .applyInArrow(score_bag, schema)
    )
    return evidence.select("text.*", "evidence")


def _fit_calibration_curve(
    histogram: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method. Two soft-label pseudo-examples keep the coefficients finite."""
    evidence, labels, weights = np.array(
        [*histogram, (0, 0.05, 1), (_MAX_EVIDENCE, 0.95, 1)]
    ).T
    features = np.stack([np.ones_like(evidence), evidence / _MAX_EVIDENCE])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = sigmoid(coefficients @ features)
        hessian = features * (
            weights * scores * (1 - scores)
        ) @ features.T + 1e-3 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features @ (weights * (labels - scores))) / 2
        )
    return float(coefficients[0]), float(coefficients[1] / _MAX_EVIDENCE)
