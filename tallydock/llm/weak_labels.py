"""Weak supervision for text quality: heuristic labellers and a label model that estimates their accuracy.

No ground truth is needed: accuracies are inferred from how often overlapping labellers agree. See
Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.arrays import (
    TokenizedBatch,
    flatten_binary,
    hash_values,
    sigmoid,
    mixed,
    sum_runs,
)
from tallydock.llm.quality_rules import STOP_WORDS, SYMBOLS

JUNK, ABSTAIN, GOOD = range(3)
# All labellers abstain on texts with fewer words than this.
MIN_WORDS = 15

_LOWER, _UPPER, _DIGIT, _SYMBOL, _FULL_STOP, _OTHER = (1 << bit for bit in range(6))


def _classify_byte(char: str) -> int:
    """Return a byte's character class flag. Non-ASCII bytes count as lowercase letters."""
    if char.islower() or not char.isascii():
        return _LOWER
    if char.isalnum():
        return _UPPER if char.isupper() else _DIGIT
    return _SYMBOL if char in SYMBOLS else _FULL_STOP if char in ".!?" else _OTHER


_BYTE_CLASSES = np.array([_classify_byte(chr(byte)) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class Labeller:
    """Votes based on the fraction of a text's words with a ``trait``, and abstains between its two thresholds."""

    trait: str
    junk_at: float
    good_at: float

    def votes(self, fractions: np.ndarray) -> np.ndarray:
        scaled = (fractions - self.junk_at) / (self.good_at - self.junk_at)
        return np.select([scaled <= 0, scaled >= 1], [JUNK, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("has_symbol", junk_at=0.15, good_at=0.02),
    Labeller("is_shouted", junk_at=0.4, good_at=0.1),
    Labeller("is_plain", junk_at=0.45, good_at=0.65),
    Labeller("is_stop_word", junk_at=0.03, good_at=0.12),
    Labeller("ends_sentence", junk_at=0.5, good_at=0.25),
    Labeller("repeats_last_word", junk_at=0.2, good_at=0.05),
    Labeller("repeats_recent_word", junk_at=0.3, good_at=0.12),
    Labeller("repeats_word_pair", junk_at=0.45, good_at=0.2),
    Labeller("repeats_phrase", junk_at=0.3, good_at=0.1),
)


class WordTraits:
    """Per-word features for a batch of texts: ``hashes``, ``shapes`` and named boolean ``flags``."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedBatch(texts)
        data, offsets = flatten_binary(words.vocabulary)
        # Pad with one byte in case the vocabulary ends with an empty word.
        byte_classes = _BYTE_CLASSES[
            np.append(data, data[-1:] if len(data) else np.uint8(0))
        ]
        class_masks = np.bitwise_or.reduceat(byte_classes, offsets[:-1])
        last_classes = byte_classes[offsets[1:] - 1]
        lowercased = pc.ascii_lower(words.vocabulary.view(pa.string()))
        vocabulary_flags = {
            "has_symbol": class_masks & _SYMBOL != 0,
            "is_shouted": class_masks & (_UPPER | _LOWER) == _UPPER,
            "is_plain": class_masks == _LOWER,
            "is_stop_word": pc.is_in(lowercased, pa.array(sorted(STOP_WORDS))).to_numpy(
                zero_copy_only=False
            ),
            "ends_sentence": last_classes == _FULL_STOP,
        }
        self.text_numbers = words.text_numbers()
        self.hashes = hash_values(lowercased)[words.ids]
        self.shapes = (class_masks.astype(np.uint64) << np.uint64(8) | last_classes)[
            words.ids
        ]

        text_word_keys = self.text_numbers * len(words.vocabulary) + words.ids
        lag_matches = [
            text_word_keys == _lag(text_word_keys, distance) for distance in (1, 2, 3)
        ]
        bigram_hashes = self._joined(mixed(text_word_keys.view(np.uint64)), 1)
        self.flags = {
            name: values[words.ids] for name, values in vocabulary_flags.items()
        } | {
            "repeats_last_word": lag_matches[0],
            "repeats_recent_word": np.any(lag_matches, axis=0),
            "repeats_word_pair": _flag_repeats(bigram_hashes),
            "repeats_phrase": _flag_repeats(self._joined(bigram_hashes, 2)),
        }

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        counts = self.words.counts
        fractions = (
            sum_runs(self.flags[labeller.trait], self.words.offsets)
            / np.maximum(counts, 1)
            for labeller in labellers
        )
        votes = np.stack(
            [
                labeller.votes(fraction)
                for labeller, fraction in zip(labellers, fractions)
            ],
            axis=1,
        )
        return np.where(counts[:, None] >= MIN_WORDS, votes, ABSTAIN)

    def _joined(self, hashes: np.ndarray, distance: int) -> np.ndarray:
        """Combine each hash with the hash ``distance`` words earlier in the same text."""
        is_same_text = self.text_numbers == _lag(self.text_numbers, distance)
        return mixed(hashes) + np.roll(hashes, distance) * is_same_text


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and the conditional vote probabilities ``confusion[labeller, vote, is_good]``."""

    good_share: float
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, weights: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Fit by expectation-maximisation on the distinct rows of ``votes``, with text counts as ``weights``."""
        # Junk fails varying checks while good text passes all, so initially label rows with two or more junk votes as junk.
        p_good = np.where((votes == JUNK).sum(axis=1) >= 2, 0.0, 1.0)
        one_hot_votes = votes[:, :, None] == np.arange(3)
        # One pseudo-example per class, on which the labellers are mostly right, resolves ambiguity in the data.
        pseudocounts = np.array([[0.5, 0.02], [0.2, 0.18], [0.3, 0.8]])
        for _ in range(max_iterations):
            class_weights = weights[:, None] * np.stack([1 - p_good, p_good], axis=1)
            counts = (
                np.einsum("plv,pc->lvc", one_hot_votes, class_weights) + pseudocounts
            )
            model = cls(
                (class_weights[:, 1].sum() + 1) / (weights.sum() + 2),
                counts / counts.sum(axis=1, keepdims=True),
            )
            p_good, previous_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, previous_p_good, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.confusion * [1 - self.good_share, self.good_share]
        return (joint[:, JUNK, 0] + joint[:, GOOD, 1]) / joint[:, [JUNK, GOOD]].sum(
            axis=(1, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of ``votes``, ignoring abstentions."""
        log_ratios = np.log(self.confusion[:, :, 1] / self.confusion[:, :, 0])
        log_ratios[:, ABSTAIN] = 0
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )


def _lag(values: np.ndarray, distance: int) -> np.ndarray:
    """Shift ``values`` right by ``distance`` positions, filling with -1."""
    return np.concatenate([np.full(distance, -1), values])[: len(values)]


def _flag_repeats(hashes: np.ndarray) -> np.ndarray:
    """Flag previously seen values. Dictionary codes are sequential, so only new values exceed the running maximum."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return codes <= _lag(np.maximum.accumulate(codes), 1)
