"""SetSketch: small registers that can be merged like HyperLogLog's and compared like MinHash's.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element draws an
exponential value for each register. A register stores only the truncated logarithm of the minimum.
"""

from __future__ import annotations

import numpy as np

from tallydock.llm.arrays import GOLDEN_RATIO_64, mixed

N_REGISTERS = 128
REGISTER_TYPE = np.dtype("<u2")
# The paper's base and rate for 16-bit registers, suitable for sets of up to 10**18 elements.
BASE = 1.001
RATE = 20

_JACCARD_GRID = np.linspace(0, 1, 101)
# The false negative probability for a pair at the threshold is below exp(-margin).
_LOG_LIKELIHOOD_MARGIN = 18


def compute_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated element ``hashes``.

    Each element generates ascending values from a Poisson process, each assigned to a random register. It
    can therefore stop once it exceeds its set's largest register minimum, usually after the first draw.
    """
    minima = np.full((len(sizes), N_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(hashes))
    n_draws = 0
    while len(hashes):
        draw_indices = np.arange(
            n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64
        )
        random_bits = mixed(hashes + GOLDEN_RATIO_64 * draw_indices[:, None])
        points = last_points + np.cumsum(
            -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) / 2**52),
            axis=0,
        )
        flat_indices = set_ids * N_REGISTERS + (
            random_bits.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_draws = n_draws + len(draw_indices)
    registers = np.floor(1 - np.log(minima / (N_REGISTERS * RATE)) / np.log(BASE))
    return registers.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise into the sketches of their sets' unions."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimates from pairs of sketches and the sizes of their non-empty sets."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._n_above = (left > right).sum(axis=1)
        self._n_below = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        # Grid search for the maximum-likelihood estimate, to within 0.01.
        self.similarity = (
            _JACCARD_GRID[
                self._log_likelihood(_JACCARD_GRID[:, None] * self._most).argmax(axis=0)
            ]
            * self._most
        )

    def could_reach(self, threshold: float) -> np.ndarray:
        """Return False for pairs that a likelihood-ratio test confidently places below the threshold."""
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(np.maximum(self.similarity, threshold), self._most)
        )
        log_likelihood_ratio = (
            self._log_likelihood(self.similarity) - threshold_log_likelihood
        )
        return (self._most >= threshold) & (
            log_likelihood_ratio < _LOG_LIKELIHOOD_MARGIN
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_register_greater(size_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -(size_fraction - (1 - size_fraction) * similarity) * (BASE - 1) / BASE
            ) / np.log(BASE)

        prob_above = prob_register_greater(self._left_share)
        prob_below = prob_register_greater(1 - self._left_share)
        n_equal = N_REGISTERS - self._n_above - self._n_below
        outcomes = (
            (self._n_above, prob_above),
            (self._n_below, prob_below),
            (n_equal, 1 - prob_above - prob_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)
