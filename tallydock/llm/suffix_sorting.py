"""Blockwise suffix sorting with a difference cover, for the text within a single task.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Suffixes whose position
modulo 7 is 0, 1 or 3 form the cover sample and are ranked first. For any two positions, some shift of
at most six puts both in the sample. Two suffixes with the same seven-byte prefix can therefore be
compared by two sample ranks, however long their common prefix, and each bucket is sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallydock.llm.arrays import sliding_uint64_view, find_run_offsets

PERIOD = 7
DIFFERENCE_COVER = (0, 1, 3)

# Maps each position in the first two periods to its sample index, or -1 if it is not sampled.
_SAMPLE_INDICES = np.full(2 * PERIOD, -1)
_SAMPLE_INDICES[
    [*DIFFERENCE_COVER, *[PERIOD + residue for residue in DIFFERENCE_COVER]]
] = range(2 * len(DIFFERENCE_COVER))
_SPLITTER_SAMPLES = 64


def iter_suffix_array_buckets(
    text: np.ndarray, starts: np.ndarray, bucket_size: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the suffixes at ``starts``, as indices into ``starts``, one bucket at a time.

    Each bucket has about ``bucket_size`` suffixes. Suffixes with the same seven-byte prefix share a bucket.
    """
    byte_windows = sliding_uint64_view(text)
    sample_ranks = _rank_sample_suffixes(byte_windows)
    prefix_keys = _get_prefix_keys(byte_windows, starts)
    stride = max(bucket_size // _SPLITTER_SAMPLES, 1)
    splitters = np.unique(np.sort(prefix_keys[::stride])[:: bucket_size // stride][1:])
    bucket_ids = np.searchsorted(splitters, prefix_keys, "right")
    for bucket_id in range(len(splitters) + 1):
        indices = np.flatnonzero(bucket_ids == bucket_id)
        indices = indices[np.argsort(prefix_keys[indices])]
        group_ids, tied = _find_ties(prefix_keys[indices])
        indices[
            tied[
                _rank_suffixes_by_sample(
                    starts[indices[tied]], group_ids[tied], sample_ranks
                )
            ]
        ] = indices[tied]
        yield indices


def _get_prefix_keys(byte_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the first seven bytes of each suffix as an integer sort key."""
    return (byte_windows[starts].astype(np.uint64) >> np.uint64(8)).view(np.int64)


def _find_ties(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's first occurrence, and the indices of all non-unique keys."""
    offsets = find_run_offsets(sorted_keys)
    run_lengths = np.diff(offsets)
    return np.repeat(offsets[:-1], run_lengths), np.flatnonzero(
        np.repeat(run_lengths > 1, run_lengths)
    )


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a much faster plain sort when each key and its index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _rank_sample_suffixes(byte_windows: np.ndarray) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Shifting by whole periods stays within the sample."""
    positions = (
        np.arange(len(byte_windows) // PERIOD + 2)[:, None] * PERIOD + DIFFERENCE_COVER
    ).ravel()
    unranked = np.flatnonzero(positions < len(byte_windows))
    # Positions past the end get the lowest ranks, in descending order, so that shorter suffixes sort first.
    ranks = np.arange(len(positions))[::-1].copy()
    available_ranks = unranked + len(positions) - len(unranked)
    keys = _get_prefix_keys(byte_windows, positions[unranked])
    step = len(DIFFERENCE_COVER)
    while len(unranked):
        order = _fast_argsort(keys)
        run_starts, tied = _find_ties(keys[order])
        unranked = unranked[order]
        ranks[unranked] = available_ranks[run_starts]
        unranked = unranked[tied]
        available_ranks = available_ranks[tied]
        keys = ranks[unranked] * len(ranks) + ranks[unranked + step]
        step = 2 * step
    return ranks


def _rank_suffixes_by_sample(
    starts: np.ndarray, group_ids: np.ndarray, sample_ranks: np.ndarray
) -> np.ndarray:
    """Rank suffixes by ``group_ids``, then lexicographically within each group.

    Each shift maps three residues into the sample, so one sort orders their suffixes. Two different
    residues share exactly one shift, and each residue appears in three. A suffix's overall rank is thus
    the sum of its ranks in its three sorts, with suffixes of the same residue counted only once.
    """
    periods, residues = np.divmod(starts, PERIOD)
    ranks = np.zeros(len(starts), np.int64)
    for shift in range(PERIOD):
        sample_indices = _SAMPLE_INDICES[residues + shift]
        indices = np.flatnonzero(sample_indices >= 0)
        shifted_ranks = sample_ranks[
            periods[indices] * len(DIFFERENCE_COVER) + sample_indices[indices]
        ]
        indices = indices[
            _fast_argsort(group_ids[indices] * len(sample_ranks) + shifted_ranks)
        ]
        ranks[indices] += np.arange(len(indices))
        residue_indices = indices[residues[indices] == -shift % PERIOD]
        ranks[residue_indices] -= (len(DIFFERENCE_COVER) - 1) * np.arange(
            len(residue_indices)
        )
    return ranks
