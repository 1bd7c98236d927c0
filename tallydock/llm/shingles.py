"""Word-level shingling: represent a text as its set of word n-grams.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width has a single shingle containing all its words. A text with no words has no shingles.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.arrays import (
    TokenizedBatch,
    hash_values,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``text`` as tuples of words."""
    words = text.lower().split()
    return set(zip(*[words[shift:] for shift in range(min(width, len(words)))]))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes, sorted and deduplicated per text, and the count per text."""
    words = TokenizedBatch(pc.ascii_lower(texts.view(pa.string())))
    word_hashes = hash_values(words.vocabulary)[words.ids]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)

    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes = mixed(
            hashes
            + word_hashes.take(starts + shift, mode="clip")
            * (starts + shift < text_ends)
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in itertools.pairwise(offsets):
        hashes[start:stop].sort()
    unique_indices = find_run_offsets(text_ends, hashes)[:-1]
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
