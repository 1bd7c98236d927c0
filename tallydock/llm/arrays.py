"""Helpers for tasks that work on batches of texts as Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 256


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "bytes"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as ``column`` plus per-row overhead reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_texts(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Apply :func:`rebatch_by_bytes` to a single array of texts."""
    return (
        chunk["bytes"]
        for chunk in rebatch_by_bytes([pa.record_batch({"bytes": texts})], target_bytes)
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``items`` at ``offsets``. Inverse of :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run, returning 0 for empty runs. ``offsets`` must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def aggregate_over_runs(
    agg_func: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return ``agg_func`` over each value's entire run, like a window function. Runs must be non-empty."""
    return np.repeat(agg_func.reduceat(values, offsets[:-1]), np.diff(offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding view of the eight bytes at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


class TokenizedBatch:
    """A batch of texts tokenized into words on ASCII whitespace.

    ``vocabulary`` holds the distinct words, ``ids`` the vocabulary index of each word in order,
    and ``offsets`` the start of each text in ``ids``.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        # Leading or trailing whitespace produces an empty token. It stays in the vocabulary, unused.
        ids = encoded.indices.to_numpy()
        is_word = ids != self.vocabulary.index(b"").as_py()
        self.ids = ids[is_word]
        self.counts = sum_runs(
            is_word, lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        )
        self.offsets = lengths_to_offsets(self.counts)

    def text_numbers(self) -> np.ndarray:
        """For each word, return the index of its text in the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value that is deterministic across processes."""
    data, offsets = flatten_binary(values)
    lengths = np.diff(offsets)
    indexed_bytes = (concat_ranges(np.ones_like(lengths), lengths) << 8 | data).view(
        np.uint64
    )
    return mixed(sum_runs(mixed(indexed_bytes * GOLDEN_RATIO_64), offsets))
