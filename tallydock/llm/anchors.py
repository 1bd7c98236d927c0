"""Candidate generation for detecting long substrings duplicated across texts.

The anchor (fingerprint) of a byte window is the minimum hash of its k-grams, as in Schleimer,
Wilkerson and Aiken, "Winnowing" (2003). Equal windows have equal anchors, so a window whose anchor
occurs in no other text cannot be duplicated there. Adjacent windows usually share an anchor, so only
about one record per twelve bytes is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm.arrays import (
    GOLDEN_RATIO_64,
    rebatch_by_bytes,
    sliding_uint64_view,
    flatten_binary,
    mixed,
    aggregate_over_runs,
    concat_ranges,
    find_run_offsets,
)
from tallydock.llm.transport import (
    PAYLOAD_SCHEMA,
    shuffle_to_buckets,
    pack_records,
    unpack_records,
)

# An anchor is a bucket id plus 32 hash bits. In its own column, the bucket id compresses away in a shuffle payload.
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "home": pa.uint32(),
        "check": pa.uint32(),
        "text_key": pa.int64(),
        "is_crowded": pa.bool_(),
    }
)
_WINDOWS_PER_STEP = 1 << 15
# Periodic text produces arbitrarily long runs of one anchor. Splitting them yields short runs that are mostly duplicates.
_MAX_RUN_LENGTH = 64


@dataclass(frozen=True)
class Anchors:
    """Computes anchors for sliding windows of ``window`` bytes, hash-partitioned into ``n_buckets``.

    An anchor is a hot key (``is_crowded``) if it could skew its bucket: it occurs at least ``crowd``
    times in one chunk of text, or ``crowd ** 2`` times overall.
    """

    window: int
    n_buckets: int
    chunk_bytes: int
    crowd: int

    def shared(self, texts: DataFrame) -> DataFrame:
        """For each ``text_key``, return the ``anchors`` of its ``bytes`` that are hot or occur in another text.

        Each entry is encoded as ``anchor << 1 | is_hot``. The hot flag is consistent across texts.
        """
        # Sort so that a retried task builds the same chunks and routes each record to the same bucket.
        sorted_texts = texts.select("text_key", "bytes").sortWithinPartitions(
            "text_key"
        )
        occurrences = shuffle_to_buckets(
            sorted_texts.mapInArrow(self._sight, PAYLOAD_SCHEMA), self.n_buckets
        )
        candidates = shuffle_to_buckets(
            occurrences.mapInArrow(self._compare, PAYLOAD_SCHEMA), self.n_buckets
        )
        return candidates.mapInArrow(
            self._per_text, "text_key bigint, anchors array<bigint>"
        )

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the windows within each text into runs sharing an anchor; return their starts, lengths and anchors."""
        crosses_boundary = np.zeros(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True

        run_batches = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            min_hashes = self._minima(
                data[start : start + _WINDOWS_PER_STEP + self.window - 1]
            )
            is_invalid = crosses_boundary[start : start + len(min_hashes)]
            run_offsets = _split_long_runs(
                find_run_offsets(min_hashes, is_invalid), _MAX_RUN_LENGTH
            )
            valid = np.flatnonzero(~is_invalid[run_offsets[:-1]])
            run_batches.append(
                (
                    start + run_offsets[valid],
                    np.diff(run_offsets)[valid],
                    mixed(min_hashes[run_offsets[valid]]),
                )
            )
        starts, lengths, hashes = map(np.concatenate, zip(*run_batches))
        return (
            starts,
            lengths,
            (hashes % np.uint64(self.n_buckets << 32)).view(np.int64),
        )

    def _minima(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum k-gram hash. Both the hashes and the sliding minimum are built by doubling."""
        hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
        width = 8
        while (step := min(width, self.window * 4 // 7 - width)) > 0:
            hashes = (
                (hashes[:-step] >> np.uint64(29) ^ hashes[:-step]) + hashes[step:]
            ) * GOLDEN_RATIO_64
            width = width + step
        span = 1
        while (step := min(span, self.window - width + 1 - span)) > 0:
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes

    def _sight(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, self.chunk_bytes):
            chunk = chunk.take(find_run_offsets(chunk["text_key"].to_numpy())[:-1])
            data, offsets = flatten_binary(chunk["bytes"])
            starts, _, anchors = self.runs(data, offsets)
            keys = np.repeat(
                chunk["text_key"].to_numpy(), np.diff(np.searchsorted(starts, offsets))
            )

            sorted_anchors = np.sort(anchors)
            shifted = sorted_anchors[self.crowd - 1 :]
            is_hot = np.isin(
                anchors, np.unique(shifted[shifted == sorted_anchors[: len(shifted)]])
            )
            # An anchor that is already hot within this chunk needs no comparison. Send one occurrence to
            # its own bucket to flag it as hot, and salt the rest to avoid skew.
            partition_keys = (anchors >> 32).view(np.uint64)
            hot_indices = np.flatnonzero(is_hot)
            salted_indices = np.delete(
                hot_indices, np.unique(anchors[hot_indices], return_index=True)[1]
            )
            partition_keys[salted_indices] = mixed(
                (anchors[salted_indices] ^ keys[salted_indices]).view(np.uint64)
            )

            columns = [
                (anchors >> 32).astype(np.uint32),
                anchors.astype(np.uint32),
                keys,
                is_hot,
            ]
            yield pack_records(
                pa.record_batch(columns, _OCCURRENCE_SCHEMA),
                partition_keys,
                self.n_buckets,
            )

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = unpack_records(batches, _OCCURRENCE_SCHEMA)
        occurrences = occurrences.take(np.argsort(_get_anchor_keys(occurrences)))
        offsets = find_run_offsets(_get_anchor_keys(occurrences))
        keys = occurrences["text_key"].to_numpy()
        is_hot = aggregate_over_runs(
            np.logical_or,
            occurrences["is_crowded"].to_numpy(zero_copy_only=False),
            offsets,
        )
        is_hot |= np.repeat(np.diff(offsets) >= self.crowd**2, np.diff(offsets))
        is_candidate = is_hot | (
            aggregate_over_runs(np.minimum, keys, offsets)
            != aggregate_over_runs(np.maximum, keys, offsets)
        )
        flagged = occurrences.drop_columns("is_crowded").append_column(
            "is_crowded", is_hot
        )
        yield pack_records(
            flagged.filter(is_candidate),
            keys[is_candidate].view(np.uint64),
            self.n_buckets,
        )

    def _per_text(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = unpack_records(batches, _OCCURRENCE_SCHEMA)
        keys = candidates["text_key"].to_numpy()
        entries = _get_anchor_keys(candidates) << 1 | candidates["is_crowded"].to_numpy(
            zero_copy_only=False
        )
        order = np.lexsort([entries, keys])
        order = order[find_run_offsets(keys[order], entries[order])[:-1]]
        text_offsets = find_run_offsets(keys[order])
        anchor_lists = pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), entries[order]
        )
        yield pa.record_batch(
            {"text_key": keys[order[text_offsets[:-1]]], "anchors": anchor_lists}
        )


def _split_long_runs(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Insert offsets so that no run is longer than ``max_length``."""
    n_parts = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], n_parts)
        + max_length * concat_ranges(np.zeros_like(n_parts), n_parts),
        offsets[-1],
    )


def _get_anchor_keys(occurrences: pa.RecordBatch) -> np.ndarray:
    return (
        occurrences["home"].to_numpy().astype(np.int64) << 32
        | occurrences["check"].to_numpy()
    )
