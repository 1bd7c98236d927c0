"""Exact substring deduplication across documents, using suffix arrays.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A single
suffix array would be many times the size of the corpus, so it is built in independent buckets:

1. Suffixes that share their first ``min_bytes`` have the same anchor (see ``anchors``), which is
   their partition key. Those whose anchor occurs in no other text can't be duplicates and aren't sorted.
2. Adjacent suffixes with the same anchor are shuffled as one segment. Segments overlap and would total five
   times the input size. So the text is first shuffled in longer regions, which are colocated with their exact
   and near duplicates before being split. Only the earliest of identical documents, regions or segments is kept.
3. Each task sorts its suffixes block by block (see ``suffix_sorting``). Identical windows are then
   adjacent, and all except those of the earliest document are marked for removal.
4. A hot anchor, which occurs in many distinct segments, would skew its bucket. Its suffixes are
   repartitioned individually by their full window, and sorted after a second shuffle.

Hashes are used only to partition suffixes. Windows are compared on their actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.anchors import Anchors
from tallydock.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    sliding_uint64_view,
    flatten_binary,
    mixed,
    lengths_to_offsets,
    aggregate_over_runs,
    concat_ranges,
    find_run_offsets,
)
from tallydock.llm.corpus import ROW_KEY, bind_once, text_bytes, text_key, join_results
from tallydock.llm.suffix_sorting import iter_suffix_array_buckets
from tallydock.llm.transport import (
    PAYLOAD_SCHEMA,
    compute_bucket_count,
    shuffle_to_buckets,
    pack_records,
    unpack_records,
)
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.session import scratch_table

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# A byte range of a document. It is a candidate if ``bytes`` is non-empty, and otherwise marked for removal.
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "route": pa.uint32(),
        "is_crowded": pa.bool_(),
        "bytes": pa.binary(),
    }
)
_SEGMENT_SORT_KEYS = [(name, "ascending") for name in (*ROW_KEY, "start")]
# Bytes of text processed at a time, sized so that the working arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 19
_RUNS_PER_REGION = 32


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 16 << 20,
    crowd: int = 128,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed ranges as zero-based UTF-8 byte offsets (``start`` and exclusive
    ``stop``), and ``kept_bytes``, the remaining bytes. A span boundary may fall inside a character. Substrings are
    matched against the original input and never cross documents; repeats within one document are kept.

    Each task processes the suffixes of about ``bucket_bytes`` of text, and needs up to twenty times that in
    memory. An anchor seen ``crowd`` times in that much text is split as a hot key. Neither setting changes the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null id are
    excluded from matching, and rows with the same id aren't matched against each other. Existing
    columns are preserved unless an output column has the same name.
    """
    if min_bytes < 8 or crowd < 1:
        raise ValueError(
            "Strings must have at least 8 bytes, and a crowd at least one member."
        )
    texts = documents.select(F.col("doc_id").cast("bigint"), text_key(), text_bytes())
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("bytes") >= min_bytes))

    digests = scratch_table(
        texts.selectExpr(
            *ROW_KEY, "length(bytes) AS size", "unhex(sha2(bytes, 256)) AS digest"
        )
    )
    originals = digests.groupBy("digest", "text_key").agg(
        F.min("doc_id").alias("first_id")
    )
    duplicates = lookup_join(digests, originals, ["digest", "text_key"]).filter(
        "doc_id > coalesce(first_id, doc_id)"
    )
    duplicates = duplicates.selectExpr(
        *ROW_KEY, "array(struct(0 AS start, size AS stop)) AS removed_spans"
    ).distinct()

    n_buckets = compute_bucket_count(
        documents, digests.agg(F.sum("size")).first()[0] or 0, bucket_bytes
    )
    anchors = Anchors(min_bytes, n_buckets, bucket_bytes, crowd)
    shared_anchors = originals.join(anchors.shared(texts), "text_key").selectExpr(
        "first_id AS doc_id", "text_key", "anchors"
    )
    candidates = join_results(
        documents.select("doc_id", "text"), shared_anchors
    ).filter("anchors IS NOT NULL")
    candidates = candidates.select(
        F.col("doc_id").cast("bigint"), text_key(), text_bytes(), "anchors"
    )

    payloads = candidates.sortWithinPartitions(*ROW_KEY).mapInArrow(
        partial(_emit_candidate_regions, anchors), PAYLOAD_SCHEMA
    )
    for stage in (
        _emit_anchor_segments,
        _find_bucket_duplicates,
        _find_bucket_duplicates,
    ):
        payloads = shuffle_to_buckets(payloads, n_buckets).mapInArrow(
            partial(stage, anchors), PAYLOAD_SCHEMA
        )
    schema = f"doc_id bigint, text_key bigint, removed_spans {_SPANS_TYPE}"
    spans = shuffle_to_buckets(payloads, n_buckets).mapInArrow(
        _collect_spans_per_document, schema
    )

    with_spans = join_results(documents, union_by_name(spans, duplicates))
    with_spans = with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    )
    return with_spans.withColumn(
        "kept_bytes",
        bind_once(
            text_bytes(), lambda data: _strip_spans(data, F.col("removed_spans"))
        ),
    )


def _strip_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")


def _emit_candidate_regions(
    anchors: Anchors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, anchors.chunk_bytes):
        regions = [
            _find_candidate_regions(block, anchors)
            for block in rebatch_by_bytes([chunk], _BLOCK_BYTES)
        ]
        yield _pack_segments(
            *_separate_duplicates(pa.concat_batches(regions)), anchors.n_buckets
        )


def _emit_anchor_segments(
    anchors: Anchors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    regions, removals = _unpack_segments(batches)
    segments = [
        _split_by_anchor(block, anchors)
        for block in rebatch_by_bytes([regions], _BLOCK_BYTES)
    ]
    originals, duplicates = _separate_duplicates(
        pa.concat_batches([regions[:0], *segments])
    )
    yield _pack_segments(
        originals, pa.concat_batches([*removals, duplicates]), anchors.n_buckets
    )


def _find_bucket_duplicates(
    anchors: Anchors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates, removals = _unpack_segments(batches)
    regular_segments = candidates.filter(pc.invert(candidates["is_crowded"]))
    removals += [
        _find_repeated_windows(block, anchors.window)
        for block in _split_into_blocks(regular_segments)
    ]
    yield _pack_segments(
        regular_segments[:0], pa.concat_batches(removals), anchors.n_buckets
    )

    for block in rebatch_by_bytes(
        [candidates.filter(candidates["is_crowded"])], _BLOCK_BYTES
    ):
        yield _pack_segments(
            *_separate_duplicates(_explode_windows(block, anchors.window)),
            anchors.n_buckets,
        )


def _collect_spans_per_document(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans = _merge_spans(unpack_records(batches, _SEGMENT_SCHEMA))
    offsets = find_run_offsets(*[spans[name].to_numpy() for name in ROW_KEY])
    span_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), spans.select(["start", "stop"]).to_struct_array()
    )
    yield spans.select(ROW_KEY).take(offsets[:-1]).append_column(
        "removed_spans", span_lists
    )


def _build_segments(
    documents: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    **candidate_columns,
) -> pa.RecordBatch:
    """Build segments of the given rows. They are marked for removal unless ``candidate_columns`` supplies ``bytes``."""
    columns = {name: documents[name].take(rows) for name in ROW_KEY}
    columns |= {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
    removal_defaults = {
        "route": columns["text_key"].to_numpy().astype(np.uint32),
        "is_crowded": np.zeros(len(rows), bool),
        "bytes": pa.repeat(b"", len(rows)),
    }
    return pa.record_batch(
        columns | removal_defaults | candidate_columns, _SEGMENT_SCHEMA
    )


def _pack_segments(
    candidates: pa.RecordBatch, removals: pa.RecordBatch, n_buckets: int
) -> pa.RecordBatch:
    segments = pa.concat_batches([candidates, _merge_spans(removals)])
    # Within a bucket the routing key only selects a block, so truncate it to reduce the shuffle size.
    routing_keys = segments["route"].to_numpy()
    segments = segments.set_column(
        _SEGMENT_SCHEMA.names.index("route"), "route", pa.array(routing_keys >> 23)
    )
    return pack_records(segments, routing_keys, n_buckets)


def _unpack_segments(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
    """Unpack a bucket into deduplicated candidates and segments marked for removal."""
    segments = unpack_records(batches, _SEGMENT_SCHEMA)
    is_candidate = pc.binary_length(segments["bytes"]).to_numpy() > 0
    originals, duplicates = _separate_duplicates(segments.filter(is_candidate))
    # Shuffle order is nondeterministic. Sort so that a retried task routes each window the same way.
    return originals.sort_by(_SEGMENT_SORT_KEYS), [
        segments.filter(~is_candidate),
        duplicates,
    ]


def _find_candidate_regions(
    documents: pa.RecordBatch, anchors: Anchors
) -> pa.RecordBatch:
    """Find regions with shared anchors. Anchors determine boundaries and routing, so duplicates are treated alike."""
    starts, n_windows, anchor_hashes = anchors.runs(*flatten_binary(documents["bytes"]))
    shared_anchors = np.sort(documents["anchors"].flatten().to_numpy())
    entries = shared_anchors[
        np.minimum(
            np.searchsorted(shared_anchors, anchor_hashes << 1), len(shared_anchors) - 1
        )
    ]
    starts, n_windows, entries = (
        values[entries >> 1 == anchor_hashes] for values in (starts, n_windows, entries)
    )

    window_offsets = lengths_to_offsets(n_windows)
    bounds = find_run_offsets(
        starts - window_offsets[:-1],
        entries & 1,
        np.cumsum((entries >> 1) % _RUNS_PER_REGION == 0),
    )
    routing_keys = np.minimum.reduceat(mixed(entries.view(np.uint64)), bounds[:-1])
    doc_segments = documents.append_column("start", np.zeros(len(documents), np.int32))
    return _slice_segments(
        doc_segments,
        starts[bounds[:-1]],
        np.diff(window_offsets[bounds]),
        routing_keys,
        entries[bounds[:-1]] & 1 == 1,
        anchors,
    )


def _split_by_anchor(regions: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    data, offsets = flatten_binary(regions["bytes"])
    starts, n_windows, anchor_hashes = anchors.runs(data, offsets)
    is_hot = regions["is_crowded"].to_numpy(zero_copy_only=False)[
        np.searchsorted(offsets, starts, "right") - 1
    ]
    return _slice_segments(
        regions,
        starts,
        n_windows,
        mixed(anchor_hashes.view(np.uint64)),
        is_hot,
        anchors,
    )


def _slice_segments(
    sources: pa.RecordBatch,
    starts: np.ndarray,
    n_windows: np.ndarray,
    routing_keys: np.ndarray,
    is_hot: np.ndarray,
    anchors: Anchors,
) -> pa.RecordBatch:
    """Slice segments of ``n_windows`` windows at ``starts``, which are offsets into the concatenated ``sources``."""
    data, offsets = flatten_binary(sources["bytes"])
    # Route segments with hot anchors by content, so that they are deduplicated before being split.
    first_starts = starts[is_hot]
    last_starts = (starts + n_windows - 1)[is_hot]
    routing_keys = routing_keys.astype(np.uint32)
    routing_keys[is_hot] = mixed(
        _hash_windows(data, first_starts, anchors.window)
    ) + _hash_windows(data, last_starts, anchors.window)

    rows = np.searchsorted(offsets, starts, "right") - 1
    lengths = n_windows + anchors.window - 1
    texts = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    starts = starts - offsets[rows] + sources["start"].to_numpy()[rows]
    return _build_segments(
        sources,
        rows,
        starts,
        starts + lengths,
        route=routing_keys,
        is_crowded=is_hot,
        bytes=texts,
    )


def _separate_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into originals and exact duplicates of an earlier document's, which are marked for removal."""
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    starts, stops = (
        segments[name].to_numpy()[is_duplicate] for name in ("start", "stop")
    )
    return segments.filter(~is_duplicate), _build_segments(
        segments, np.flatnonzero(is_duplicate), starts, stops
    )


def _split_into_blocks(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split segments into blocks of about ``_BLOCK_BYTES``, keeping each routing key in one block."""
    segments = segments.take(np.argsort(segments["route"].to_numpy()))
    key_offsets = find_run_offsets(segments["route"].to_numpy())
    bounds = key_offsets[
        find_run_offsets(
            flatten_binary(segments["bytes"])[1][key_offsets[:-1]] // _BLOCK_BYTES
        )
    ]
    return (segments[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _enumerate_windows(
    segments: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated segment bytes, and each window's position in them, segment index and document offset."""
    data, offsets = flatten_binary(segments["bytes"])
    n_windows = np.diff(offsets) - window_size + 1
    rows = np.repeat(np.arange(len(segments)), n_windows)
    return (
        data,
        concat_ranges(offsets[:-1], n_windows),
        rows,
        concat_ranges(segments["start"].to_numpy(), n_windows),
    )


def _windows_to_uint64(
    uint64_view: np.ndarray, positions: np.ndarray, window_size: int
) -> list[np.ndarray]:
    """Return all bytes of each window as uint64 columns."""
    return [
        uint64_view[positions + offset].view(np.uint64)
        for offset in (*range(0, window_size - 8, 8), window_size - 8)
    ]


def _hash_windows(
    data: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for word in _windows_to_uint64(sliding_uint64_view(data), positions, window_size):
        hashes = mixed(hashes + word)
    return hashes


def _explode_windows(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, positions, rows, starts = _enumerate_windows(segments, window_size)
    texts = to_binary_array(
        sliding_window_view(data, window_size)[positions].ravel(),
        np.arange(len(positions) + 1) * window_size,
    )
    routing_keys = _hash_windows(data, positions, window_size).astype(np.uint32)
    return _build_segments(
        segments, rows, starts, starts + window_size, route=routing_keys, bytes=texts
    )


def _find_repeated_windows(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Scan the segments' suffix array, and mark for removal each window that also occurs in an earlier document."""
    data, positions, rows, starts = _enumerate_windows(segments, window_size)
    uint64_view = sliding_uint64_view(data)
    doc_ids = segments["doc_id"].to_numpy()[rows]
    is_duplicate = np.zeros(len(positions), bool)
    for suffixes in iter_suffix_array_buckets(data, positions):
        group_offsets = find_run_offsets(
            *_windows_to_uint64(uint64_view, positions[suffixes], window_size)
        )
        is_duplicate[suffixes] = doc_ids[suffixes] > aggregate_over_runs(
            np.minimum, doc_ids[suffixes], group_offsets
        )

    bounds = find_run_offsets(rows, is_duplicate)
    duplicate_runs = np.flatnonzero(is_duplicate[bounds[:-1]])
    return _build_segments(
        segments,
        rows[bounds[duplicate_runs]],
        starts[bounds[duplicate_runs]],
        starts[bounds[duplicate_runs + 1] - 1] + window_size,
    )


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping and adjacent spans, and return them ordered by document and start."""
    spans = spans.sort_by(_SEGMENT_SORT_KEYS)
    doc_offsets = find_run_offsets(*[spans[name].to_numpy() for name in ROW_KEY])
    # Shift each document into a disjoint range, so that one running maximum works across all of them.
    bases = np.repeat(np.arange(len(doc_offsets) - 1) << 32, np.diff(doc_offsets))
    starts = bases + spans["start"].to_numpy()
    max_stops = np.maximum.accumulate(bases + spans["stop"].to_numpy())
    bounds = find_run_offsets(np.cumsum(starts > np.roll(max_stops, 1)))
    first_rows = bounds[:-1]
    last_rows = bounds[1:] - 1
    return _build_segments(
        spans, first_rows, (starts - bases)[first_rows], (max_stops - bases)[last_rows]
    )
