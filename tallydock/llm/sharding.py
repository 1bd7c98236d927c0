"""Size-balanced sharding using histogram sort.

Splitters are found by counting, not by sampling: each pass counts the exact bytes between probe keys,
and the next pass probes only around the splitters that are still out of tolerance. The passes read a
narrow table of keys and sizes. The full rows are shuffled once, at the end. See Solomonik and
Kalé, "Highly Scalable Parallel Sorting" (2010).
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.corpus import (
    get_shuffle_partitions,
    make_unique_column_name,
    text_or_empty,
)
from tallydock.session import scratch_scope, scratch_table

ID_BYTES = 8
_TIEBREAK_BITS = 24
_PROBES_PER_PASS = 8_192
_MIN_PROBES_PER_RANGE = 4


@dataclass(frozen=True, order=True)
class Splitter:
    """A range boundary just below ``key``, with the exact byte and row counts below it."""

    key: int
    bytes_below: int
    rows_below: int


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    task_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Partition rows into ``n_shards`` shards of nearly equal byte size, adding ``size``, ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its text (0 if null), plus 8 for its id. Rows are
    sorted by a hash of their text, and slots are zero-based within a shard. Each boundary lies within
    ``tolerance`` times the mean shard size of its ideal position, or else within half the largest row.
    Identical texts are adjacent, and are split across shards only when these bounds require it.

    A shard is sorted in ranges of about ``task_bytes``, so it may exceed the capacity of a single task.
    The result is independent of ``task_bytes`` and the input partitioning. Duplicate rows share a shard
    and get separate slots. A null id is treated like any other id. With few rows, some shards stay empty.
    Existing columns are preserved unless an output column has the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    with_size = documents.withColumn(
        "size", F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES
    )
    sort_key = _sort_key(seed)

    with scratch_scope(documents.sparkSession):
        keys = scratch_table(with_size.select(sort_key.alias("key"), "size"))
        n_bytes, n_rows, max_row_bytes = (
            keys.agg(F.sum("size"), F.count("*"), F.max("size")).fillna(0).first()
        )
        ranges_per_shard = math.ceil(
            max(n_bytes / task_bytes, get_shuffle_partitions(documents)) / n_shards
        )
        n_ranges = n_shards * ranges_per_shard
        targets = [n_bytes * i // n_ranges for i in range(1, n_ranges)]
        full_range = (Splitter(0, 0, 0), Splitter(1 << 62, n_bytes, n_rows))
        splitters = find_splitters(
            keys, full_range, targets, tolerance * n_bytes / n_shards, max_row_bytes
        )

    rows_below = np.array([0, *[splitter.rows_below for splitter in splitters]])
    slot_offsets = F.lit(
        rows_below - np.repeat(rows_below[::ranges_per_shard], ranges_per_shard)
    )
    partition_col = make_unique_column_name(with_size, "part")
    partition_window = Window.partitionBy(partition_col).orderBy(
        sort_key, "doc_id", "size"
    )
    return (
        with_size.withColumn(
            partition_col,
            _find_range_index(sort_key, [splitter.key for splitter in splitters]),
        )
        .repartitionById(n_ranges, partition_col)
        .withColumn("shard", F.expr(f"int({partition_col} div {ranges_per_shard})"))
        .withColumn(
            "slot",
            F.get(slot_offsets, partition_col)
            + F.row_number().over(partition_window)
            - 1,
        )
        .drop(partition_col)
    )


def write_shards(
    documents: DataFrame, output_dir: str, n_shards: int, **options
) -> None:
    """Write the result of :func:`shard_documents` as Parquet to a new ``output_dir``, partitioned by ``shard``."""
    sharded = shard_documents(documents, n_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    keys: DataFrame,
    full_range: tuple[Splitter, Splitter],
    targets: Sequence[int],
    tolerance_bytes: float,
    max_row_bytes: int,
) -> list[Splitter]:
    """For each ascending target, find a splitter with that many bytes below it, within ``tolerance_bytes``.

    ``keys`` has the columns ``key`` and ``size``, with all keys inside ``full_range``. A group
    of identical texts is split only if it is larger than ``max_row_bytes``.
    """

    def get_nearest_splitter(target: int) -> Splitter:
        return min(
            search_ranges[target],
            key=lambda splitter: abs(splitter.bytes_below - target),
        )

    def needs_refinement(target: int) -> bool:
        low, high = search_ranges[target]
        min_width = (
            1
            if high.bytes_below - low.bytes_below > max_row_bytes
            else 1 << _TIEBREAK_BITS
        )
        can_split = (
            high.key - low.key > min_width and high.rows_below - low.rows_below > 1
        )
        return (
            can_split
            and abs(get_nearest_splitter(target).bytes_below - target) > tolerance_bytes
        )

    search_ranges = dict.fromkeys(targets, full_range)
    while pending_targets := [
        target for target in search_ranges if needs_refinement(target)
    ]:
        splitters_by_range = _count_below_probes(
            keys, sorted({search_ranges[target] for target in pending_targets})
        )
        for target in pending_targets:
            # Bisect one step at a time so that the splitter doesn't depend on the number of probes per pass.
            probes = splitters_by_range[search_ranges[target]]
            left, right = 0, len(probes) - 1
            while right - left > 1 and needs_refinement(target):
                middle = (left + right) // 2
                left, right = (
                    (middle, right)
                    if probes[middle].bytes_below <= target
                    else (left, middle)
                )
                search_ranges[target] = (probes[left], probes[right])
    return sorted(map(get_nearest_splitter, targets))


def _count_below_probes(
    keys: DataFrame, ranges: Sequence[tuple[Splitter, Splitter]]
) -> dict[tuple[Splitter, Splitter], list[Splitter]]:
    """Count the bytes and rows below evenly spaced probes in each range, endpoints included, in one pass."""
    bins_per_range = 1 << int(
        math.log2(max(_PROBES_PER_PASS // len(ranges), _MIN_PROBES_PER_RANGE))
    )
    probes = {
        (low, high): range(
            low.key, high.key + 1, max((high.key - low.key) // bins_per_range, 1)
        )
        for low, high in ranges
    }
    bounds = sorted(set().union(*probes.values()))
    histogram = keys.groupBy(_find_range_index(F.col("key"), bounds)).agg(
        F.sum("size"), F.count("*")
    )
    bin_totals = {
        bin_index: (n_bytes, n_rows)
        for bin_index, n_bytes, n_rows in histogram.collect()
    }

    splitters_by_range = {}
    for (low, high), range_probes in probes.items():
        splitters_by_range[low, high] = splitters = [low]
        for probe in range_probes[1:]:
            n_bytes, n_rows = bin_totals.get(bisect.bisect_left(bounds, probe), (0, 0))
            splitters.append(
                Splitter(
                    probe,
                    splitters[-1].bytes_below + n_bytes,
                    splitters[-1].rows_below + n_rows,
                )
            )
    return splitters_by_range


def _sort_key(seed: int) -> Column:
    """Build a 62-bit key: a text hash, then an id hash as a tiebreaker so that large duplicate groups can be split."""
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), text_or_empty()), 2 + _TIEBREAK_BITS
    )
    return F.shiftleft(text_hash, _TIEBREAK_BITS) + F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _TIEBREAK_BITS
    )


def _find_range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Return the key's range index: the number of ascending ``bounds`` less than or equal to it."""
    sorted_bounds = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def search_bounds(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(sorted_bounds, keys.to_numpy(), "right").astype(np.int32)
        )

    return search_bounds(key)
