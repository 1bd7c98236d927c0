"""Helpers for broadcasting models, running batch functions on Python workers and shuffling many small records."""

from __future__ import annotations

import ctypes
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallydock.llm.arrays import find_run_offsets
from tallydock.llm.corpus import get_shuffle_partitions

Value = TypeVar("Value")

# Spark's per-row overhead outweighs a record of a few bytes, so a bucket's records are packed into one row.
PAYLOAD_SCHEMA = "bucket int, n_bytes bigint, parcel binary"


class CachedBroadcast(Generic[Value]):
    """Broadcasts an object of bounded size. Each worker deserializes it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._shared.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast variable. Jobs that depend on it can no longer run."""
        self._shared.destroy()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing the worker's freed memory to the OS after each task.

    Spark reuses Python workers, and their allocators retain freed memory. Each worker would otherwise
    stay at its peak memory usage, on top of the heap used by later shuffles.
    """

    def run_and_release_memory(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        # NumPy and the tokenizer allocate through libc. Only glibc provides malloc_trim.
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return df.mapInArrow(run_and_release_memory, schema)


def compute_bucket_count(df: DataFrame, total_bytes: int, bucket_bytes: int) -> int:
    """Return a bucket count that keeps the average size within ``bucket_bytes`` and all cores busy."""
    return max(get_shuffle_partitions(df), math.ceil(total_bytes / bucket_bytes))


def pack_records(
    records: pa.RecordBatch, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack records into ``PAYLOAD_SCHEMA`` rows. Records with equal unsigned ``partition_keys`` share a bucket."""
    # Otherwise Arrow's memory pool retains the memory used to build the records.
    pa.default_memory_pool().release_unused()
    bucket_ids = (partition_keys % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    records, bucket_ids = records.take(order), bucket_ids[order]
    offsets = find_run_offsets(bucket_ids)
    messages = [
        records[start:stop].serialize() for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "n_bytes": pa.array(map(len, messages), pa.int64()),
            "parcel": pa.array(
                [pa.compress(message, "zstd", asbytes=True) for message in messages],
                pa.binary(),
            ),
        }
    )


def shuffle_to_buckets(payloads: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition ``PAYLOAD_SCHEMA`` rows so that each task gets exactly one bucket."""
    return payloads.repartitionById(n_buckets, "bucket")


def unpack_records(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> pa.RecordBatch:
    """Decompress and deserialize all payloads in a task's bucket into a single record batch."""
    records = [
        pa.ipc.read_record_batch(
            pa.decompress(payload.as_buffer(), n_bytes.as_py(), "zstd"), schema
        )
        for batch in batches
        for payload, n_bytes in zip(batch["parcel"], batch["n_bytes"])
    ]
    return pa.concat_batches(records or [pa.RecordBatch.from_pylist([], schema)])
