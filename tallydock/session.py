"""Spark session setup, shared scratch storage, and parallel execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallydock.sources.filesystem import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state retains a row per shipment or order indefinitely, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default cache size of 100, and each eviction costs a recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("tallydock")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names and every executor can reach.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallydock-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is slower to write than :func:`checkpoint` but better for repeated reads.

    Parquet allows column pruning and gives Spark size statistics for join planning, so it can
    broadcast a small result and shuffle a large one.
    """
    path = f"{_SCRATCH_SCOPE.get() or get_shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created within the block in a new directory, and delete it on exit."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    scope_name = f"scope-{uuid.uuid4().hex}"
    token = _SCRATCH_SCOPE.set(shared_dir.url(scope_name))
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        shared_dir.remove(scope_name)


def map_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 5,
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so straggler tasks overlap with other jobs.

    Results preserve the order of ``items``, and jobs inherit the caller's job group and scratch scope.
    """
    return list(imap_parallel(spark, job, items, at_once))


def imap_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 5,
) -> Iterator[Result]:
    """Like :func:`map_parallel`, but yield results in input order as they become available.

    A failed job doesn't block later results. The first exception is re-raised after all successful results are yielded.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        yield from (future.result() for future in futures if future.exception() is None)
    for future in futures:
        future.result()


def run_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently using :func:`map_parallel`."""
    return map_parallel(spark, lambda job: job(), jobs)
