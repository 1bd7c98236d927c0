"""Tests for Python worker memory. Workers are reused across tasks, so retained memory affects later operators."""

import multiprocessing
import os
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tallydock.llm.near_duplicates import cluster_near_duplicates
from tallydock.llm.queries import export_tokens
from tallydock.session import build_session
from tests.llm.support import corpus, replace_words, generate_prose


def get_worker_memory_mb(spark) -> dict[int, int]:
    def report_memory(batches):
        for _ in batches:
            rss_anon_kb = int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            yield pa.record_batch(
                {"process": [os.getpid()], "megabytes": [rss_anon_kb >> 10]}
            )

    # Tasks are assigned to idle workers round-robin.
    return dict(
        spark.range(4, numPartitions=4)
        .mapInArrow(report_memory, "process bigint, megabytes bigint")
        .collect()
    )


def workers_after_each_step(folder: str) -> dict[str, dict[int, int]]:
    with build_session(
        "local[1]",
        {"spark.sql.shuffle.partitions": "1", "spark.checkpoint.dir": folder},
    ) as spark:
        memory_by_step = {"start": get_worker_memory_mb(spark)}

        # Use distinct synthetic words to grow the encoder's cache.
        text_expr = "concat_ws(' ', transform(sequence(1, 100), place -> hex(hash(id, place)))) AS text"
        assert (
            len(
                export_tokens(
                    spark.range(5_000).selectExpr("id AS doc_id", text_expr)
                ).collect()
            )
            == 5_000
        )
        memory_by_step["export"] = get_worker_memory_mb(spark)

        text = generate_prose(1, 100)
        clusters = cluster_near_duplicates(
            corpus(spark, [(1, text), (2, replace_words(text, 50))])
        )
        assert [row.component_id for row in clusters.collect()] == [1, 1]
        return memory_by_step | {"search": get_worker_memory_mb(spark)}


@pytest.fixture(scope="module")
def workers(tmp_path_factory):
    # Run a separate Spark application to get workers that no other test has used.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            workers_after_each_step, str(tmp_path_factory.mktemp("shared"))
        ).result()


def test_worker_releases_encoder_memory(workers):
    [(pid, baseline_mb)] = workers["start"].items()
    assert workers["export"][pid] - baseline_mb < 40


def test_near_duplicate_verification_uses_one_worker_per_core(workers):
    assert len(workers["search"]) == 1
