"""Test that intermediate results are written to the shared directory and each run cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallydock.session import map_parallel, scratch_scope, scratch_table, get_shared_dir


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes :func:`get_shared_dir` uses."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file(row_count: int) -> Path:
        return Path(
            urlparse(scratch_table(spark.range(row_count)).inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file(1)
    with scratch_scope(spark):
        scoped_files = map_parallel(spark, write_scratch_file, [2, 3])
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )
