"""File operations that PySpark doesn't provide, for any file system Spark can access."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

_LISTING_SCHEMA = pyarrow.schema(
    {
        "name": pyarrow.string(),
        "modified": pyarrow.int64(),
        "subfolder": pyarrow.string(),
    }
)
_LISTING_BATCH_SIZE = 10_000


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified path of a file or directory, for Spark readers and writers."""
        return f"{self._root}/{path}"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            self._relative(status)
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or ``None``."""
        statuses = self._system.globStatus(self._path(pattern))
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path("")).getFileCount()

    def empty_files(self) -> DataFrame:
        """Return the ``name`` and ``modified`` time (epoch microseconds) of each non-hidden, zero-byte file.

        One task lists the root directory. Its ``key=value`` partition directories, which Spark readers
        also traverse, are distributed across tasks. No task retains or sends the names of other files.
        """
        uri = quote(self._root, safe=":/@")
        schema = "name string, modified bigint, subfolder string"

        # Nested functions are serialized with the task, so executors don't need this package installed.
        def scan_directory(fs: pyarrow.fs.FileSystem, path: str) -> Iterator[dict]:
            """Yield a directory's non-hidden empty files and ``key=value`` subdirectories."""
            for entry in iter_entries(fs, path):
                if entry.base_name.startswith((".", "_")):
                    continue
                if entry.is_file and entry.size == 0:
                    yield {"name": entry.base_name, "modified": entry.mtime_ns // 1_000}
                elif (
                    entry.type == pyarrow.fs.FileType.Directory
                    and "=" in entry.base_name
                ):
                    yield {"subfolder": entry.path}

        def iter_entries(
            fs: pyarrow.fs.FileSystem, path: str
        ) -> Iterator[pyarrow.fs.FileInfo]:
            """Yield directory entries. PyArrow materializes the full listing, so local paths use ``os.scandir``."""
            if isinstance(fs, pyarrow.fs.LocalFileSystem):
                with os.scandir(path) as entries:
                    yield from (fs.get_file_info(entry.path) for entry in entries)
            else:
                yield from fs.get_file_info(pyarrow.fs.FileSelector(path))

        def to_record_batches(entries: Iterator[dict]) -> Iterator[pyarrow.RecordBatch]:
            while rows := list(itertools.islice(entries, _LISTING_BATCH_SIZE)):
                yield pyarrow.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

        def scan_root(
            batches: Iterable[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            fs, path = pyarrow.fs.FileSystem.from_uri(uri)
            return to_record_batches(
                entry for _ in batches for entry in scan_directory(fs, path)
            )

        def scan_subdirectories(
            batches: Iterable[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            fs, _ = pyarrow.fs.FileSystem.from_uri(uri)

            def walk(entries: Iterable[dict]) -> Iterator[dict]:
                for entry in entries:
                    yield from (
                        walk(scan_directory(fs, entry["subfolder"]))
                        if entry.get("subfolder")
                        else [entry]
                    )

            return to_record_batches(
                walk(entry for batch in batches for entry in batch.to_pylist())
            )

        root_entries_df = self._spark.range(0, 1, numPartitions=1).mapInArrow(
            scan_root, schema
        )
        repartitioned_df = root_entries_df.repartition(
            self._spark.sparkContext.defaultParallelism
        )
        return repartitioned_df.mapInArrow(scan_subdirectories, schema).drop(
            "subfolder"
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Write a new file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> bool:
        """Rename a file without overwriting. Return ``False`` if the target already exists."""
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        return not self._system.exists(target) and self._system.rename(
            self._path(path), target
        )

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _path(self, path: str):
        return self._path_class(self.url(path))

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self._root}/")
