"""Write-audit-publish for named Parquet tables, with atomic multi-table commits.

Overwriting Parquet in place deletes the existing data first, so a failed job would lose the table. A
:class:`Transaction` instead writes to new directories that readers can't see. Committing it adds a
small manifest that lists the directories of every table::

    <location>/commits/0000000007.json
    <location>/data/<transaction>/<n>-<table>/*.parquet

Appends and upserts write only the incoming rows, sorted by key, and lookups push a key filter down
to the scan. The cost of a batch of recent keys is therefore independent of table size.

A transaction deletes only its own files. Unreferenced data is left to the deployment's retention
job, which can list it with :meth:`Warehouse.unused_paths`. Only one application may write to a
warehouse at a time.
"""

from __future__ import annotations

import itertools
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import KeySet, semi_join, anti_join, union_by_name
from tallydock.session import map_parallel, new_scratch_path
from tallydock.sources.filesystem import Folder
from tallydock.sources.literals import create_local_df, sql_text

# Compact a table's newest directories once there are this many and none exceeds half their total size.
# Each rewrite then moves a row to a directory at least twice as large, and large directories are skipped.
FOLDERS_PER_MERGE = 8

# Every read joins against the table's changed keys. Above this size on disk they are never broadcast.
_BROADCAST_CHANGE_BYTES = 256 * 1024

_UNFINISHED = "_UNFINISHED"
_DISCARDED = "_DISCARDED"
_COMMIT_LOCK = threading.Lock()


class CommitConflict(RuntimeError):
    """Raised when a transaction was discarded or conflicts with a concurrent commit."""


@dataclass(frozen=True)
class Table:
    """Table metadata, including its directories and their sizes in bytes, oldest first.

    ``folders`` holds the append-only base data. Rows in ``changes`` supersede all earlier rows with
    the same ``key``. ``version`` changes on every write.
    """

    schema: str
    version: str = ""
    folders: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    upserts: int = 0

    @property
    def change_schema(self) -> str:
        return f"{self.schema}, _deleted boolean, _upsert_no int"

    @property
    def change_hint(self) -> str | None:
        """The join hint for the changed keys, or ``None`` to let Spark choose while the changes are small."""
        return (
            "shuffle_hash"
            if sum(self.changes.values()) > _BROADCAST_CHANGE_BYTES
            else None
        )


class Snapshot:
    """The tables as of the latest commit. ``marks`` holds each incremental job's checkpoint."""

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self._root = root
        path = root.last_matching("commits/*.json")
        commit = (
            json.loads(root.read_text(path))
            if path
            else {"tables": {}, "marks": {}, "version": 0}
        )
        self.tables = {name: Table(**table) for name, table in commit["tables"].items()}
        self.marks: dict[str, object] = commit["marks"]
        self.version: int = commit["version"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, key_filter: KeySet | None = None) -> DataFrame:
        """Read a table, optionally restricted to the keys in ``key_filter``.

        The result is isolated from later writes to the table.
        """
        if name not in self:
            raise LookupError(f"No job has written {name} yet.")
        table = self.tables[name]
        base_df = self._scan(table.schema, table.folders)
        base_df = key_filter.select(base_df) if key_filter else base_df
        if not table.changes:
            return base_df

        # Only key columns are stable across row versions. Filter on other columns after resolving the latest version.
        can_push_down = key_filter and set(key_filter.keys.columns) <= set(table.key)
        changes_df = self._scan(table.change_schema, table.changes)
        changes_df = key_filter.select(changes_df) if can_push_down else changes_df
        latest_df = (
            _get_latest_changes(changes_df, table.key)
            if len(table.changes) > 1
            else changes_df
        ).filter("NOT _deleted")
        latest_df = (
            key_filter.select(latest_df)
            if key_filter and not can_push_down
            else latest_df
        )
        unchanged_df = anti_join(
            base_df, changes_df.select(*table.key).distinct(), table.change_hint
        )
        return union_by_name(unchanged_df, latest_df.drop("_deleted", "_upsert_no"))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it doesn't exist."""
        return (
            self.read(name) if name in self else create_local_df(self.spark, [], schema)
        )

    def versions(self, *names: str) -> list[str | None]:
        """Return the version of each table, or ``None`` for a table that doesn't exist."""
        return [self.tables[name].version if name in self else None for name in names]

    def sources(self, name: str) -> list[str | None] | None:
        """Return a derived table's source versions, as recorded by :meth:`Transaction.note_sources`."""
        return self.marks.get(f"{name}.sources") if name in self else None

    def _scan(self, schema: str, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._root.url, paths))


class Draft(Snapshot):
    """Staged changes, visible only to this transaction until committed. ``before`` is its base snapshot.

    As a context manager, it commits and publishes the changed tables on success, and rolls back
    on error.
    """

    def __init__(
        self, base_snapshot: Snapshot, txn_dir: str, publish: Callable[..., None]
    ):
        self.spark = base_snapshot.spark
        self._root = base_snapshot._root
        self.version = base_snapshot.version
        self.tables = dict(base_snapshot.tables)
        self.marks = dict(base_snapshot.marks)
        self.before = base_snapshot
        self._replaced: set[str] = set()
        self._new_marks: dict[str, object] = {}
        self._own_folder = txn_dir
        self._folder_numbers = itertools.count()
        self._publish = publish
        self._root.create(f"{txn_dir}/{_UNFINISHED}")

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()
            self._publish(*self.changed)
        else:
            self.abandon()

    @contextmanager
    def abandoned_on_error(self) -> Iterator[Draft]:
        """Roll back if the block raises; otherwise leave the transaction open for a later commit."""
        try:
            yield self
        except Exception:
            self.abandon()
            raise

    @property
    def changed(self) -> dict[str, Table]:
        """The tables modified by this transaction."""
        return {
            name: table
            for name, table in self.tables.items()
            if table != self.before.tables.get(name)
        }

    def replace(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        Set ``sort_by`` to the columns that later batches will use for lookups. Files are then
        range-partitioned on those columns, with a row hash so that a hot key can span several files.
        """
        partitioned_df = (
            df.repartitionByRange(*sort_by, F.hash(*df.columns)) if sort_by else df
        )
        new_dir = self._write(name, partitioned_df, sort_by)
        self.tables[name] = Table(_get_schema_ddl(df), uuid.uuid4().hex, new_dir)
        self._replaced.add(name)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return only the newly written rows."""
        table = self._table_to_extend(name, df)
        if table.changes:
            raise ValueError(f"{name} is kept by key; use upsert")
        existing_dirs = self._compacted(name, table.schema, table.folders, sort_by)
        new_dir = self._write(name, df, sort_by)
        self.tables[name] = replace(
            table, version=uuid.uuid4().hex, folders=existing_dirs | new_dir
        )
        return self._scan(table.schema, new_dir)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        delete_where: str = "false",
        delete_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the written rows.

        Rows that match the SQL predicate ``delete_where`` and keys in ``delete_keys_df`` act as
        tombstones: they delete existing rows without inserting new ones.
        """
        is_deleted = F.expr(f"({delete_where}) IS TRUE")
        if name not in self:
            return self.append(name, df.filter(~is_deleted), key_cols)
        table = self._table_to_extend(name, df)
        if table.changes and table.key != list(key_cols):
            raise ValueError(f"{name} is kept by ({', '.join(table.key)})")
        changes_df = df.withColumn("_deleted", is_deleted)
        if delete_keys_df is not None:
            changes_df = union_by_name(
                changes_df, delete_keys_df.withColumn("_deleted", F.lit(True))
            )
        existing_dirs = self._compacted(
            name,
            table.change_schema,
            table.changes,
            key_cols,
            lambda existing_df: _get_latest_changes(existing_df, key_cols),
        )
        new_dir = self._write(
            name, changes_df.withColumn("_upsert_no", F.lit(table.upserts)), key_cols
        )
        self.tables[name] = replace(
            table,
            version=uuid.uuid4().hex,
            changes=existing_dirs | new_dir,
            key=list(key_cols),
            upserts=table.upserts + 1,
        )
        return (
            self._scan(table.change_schema, new_dir)
            .filter("NOT _deleted")
            .drop("_deleted", "_upsert_no")
        )

    def mark(self, job: str, checkpoint: object) -> None:
        """Record an incremental job's checkpoint (any JSON value), to be committed with the tables."""
        self.marks[job] = self._new_marks[job] = checkpoint

    def note_sources(self, name: str, versions: Sequence[str | None] | None) -> None:
        """Record the source versions that a derived table was built from, or ``None`` if unknown."""
        self.mark(f"{name}.sources", versions and list(versions))

    def withdraw(self, *names: str) -> None:
        """Roll back this transaction's changes to the given tables."""
        for name in names:
            self._replaced.discard(name)
            self.tables.pop(name, None)
            if name in self.before:
                self.tables[name] = self.before.tables[name]
            for path in self._root.matching(f"{self._own_folder}/*-{name}"):
                self._root.remove(path)

    def abandon(self) -> None:
        """Roll back the transaction and delete the files it wrote."""
        self._root.remove(self._own_folder)

    def commit(self) -> None:
        """Commit all changes atomically. Tables that the transaction didn't modify are unaffected."""
        changed_tables = self.changed
        with _COMMIT_LOCK:
            latest_snapshot = Snapshot(self.spark, self._root)
            if self._root.exists(f"{self._own_folder}/{_DISCARDED}"):
                raise CommitConflict("A later run has discarded this draft.")
            for name in changed_tables.keys() - self._replaced:
                if latest_snapshot.tables.get(name) != self.before.tables.get(name):
                    raise CommitConflict(f"{name} has changed since this draft began.")
            commit = {
                "version": latest_snapshot.version + 1,
                "tables": {
                    name: asdict(table)
                    for name, table in (latest_snapshot.tables | changed_tables).items()
                },
                "marks": latest_snapshot.marks | self._new_marks,
            }
            temp_path = f"{self._own_folder}/_commit.json"
            self._root.create(temp_path, json.dumps(commit, indent=1))
            if not self._root.rename(
                temp_path, f"commits/{commit['version']:010d}.json"
            ):
                raise CommitConflict("Another application committed at the same time.")
        self._root.remove(f"{self._own_folder}/{_UNFINISHED}")

    def _table_to_extend(self, name: str, df: DataFrame) -> Table:
        table = self.tables.get(name, Table(_get_schema_ddl(df)))
        if _get_schema_ddl(df) != table.schema:
            raise ValueError(
                f"{name} has the columns ({table.schema}), not ({_get_schema_ddl(df)})"
            )
        return table

    def _compacted(
        self,
        name: str,
        schema: str,
        dir_sizes: dict[str, int],
        sort_by: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> dict[str, int]:
        paths = list(dir_sizes)
        sizes = list(dir_sizes.values())
        for start in range(len(paths) - FOLDERS_PER_MERGE + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                compacted_dir = self._write(
                    name, transform(self._scan(schema, paths[start:])), sort_by
                )
                return dict(zip(paths[:start], sizes)) | compacted_dir
        return dir_sizes

    def _write(
        self, name: str, df: DataFrame, sort_by: Sequence[str]
    ) -> dict[str, int]:
        """Write a new directory. Sorting within partitions enables row group and page skipping without a shuffle."""
        path = f"{self._own_folder}/{next(self._folder_numbers)}-{name}"
        (df.sortWithinPartitions(*sort_by) if sort_by else df).write.parquet(
            self._root.url(path)
        )
        return {path: self._root.size(path)}


class Warehouse:
    """Tables named ``schema.table`` under one location, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "warehouse")
        self._root = Folder(spark, self.location)
        self._own_drafts = f"data/{uuid.uuid4().hex}-"
        self._draft_numbers = itertools.count()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later commits."""
        return Snapshot(self.spark, self._root)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def draft(self) -> Draft:
        """Begin a transaction."""
        return Draft(
            self.snapshot(),
            f"{self._own_drafts}{next(self._draft_numbers)}",
            self.publish,
        )

    def create_schemas(self, *schemas: str) -> None:
        """Create the catalog schemas if they don't exist."""
        for schema in schemas:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_text(self._root.url(schema))}"
            )

    def publish(self, *names: str) -> None:
        """Create or update a catalog view of the same name over each table's latest committed version."""
        tables = self.snapshot().tables

        def create_or_alter_view(name: str) -> None:
            # CREATE OR REPLACE drops the view first, leaving it briefly unavailable to readers.
            command = (
                "ALTER VIEW"
                if self.spark.catalog.tableExists(name)
                else "CREATE VIEW IF NOT EXISTS"
            )
            self.spark.sql(f"{command} {name} AS {self._as_sql(tables[name])}")

        self.create_schemas(*{name.partition(".")[0] for name in names})
        map_parallel(self.spark, create_or_alter_view, names)

    @contextmanager
    def publishing_changes(self) -> Iterator[None]:
        """On exit, publish every table changed by commits within the block, even if it raises."""
        initial_tables = self.snapshot().tables
        try:
            yield
        finally:
            self.publish(
                *[
                    name
                    for name, table in self.snapshot().tables.items()
                    if table != initial_tables.get(name)
                ]
            )

    def discard_unfinished(self) -> list[str]:
        """Mark uncommitted transactions from earlier runs as discarded and return their locations.

        Their rows are never read, and a stale run that resumes can no longer commit.
        """
        committed_txns = {path.rpartition("/")[0] for path in self._folders_in_use()}
        stale_txns = [
            txn_dir
            for txn_dir in self._open_drafts() - committed_txns
            if not txn_dir.startswith(self._own_drafts)
        ]
        for txn_dir in stale_txns:
            self._root.create(f"{txn_dir}/{_DISCARDED}")
        return sorted(map(self._root.url, stale_txns))

    def unused_paths(self) -> list[str]:
        """List old commit files and the directories of replaced tables and discarded transactions."""
        data_dirs = self._root.matching("data/*/[0-9]*")
        open_txns = self._open_drafts()
        referenced_dirs = self._folders_in_use()
        unused_dirs = [
            path
            for path in data_dirs
            if path not in referenced_dirs and path.rpartition("/")[0] not in open_txns
        ]
        return [
            self._root.url(path)
            for path in self._root.matching("commits/*.json")[:-1] + unused_dirs
        ]

    def _as_sql(self, table: Table) -> str:
        """Build the SQL equivalent of :meth:`Snapshot.read` for a catalog view definition."""

        def build_scan_sql(paths: Iterable[str]) -> str:
            return "parquet.`{}`".format(self._root.url("{" + ",".join(paths) + "}"))

        if not table.changes:
            return f"SELECT * FROM {build_scan_sql(table.folders)}"
        key_sql = ", ".join(table.key)
        changes_sql = build_scan_sql(table.changes)
        join_condition = " AND ".join(
            f"stored.{name} <=> newest.{name}" for name in table.key
        )
        hint = f"/*+ {table.change_hint}(newest) */" if table.change_hint else ""
        return f"""
            WITH newest AS (SELECT {key_sql}, max(_upsert_no) AS _newest FROM {changes_sql} GROUP BY {key_sql})
            SELECT {hint} * FROM {build_scan_sql(table.folders)} stored ANTI JOIN newest ON {join_condition}
            UNION ALL
            SELECT {hint} * EXCEPT (_deleted, _upsert_no)
            FROM {changes_sql} stored SEMI JOIN newest ON {join_condition} AND _upsert_no <=> _newest
            WHERE NOT _deleted"""

    def _folders_in_use(self) -> set[str]:
        return {
            path
            for table in self.snapshot().tables.values()
            for path in table.folders | table.changes
        }

    def _open_drafts(self) -> set[str]:
        def find_txns_with_marker(marker: str) -> set[str]:
            return {
                path.rpartition("/")[0]
                for path in self._root.matching(f"data/*/{marker}")
            }

        return find_txns_with_marker(_UNFINISHED) - find_txns_with_marker(_DISCARDED)


def _get_latest_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows and tombstones from the latest upsert of each key."""
    return semi_join(
        changes_df,
        changes_df.groupBy(*key_cols).agg(F.max("_upsert_no").alias("_upsert_no")),
        "merge",
    )


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
