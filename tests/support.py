"""Helpers for building small input tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallydock.operators.validation import Feed
from tallydock.session import map_parallel
from tallydock.sources.literals import create_local_df
from tallydock.sources.tables import SCHEMAS
from tallydock.sources.warehouse import Warehouse
from tallydock.specification import expand_sql_template

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_fixture_dir(scale: str) -> str:
    """Return the directory of fixture tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def order(order_id, product_code="A-1", ordered_qty=10, **overrides) -> dict:
    """Build a synthetic raw order row with valid defaults."""
    defaults = {"customer_code": "C-1", "order_date": "2025-01-01", "region": "WEST"}
    return {
        **defaults,
        "order_id": order_id,
        "product_code": product_code,
        "ordered_qty": ordered_qty,
        **overrides,
    }


def shipment(number, order_ref=None, sku="A1", shipped_qty=10, **overrides) -> dict:
    """Build a synthetic raw shipment row with the ID ``F-<number>``."""
    reference = None if order_ref is None else str(order_ref)
    defaults = {
        "fulfillment_id": f"F-{number:04d}",
        "ship_date": "2025-01-05",
        "carrier": "UPS",
    }
    return {
        **defaults,
        "order_ref": reference,
        "sku": sku,
        "shipped_qty": shipped_qty,
        **overrides,
    }


def make_late_arrival(arrival_id: int, record: dict) -> dict:
    """Build a late-arriving record by adding an arrival ID and timestamp to a raw row."""
    return {
        "arrival_id": arrival_id,
        **record,
        "arrived_at": datetime(2026, 1, 1, tzinfo=UTC),
    }


def to_export_record(record: dict) -> dict:
    """Convert non-null values to strings to match the export format."""
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def make_export_df(
    spark: SparkSession, feed: Feed, records: Iterable[dict]
) -> DataFrame:
    """Build an unvalidated export DataFrame with string columns."""
    rows = [
        [to_export_record(record).get(name) for name in feed.columns]
        for record in records
    ]
    return create_local_df(spark, rows, feed.text_schema)


def csv_text(
    feed: Feed, records: Iterable[dict], columns: Sequence[str] | None = None, **dialect
) -> str:
    """Serialize records as CSV with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns or feed.columns, extrasaction="ignore", **dialect
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_csv(path: Path, feed: Feed, records: Iterable[dict], **options) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(csv_text(feed, records, **options).encode())
    return str(path)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_input_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_part_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet part file to an input table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores files with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL on the tables in ``data_dir``, expanding ``{{name}}`` to the named specification."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists() and name not in extra_tables:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(expand_sql_template(sql)))


def fetch_sql_rows(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql, **extra_tables))


def read_typed_exports(data_dir: str, export_date: date | None) -> dict[str, pa.Table]:
    """Read typed export records for one date, for use in place of the two raw tables."""
    archives = {
        "raw_orders": "{{checked_order_export}}",
        "raw_fulfillment": "{{checked_fulfillment_export}}",
    }
    return {
        name: run_sql(
            data_dir,
            f"SELECT typed.* FROM {archive} WHERE export_date::VARCHAR = '{export_date}'",
        )
        for name, archive in archives.items()
    }


def rows_of(result: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        _to_tuples((result.select(*columns) if columns else result).toArrow())
    )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    actual = rows_of(result)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def assert_published(warehouse: Warehouse) -> None:
    """Assert that every warehouse table has the same rows when read through the Spark catalog."""

    def assert_table_matches(name: str) -> None:
        assert rows_of(warehouse.spark.table(name)) == rows_of(
            warehouse.read(name)
        ), name

    map_parallel(warehouse.spark, assert_table_matches, warehouse.snapshot().tables)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert result.dtypes == [
        (field.name, _to_spark_type(field.type)) for field in expected.schema
    ]
    assert_rows(result, _to_tuples(expected))


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"array<{_to_spark_type(arrow_type.value_type)}>"
    arrow_to_spark = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32": "date",
    }
    name = str(arrow_type).partition("[")[0]
    return arrow_to_spark.get(name, name)


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize(value):
        if isinstance(value, datetime):
            return value if value.tzinfo else value.replace(tzinfo=UTC)
        if isinstance(value, dict):
            value = list(value.values())
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    return list(zip(*[map(normalize, column.to_pylist()) for column in table.columns]))
