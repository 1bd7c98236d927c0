"""Reference parsing and validation of field office files, using Python's CSV reader and the SQL specifications."""

from __future__ import annotations

import csv
import io

import pyarrow as pa

from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.operators.validation import Feed
from tests.support import run_sql, read_table_rows

_SPECIFICATIONS = {ORDERS: "order_records", FULFILLMENT: "fulfillment_records"}


def parse_feed_files(data_dir: str, feed: Feed) -> list[dict]:
    """Parse a feed's files, adding ``header``, ``readable`` (has all required columns), ``lines`` and ``records``."""
    files = []
    for file in read_table_rows(data_dir, "export_files"):
        if file["feed"] == feed.name:
            header, *lines = list(
                csv.reader(io.StringIO(file["csv_text"], newline=""))
            ) or [[]]
            has_valid_header = set(header) >= set(feed.required_columns)
            lines = [line for line in lines if line and has_valid_header]
            records = [
                {
                    name: dict(zip(header, line)).get(name) or None
                    for name in feed.columns
                }
                for line in lines
            ]
            files.append(
                file
                | {
                    "header": header,
                    "readable": has_valid_header,
                    "lines": lines,
                    "records": records,
                }
            )
    return files


def validate_feed_files(data_dir: str, feed: Feed) -> list[dict]:
    """Validate each file from :func:`parse_feed_files`, adding ``typed`` records, a ``bad_records`` count and ``status``."""
    files = {
        file["file_id"]: file | {"typed": [], "bad_records": 0}
        for file in parse_feed_files(data_dir, feed)
    }
    records = [
        record | {"file_id": file_id}
        for file_id, file in files.items()
        for record in file["records"]
    ]
    schema = pa.schema(
        [("file_id", pa.int64()), *[(name, pa.string()) for name in feed.columns]]
    )
    spec_name = _SPECIFICATIONS[feed]
    validated = run_sql(
        data_dir,
        "FROM {{checked_" + spec_name + "}}",
        **{spec_name: pa.Table.from_pylist(records, schema)},
    )
    for record in validated.to_pylist():
        files[record["file_id"]]["typed"].append(record["typed"])
        files[record["file_id"]]["bad_records"] += bool(record["violations"])
    for file in files.values():
        file["status"] = (
            "bad_records"
            if file["bad_records"]
            else "loaded" if file["readable"] else "bad_header"
        )
    return list(files.values())
