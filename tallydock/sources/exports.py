"""Read UTF-8 CSV files as string columns, mapping fields by header name.

Records are parsed by a shared set of column expressions that follow the rules of Python's ``csv``
module. Spark's built-in reader differs: it normalizes line endings inside quotes, can't split a file
with multiline fields, and applies the first file's header to all files.

A daily export is large and has a single header, so it is read in blocks of lines. Field offices send
many small files, each with its own column order, so those are read as whole files.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import empty_to_null, parse_integer
from tallydock.operators.dedup import deduplicate_by_max
from tallydock.operators.joins import union_by_name
from tallydock.operators.validation import Feed, SchemaError
from tallydock.session import run_parallel
from tallydock.sources.filesystem import Folder
from tallydock.sources.multiline import merge_multiline_records

# A quote opens a quoted section only at the start of a field. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FILE_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)"
_FIRST_RECORD_PATTERN = rf"\A{_RECORD_PATTERN}"
_NEXT_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z){_RECORD_PATTERN}"
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_PATTERN}[^,]*+),"
_NEXT_RECORD_IN_LINE_PATTERN = (
    rf"\G\r*+(?!\z)({_QUOTED_PATTERN}[^,\r]*+(?:,{_QUOTED_PATTERN}[^,\r]*+)*+)"
)
_QUOTED_PREFIX_PATTERN = r'\A"((?:[^"]++|"")*+)"?'

# Prefix of the error raised when an export's part files have different headers.
HEADER_MISMATCH_MESSAGE = "CSV header does not conform to the export's"

# Number of consecutive records kept together when a file's records are repartitioned.
_RECORDS_PER_CHUNK = 1_000

# By default Spark assigns only about 30 files to a task, however small they are.
_FILES_PER_TASK = 500

# Inbox file names may be prefixed with a received timestamp (epoch microseconds) and a serial number.
_RECEIPT_PREFIX_PATTERN = r"(?s)\A(?:(-?[0-9]+)_(-?[0-9]+)__)?(.*)\z"


def read_export(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read an export (one CSV file, or a directory of files with the same header) as string columns.

    Columns may be in any order and extra ones are ignored; a missing required column raises
    :class:`SchemaError`. Records may end in LF, CRLF or CR, and empty lines are skipped. Adds a
    ``source_file`` column. Each block of a file is read by a separate task.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0")
    first_line, merged_df = run_parallel(
        spark, first_blocks_df.first, lambda: merge_multiline_records(lines_df)
    )
    header = next(
        csv.reader(io.StringIO(first_line.value if first_line else "", newline="")), []
    )
    missing_columns = [name for name in feed.required_columns if name not in header]
    if missing_columns:
        raise SchemaError(f"The header of {path} lacks {', '.join(missing_columns)}")

    text = F.rtrim("text", F.lit("\r"))
    cr_delimited_records = F.regexp_extract_all(
        text, F.lit(_NEXT_RECORD_IN_LINE_PATTERN)
    )
    parts = F.when(text.contains("\r"), cr_delimited_records).otherwise(F.array(text))
    records_df = merged_df.select(
        "file_name", "is_header", F.posexplode(parts).alias("part", "line")
    ).filter("line != ''")

    header_error = F.raise_error(
        F.concat(F.lit(f"{HEADER_MISMATCH_MESSAGE}: "), _decode_file_name("file_name"))
    )
    has_header_mismatch = parse_header("line") != F.lit(header)
    is_data_record = F.when(F.expr("NOT is_header OR part > 0"), True).when(
        has_header_mismatch, header_error
    )
    positions = {
        name: header.index(name) if name in header else -1 for name in feed.columns
    }
    values = [
        empty_to_null(_unquote(F.get("_fields", position))).alias(name)
        for name, position in positions.items()
    ]
    parsed_df = records_df.filter(is_data_record).withColumn(
        "_fields", _fields(F.col("line"))
    )
    return parsed_df.select(
        _decode_file_name("file_name").alias("source_file"), *values
    )


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``csv_text`` for the latest version of each file in a directory of small files.

    A resent file may be stored as ``<microseconds>_<serial number>__<name>`` to avoid overwriting
    the original. Without this prefix, the modification time is used as the received time.
    """
    inbox = Folder(spark, path)
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            _decode_file_name("_metadata.file_name").alias("name"),
            F.unix_micros("modificationTime").alias("modified"),
            F.expr("string(content) AS csv_text"),
        )
    )
    files_df = files_df.coalesce(
        max(
            spark.sparkContext.defaultParallelism, inbox.file_count() // _FILES_PER_TASK
        )
    )
    # Spark returns no row for a zero-byte file, but these files must still be reported.
    empty_files_df = inbox.empty_files().selectExpr(
        "name", "modified", "'' AS csv_text"
    )

    received, serial, name = (
        F.regexp_extract("name", _RECEIPT_PREFIX_PATTERN, group) for group in (1, 2, 3)
    )
    versions_df = union_by_name(files_df, empty_files_df).select(
        name.alias("file_name"),
        F.coalesce(parse_integer(received), "modified").alias("received"),
        parse_integer(serial).alias("serial"),
        "csv_text",
    )
    return deduplicate_by_max(
        versions_df, ["file_name"], ["received", "serial", "csv_text"]
    ).select("file_name", "csv_text")


def _decode_file_name(encoded_name: Column | str) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def parse_header(csv_text: Column | str) -> Column:
    """Return the column names in the CSV header, or an empty array if the first line is empty."""
    line = empty_to_null(F.regexp_extract(csv_text, _FIRST_RECORD_PATTERN, 1))
    return F.coalesce(
        F.transform(_fields(line), _unquote), F.array().cast("array<string>")
    )


def find_missing_columns(header: Column | str, required_columns: list[str]) -> Column:
    """Return a sorted array of the ``required_columns`` missing from the header."""
    return F.array_except(F.lit(sorted(required_columns)), header)


def parse_csv_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``csv_text`` into one row per record, including the header, and preserve other columns.

    ``record_no`` is 0 for the header and starts at 1 for data records. Every file produces a header
    row, so files without records still appear in the output. ``readable`` is true if the header has
    the feed's required columns; otherwise the file yields no data records. Values remain strings,
    empty fields become null, short records are padded and extra fields are dropped.
    ``surplus_fields`` counts the extra fields and is negative for a short record.
    """
    passthrough_cols = [name for name in files_df.columns if name != "csv_text"]
    positions_sql = ", ".join(
        f"int(array_position(_header, '{name}')) - 1" for name in feed.columns
    )
    with_header_df = files_df.withColumn("_header", parse_header("csv_text")).select(
        *files_df.columns,
        (F.size(find_missing_columns("_header", feed.required_columns)) == 0).alias(
            "readable"
        ),
        F.expr(f"array({positions_sql}) AS _positions"),
        F.expr("size(_header) AS _width"),
    )
    all_lines = F.regexp_extract_all("csv_text", F.lit(_NEXT_RECORD_PATTERN))
    lines = F.when(F.col("readable"), all_lines).otherwise(F.array(F.lit("")))
    # Finding record boundaries is sequential within a file. Repartition by chunk for the remaining
    # work so that one very large file doesn't cause a straggler task.
    records_df = (
        with_header_df.select(
            *passthrough_cols,
            "readable",
            "_positions",
            "_width",
            F.posexplode(lines).alias("record_no", "_line"),
        )
        .repartition(*passthrough_cols, F.expr(f"record_no div {_RECORDS_PER_CHUNK}"))
        .withColumn("_fields", _fields(F.col("_line")))
    )
    values = [
        empty_to_null(_unquote(F.expr(f"get(_fields, _positions[{index}])"))).alias(
            name
        )
        for index, name in enumerate(feed.columns)
    ]
    surplus_fields = F.expr("size(_fields) - _width AS surplus_fields")
    return records_df.select(
        *passthrough_cols,
        "readable",
        F.col("record_no").cast("bigint"),
        surplus_fields,
        *values,
    )


def scan_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records of all readable files, as in :func:`parse_csv_files` but without header rows."""
    return (
        parse_csv_files(files_df, feed)
        .filter("record_no > 0")
        .drop("readable", "surplus_fields")
    )


def _fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")),
    ).otherwise(field)
