"""Test the CSV readers against Python's csv module. The malformed files are synthetic test data."""

import csv
import io
import random

import pytest

from tallydock.feeds import FEEDS, FULFILLMENT, ORDERS
from tallydock.operators.validation import Feed, Field, SchemaError
from tallydock.plans.ingest import files
from tallydock.sources.exports import read_export, read_inbox, scan_files
from tallydock.sources.literals import create_local_df
from tests.csv_by_hand import parse_feed_files
from tests.support import assert_rows, csv_text, order, rows_of, shipment, write_csv

PAIRS_FEED = Feed("pairs", "a", (Field("a"), Field("b")))


@pytest.mark.parametrize(
    ("feed", "scan"),
    [(ORDERS, files.scan_order_files), (FULFILLMENT, files.scan_fulfillment_files)],
)
def test_scan_binds_fields_by_header_name(spark, data_dir, feed, scan):
    expected = [
        (file["file_id"], record_no, *record.values())
        for file in parse_feed_files(data_dir, feed)
        for record_no, record in enumerate(file["records"], 1)
    ]
    result_df = scan(spark, data_dir)
    assert result_df.columns == ["file_id", "record_no", *feed.columns]
    assert_rows(result_df, expected)


def test_schema_drift_reports_missing_and_extra_columns(spark, data_dir):
    expected = []
    for feed in FEEDS:
        for file in parse_feed_files(data_dir, feed):
            found = set(file["header"])
            declared = set(feed.columns)
            missing = tuple(sorted(declared - found))
            extra = tuple(sorted(found - declared))
            expected.append(
                (
                    file["file_id"],
                    feed.name,
                    missing,
                    extra,
                    found == declared,
                    file["readable"],
                )
            )
    assert_rows(files.export_schema_drift(spark, data_dir), expected)


def test_ragged_csv_files_counts_short_and_long_records(spark, data_dir):
    expected = []
    for feed in FEEDS:
        for file in parse_feed_files(data_dir, feed):
            field_count_diffs = [
                len(line) - len(file["header"]) for line in file["lines"]
            ]
            if ragged_record_nos := [
                record_no for record_no, diff in enumerate(field_count_diffs, 1) if diff
            ]:
                short_count = sum(diff < 0 for diff in field_count_diffs)
                expected.append(
                    (
                        file["file_id"],
                        feed.name,
                        len(field_count_diffs),
                        short_count,
                        len(ragged_record_nos) - short_count,
                        ragged_record_nos[0],
                    )
                )
    assert_rows(files.ragged_csv_files(spark, data_dir), expected)


def generate_edge_case_records(count: int) -> list[dict]:
    rng = random.Random(count)
    tokens = ['"', ",", "\n", "\r\n", "\r", "\\", " ", "#", "é", "x"]

    def generate_value():
        return "".join(rng.choices(tokens, k=rng.randrange(6))) or None

    return [{"a": generate_value(), "b": generate_value()} for _ in range(count)] + [
        {"a": 'x",\n' * 50_000, "b": "y" * 200_000}
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_scan_files_round_trips_arbitrary_text(spark, line_end, quoting):
    records = generate_edge_case_records(2_500)
    text = csv_text(
        PAIRS_FEED, records, ["b", "a"], lineterminator=line_end, quoting=quoting
    )
    result_df = scan_files(
        create_local_df(spark, [(1, text)], "file_id int, csv_text string"), PAIRS_FEED
    )
    assert_rows(
        result_df,
        [
            (1, record_no, *record.values())
            for record_no, record in enumerate(records, 1)
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_export_round_trips_arbitrary_text(spark, tmp_path, line_end, quoting):
    records = generate_edge_case_records(2_500)
    path = write_csv(
        tmp_path / "a.csv",
        PAIRS_FEED,
        records,
        columns=["b", "a"],
        lineterminator=line_end,
        quoting=quoting,
    )
    result_df = read_export(spark, path, PAIRS_FEED).selectExpr(
        "nullif(a, '')", "nullif(b, '')"
    )
    assert_rows(result_df, [tuple(record.values()) for record in records])


def test_read_export_allows_extra_columns_and_missing_optional_column(spark, tmp_path):
    columns = ["memo", *reversed(FULFILLMENT.required_columns)]
    path = write_csv(
        tmp_path / "a.csv", FULFILLMENT, [shipment(1, 7, memo="x")], columns=columns
    )
    result_df = read_export(spark, path, FULFILLMENT)
    assert_rows(
        result_df,
        [("a.csv", "F-0001", "7", None, "A1", "10", "2025-01-05", "UPS", None, None)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "header", ["a,b", '"a","b"', "a,b,,", "a,b,x.y,B", "\N{BYTE ORDER MARK}a,b"]
)
def test_read_export_skips_empty_lines_and_pads_short_records(
    spark, tmp_path, header, line_end
):
    (tmp_path / "a.csv").write_bytes(
        line_end.join([header, "1,2", "", "3", ",", '4,"5"', "6,7,8,9,0"]).encode()
    )
    result_df = read_export(spark, str(tmp_path / "a.csv"), PAIRS_FEED).drop(
        "source_file"
    )
    assert_rows(
        result_df, [("1", "2"), ("3", None), (None, None), ("4", "5"), ("6", "7")]
    )


@pytest.mark.parametrize(
    "text",
    [
        'a,b\r\n"x\r",2\r\n1,"x\r"\r\n',
        "a,b\n1,x\r\n",
        "a,b\n\r\n1,2\n",
        'a,b\n"12" tube,2\n',
        'a,b\r1,2\r"3\n",4\r',
        'a,b\n1,"2\n3',
    ],
)
def test_read_export_matches_python_csv_reader(spark, tmp_path, text):
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [
        tuple(record.values())
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert_rows(
        read_export(spark, str(tmp_path / "a.csv"), PAIRS_FEED).drop("source_file"),
        expected,
    )


def test_the_parts_of_an_export_must_have_the_same_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), PAIRS_FEED).collect()


@pytest.fixture
def small_blocks(spark):
    """Split every export into 1 KB blocks and limit Arrow batches to seven lines."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.usefixtures("small_blocks", "many_partitions")
def test_large_export_handles_arbitrary_split_boundaries(spark, tmp_path):
    rng = random.Random(3)
    records = [
        *generate_edge_case_records(900)[:-1],
        {"a": 'x",\n' * 900, "b": "y\n" * 2_000},
        {"a": "z" * 3_000, "b": "\n"},
    ]
    malformed_csv = "".join(
        rng.choices(['"', '"', ",", "\n", "\r\n", "\r", "x"], k=20_000)
    )
    file_contents = {
        "plain é.csv": csv_text(PAIRS_FEED, records, lineterminator="\n"),
        "quoted.csv": csv_text(PAIRS_FEED, records[::-1], quoting=csv.QUOTE_ALL),
        "stray.csv": f"a,b\n{malformed_csv}x",
        "bare.csv": "a,b",
    }
    expected = []
    for file_name, text in file_contents.items():
        (tmp_path / file_name).write_bytes(text.encode("utf-8-sig"))
        padded_rows = [
            row + [""] for row in csv.reader(io.StringIO(text, newline="")) if row
        ]
        expected += [
            (file_name, row[0] or None, row[1] or None) for row in padded_rows[1:]
        ]
    result_df = read_export(spark, str(tmp_path), PAIRS_FEED)
    assert_rows(result_df, expected)
    assert (
        len(
            rows_of(
                result_df.filter("source_file = 'stray.csv'").selectExpr(
                    "spark_partition_id()"
                )
            )
        )
        > 4
    )


@pytest.mark.usefixtures("small_blocks")
def test_the_parts_of_a_large_export_must_have_the_same_header(spark, tmp_path):
    test_the_parts_of_an_export_must_have_the_same_header(spark, tmp_path)


def test_read_export_rejects_missing_required_columns(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", ORDERS, [order(1)], columns=ORDERS.columns[:-1]
    )
    with pytest.raises(SchemaError, match="lacks rep_id"):
        read_export(spark, path, ORDERS)


def test_read_inbox_includes_empty_files(spark, tmp_path):
    (tmp_path / "a+b 5%.csv").write_text("é", encoding="utf-8")
    (tmp_path / "empty é.csv").touch()
    assert_rows(
        read_inbox(spark, str(tmp_path)), [("a+b 5%.csv", "é"), ("empty é.csv", "")]
    )


def test_read_inbox_finds_empty_files_in_partitions_and_skips_hidden_paths(
    spark, tmp_path
):
    file_contents = {
        "day=1/office=a/full.csv": "x",
        "day=1/office=a/one.csv": "",
        "day=2/office=b/two.csv": "",
    }
    for path, text in (
        file_contents | {"day=2/office=b/_SUCCESS": "", "_temporary/three.csv": ""}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text, encoding="utf-8")
    assert_rows(
        read_inbox(spark, str(tmp_path)),
        [("full.csv", "x"), ("one.csv", ""), ("two.csv", "")],
    )
