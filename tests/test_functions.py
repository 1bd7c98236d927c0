"""Unit tests for the column functions. The malformed strings are synthetic."""

import hashlib
import itertools
import re
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallydock import functions
from tallydock.sources.literals import create_local_df


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    df = create_local_df(spark, [[value] for value in inputs], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert apply_column_function(spark, function, expected, data_type) == expected


def test_blank_to_null_strips_all_unicode_whitespace(spark):
    expected = {
        " a b\t": "a b",
        "\u00a0a\u3000": "a",
        "\u200ba": "\u200ba",
        " \r\n": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, functions.blank_to_null, expected)


def test_empty_to_null_preserves_whitespace(spark):
    assert_function_outputs(
        spark, functions.empty_to_null, {" ": " ", "": None, None: None}
    )


def test_squeeze_white_space(spark):
    assert_function_outputs(
        spark,
        functions.squeeze_white_space,
        {"\tElm \u00a0Clinic ": "Elm Clinic", " \n": None},
    )


def test_normalize_sku_removes_hyphens_before_trimming(spark):
    expected = {
        "klv-410-vt": "KLV410VT",
        "- a b -": "A B",
        "a–é": "A–É",
        "\ta": "\tA",
        "-": "",
        None: None,
    }
    assert_function_outputs(spark, functions.normalize_sku, expected)


def test_parse_integer_accepts_only_plain_integers(spark):
    valid = {"12": 12, " +012\t": 12, "-3": -3, "0" * 30 + "7": 7}
    valid |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid = [
        "12.0",
        "1e3",
        "1_0",
        "1 2",
        "12L",
        "PO-12",
        "١٢",
        "\u00a012",
        "\x0012",
        "+",
        "",
        str(2**63),
        None,
    ]
    assert_function_outputs(
        spark, functions.parse_integer, valid | dict.fromkeys(invalid)
    )


def test_parse_bool(spark):
    expected = (
        dict.fromkeys(["true", "True", "TRUE", "1", "yes", " YES\t"], True)
        | dict.fromkeys(["false", "False", "FALSE", "0", "no", "NO"], False)
        | dict.fromkeys(["", " ", "unsure", "y", "t", "n", None])
    )
    assert_function_outputs(spark, functions.parse_bool, expected)


def test_keyword_flag_matches_substrings(spark):
    expected = {
        "Partial ship": True,
        "IMPARTIAL": True,
        "not partial": True,
        "part": False,
        "": False,
        None: None,
    }
    assert_function_outputs(
        spark, lambda text: functions.keyword_flag(text, "partial"), expected
    )


def test_date_parsing_matches_python_for_all_component_combinations(spark):
    def parse_expected(text, *patterns):
        for pattern in patterns:
            if match := re.fullmatch(pattern, text, re.ASCII):
                try:
                    return date(
                        **{
                            part: int(digits)
                            for part, digits in match.groupdict().items()
                        }
                    )
                except ValueError:
                    return None
        return None

    years = ["2024", "2025", "1900", "0001", "0000", "25", "+2025", "12025"]
    parts = itertools.product(
        years,
        ["2", "02", "12", "13", "0", "002", ""],
        ["1", "09", "29", "31", "32", "4 ", "4T"],
    )
    inputs = [
        text
        for y, m, d in parts
        for text in (f"{y}-{m}-{d}", f"{m}/{d}/{y}", f"{y}/{m}/{d}", f"{m}-{d}-{y}")
    ]
    inputs += ["2025", "2025-03", "2025-03-04\n", " 3/4/2025", "٢٠٢٥-03-04", "soon"]
    iso_pattern = r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)"
    us_pattern = r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})"

    assert_function_outputs(
        spark,
        functions.parse_iso_date,
        {text: parse_expected(text, iso_pattern) for text in inputs},
    )
    expected_normalized = {
        text: parse_expected(text, iso_pattern, us_pattern) for text in inputs
    }
    assert_function_outputs(
        spark, functions.normalize_date, expected_normalized | {None: None}
    )


def test_require_iso_date_raises_on_invalid_input(spark):
    assert_function_outputs(
        spark, functions.require_iso_date, {"2025-3-4": date(2025, 3, 4), None: None}
    )
    with pytest.raises(SparkRuntimeException, match="Not a year-month-day date: 2025"):
        apply_column_function(spark, functions.require_iso_date, ["2025"])


def test_weeks_start_on_monday(spark):
    expected = {
        date(2025, 1, 5): date(2024, 12, 30),
        date(2025, 1, 6): date(2025, 1, 6),
        None: None,
    }
    assert_function_outputs(spark, functions.week_start, expected, "date")


def test_day_band_upper_bounds_are_inclusive(spark):
    def to_band(days):
        return functions.day_band(
            days, {7: "week", 0: "none"}, beyond="more", missing="unknown"
        )

    assert_function_outputs(
        spark,
        to_band,
        {-1: "none", 0: "none", 1: "week", 7: "week", 8: "more", None: "unknown"},
        "int",
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = apply_column_function(
        spark,
        lambda value: functions.surrogate_key(F.lit("É1"), value),
        ["WEST", "", None],
    )
    assert keys["WEST"] == hashlib.md5("É1-WEST".encode()).hexdigest()
    assert len(set(keys.values())) == 3


@pytest.mark.parametrize(
    ("shipped", "ordered", "expected"),
    [
        (2, 3, (2, 2 / 3, False, 2 / 3)),
        (5, 2, (5, 2.5, True, 1.0)),
        (-1, 2, (-1, -0.5, False, -0.5)),
        (4, 0, (4, None, True, 0.0)),
        (None, 2, (0, 0.0, False, 0.0)),
        (1, None, (1, None, True, 0.0)),
    ],
)
def test_fill_metrics(spark, shipped, ordered, expected):
    metrics_df = create_local_df(
        spark, [(shipped, ordered)], "shipped bigint, ordered bigint"
    ).select(
        functions.fill_qty("shipped"),
        functions.row_fill_rate("shipped", "ordered"),
        functions.overfill_flag("shipped", "ordered"),
        functions.capped_ratio("shipped", "ordered"),
    )
    assert metrics_df.first() == expected
