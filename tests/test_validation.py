"""Test load validation rules and schema enforcement. The invalid records are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallydock.feeds import FULFILLMENT, ORDERS
from tallydock.operators.validation import (
    Feed,
    Field,
    SchemaError,
    bad_records,
    enforce_schema,
    get_valid_records,
    pattern,
    validate,
)
from tests.support import assert_rows, make_input_df, order, shipment, make_export_df

VALID_RECORDS = {ORDERS: order(1), FULFILLMENT: shipment(1)}


@pytest.mark.parametrize(
    ("feed", "column", "text", "rule"),
    [
        (ORDERS, "order_id", " ", "required"),
        (ORDERS, "order_id", "12.0", "integer"),
        (ORDERS, "customer_code", None, "required"),
        (ORDERS, "product_code", "", "required"),
        (ORDERS, "ordered_qty", "", "integer"),
        (ORDERS, "ordered_qty", "0", "positive"),
        (ORDERS, "ordered_qty", " -1", "positive"),
        (ORDERS, "order_date", "", "required"),
        (ORDERS, "order_date", "31-01-2025", "date_format"),
        (ORDERS, "requested_ship_date", "2/30/2025", "date_format"),
        (ORDERS, "region", "west", "domain"),
        (ORDERS, "region", "UNKNOWN", "domain"),
        (FULFILLMENT, "fulfillment_id", "", "required"),
        (FULFILLMENT, "fulfillment_id", "F-123", "pattern"),
        (FULFILLMENT, "fulfillment_id", "xF-1234", "pattern"),
        (FULFILLMENT, "sku", "\t", "required"),
        (FULFILLMENT, "shipped_qty", "six", "integer"),
        (FULFILLMENT, "shipped_qty", "-3", "positive"),
        (FULFILLMENT, "ship_date", "", "required"),
        (FULFILLMENT, "carrier", "Pigeon", "domain"),
    ],
)
def test_invalid_field_reports_first_violated_rule(spark, feed, column, text, rule):
    row = validate(
        make_export_df(spark, feed, [VALID_RECORDS[feed] | {column: text}]), feed
    ).first()
    assert row.violations == [(column, rule, text)]


@pytest.mark.parametrize(
    ("feed", "column", "text", "value"),
    [
        (ORDERS, "order_id", "\u00a0-07 ", -7),
        (ORDERS, "order_date", " 1/5/2025", "1/5/2025"),
        (ORDERS, "requested_ship_date", " ", None),
        (ORDERS, "region", "", None),
        (ORDERS, "customer_name", " Elm ", " Elm "),
        (FULFILLMENT, "fulfillment_id", " F-123456", "F-123456"),
        (FULFILLMENT, "order_ref", " none", " none"),
        (FULFILLMENT, "order_ref", "", None),
        (FULFILLMENT, "ship_date", " ", " "),
        (FULFILLMENT, "carrier", " ", None),
        (FULFILLMENT, "delivery_confirmed", "Yes ", True),
        (FULFILLMENT, "delivery_confirmed", "unsure", None),
    ],
)
def test_tolerated_dirty_values_pass_validation_and_are_parsed(
    spark, feed, column, text, value
):
    row = validate(
        make_export_df(spark, feed, [VALID_RECORDS[feed] | {column: text}]), feed
    ).first()
    assert (row.violations, row.typed[column]) == ([], value)


def test_splits_valid_and_invalid_records(spark):
    validated_df = validate(
        make_export_df(spark, ORDERS, [order(1), order(" x", ordered_qty=0)]), ORDERS
    )
    assert_rows(get_valid_records(validated_df, ORDERS).select("order_id"), [(1,)])
    assert_rows(
        bad_records(validated_df).select("order_id", "violations.rule_name"),
        [(" x", ("integer", "positive"))],
    )


def test_validates_custom_feed(spark):
    returns_feed = Feed(
        "returns",
        "id",
        (Field("id", rules=(pattern("R-[0-9]{4}"),)), Field("units", "bigint")),
    )
    export_df = make_export_df(
        spark, returns_feed, [{"id": "R-0001", "units": 2}, {"id": "R-00001"}]
    )
    assert_rows(
        get_valid_records(validate(export_df, returns_feed), returns_feed),
        [("R-0001", 2)],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("rep_id"),
        lambda df: df.withColumn("memo", F.lit("")),
        lambda df: df.withColumn("ordered_qty", F.col("ordered_qty").cast("int")),
    ],
    ids=["missing column", "extra column", "other type"],
)
def test_rejects_schema_drift(spark, change):
    with pytest.raises(SchemaError):
        enforce_schema(change(make_input_df(spark, "raw_orders", [order(1)])), ORDERS)


def test_null_in_non_nullable_column_fails_job(spark):
    df = enforce_schema(
        make_input_df(spark, "raw_orders", [order(1, customer_code=None)]), ORDERS
    )
    with pytest.raises(SparkRuntimeException, match="customer_code must not be null"):
        df.collect()
