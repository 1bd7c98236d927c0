"""Tests that the ML models beat simple baselines on holdout data without label leakage."""

import itertools
import math
import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallydock.plans.learning import demand, links, orders
from tests.support import (
    get_fixture_dir,
    order,
    rows_of,
    shipment,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Run an Observation, as a load does. This makes the session unserializable, which models must tolerate."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def compute_metrics(spark, query, sql: str) -> tuple:
    """Run ``query`` on the sf0.01 dataset and return the metrics row that ``sql`` computes from its ``result``."""
    data_dir = get_fixture_dir("sf0.01")
    [metrics] = fetch_sql_rows(data_dir, sql, result=query(spark, data_dir).toArrow())
    return metrics


def test_link_model_has_at_most_half_the_errors_of_latest_order_baseline(spark):
    model_errors, baseline_errors = compute_metrics(
        spark,
        links.learn_shipment_links,
        """SELECT count_if(predicted_order_id IS DISTINCT FROM order_ref), count_if(latest IS DISTINCT FROM order_ref)
           FROM (FROM result JOIN {{stg_fulfillment}} USING (fulfillment_id) WHERE row_role = 'holdout') s
           ASOF LEFT JOIN (SELECT canonical_sku, order_date, max(order_id) AS latest FROM {{stg_orders}} GROUP BY ALL) o
           ON s.canonical_sku = o.canonical_sku AND ship_date >= order_date""",
    )
    assert model_errors <= baseline_errors / 2


def test_shortfall_risk_meets_auc_threshold(spark):
    (auc,) = compute_metrics(
        spark,
        orders.predict_shortfall_risk,
        "SELECT avg(sign(a.risk - b.risk) + 1) / 2 FROM result a JOIN result b ON a.is_short AND NOT b.is_short",
    )
    assert auc >= 0.56


def test_lead_time_model_beats_median_baseline(spark):
    model_mae, baseline_mae = compute_metrics(
        spark,
        orders.predict_lead_time,
        """SELECT avg(abs(actual_days - predicted_days)),
                  avg(abs(actual_days - (SELECT median(actual_days) FROM result))) FROM result""",
    )
    assert model_mae <= 0.9 * baseline_mae


def test_forecast_beats_naive_last_month_baseline(spark):
    model_sse, baseline_sse, forecast_to_actual_ratio = compute_metrics(
        spark,
        demand.forecast_product_demand,
        """SELECT sum((forecast_qty - actual_qty) ^ 2), sum((ifnull(last_qty, 0) - actual_qty) ^ 2),
                  sum(forecast_qty) / sum(actual_qty)
           FROM result LEFT JOIN (
               SELECT canonical_sku, sum(ordered_qty) AS last_qty FROM {{stg_orders}}
               WHERE ordered_qty > 0 AND date_trunc('month', order_date) = '2025-09-01' GROUP BY 1
           ) USING (canonical_sku)""",
    )
    assert model_sse < baseline_sse and 0.8 <= forecast_to_actual_ratio <= 1.2


UNIQUE_ORDERS_FILTER = (
    "order_id IN (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) = 1)"
)


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    """Write tables where all training orders share one label and the new order has unseen feature values."""
    new_order = order(3, "9", -1, order_date="2025-08-01", region=None)
    shipments = [
        shipment(1, 1, notes="ok"),
        shipment(2, 2),
        shipment(3, sku="9", ship_date="2025-07-01", notes=""),
    ]
    data_dir = tmp_path_factory.mktemp("uniform")
    return write_tables(
        data_dir, raw_orders=[order(1), order(2), new_order], raw_fulfillment=shipments
    )


@pytest.fixture(params=["awkward_dir", "uniform_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_predicted_orders_match_shipment_sku(spark, odd_dir):
    scored_sql = """SELECT fulfillment_id, if(order_ref IS NULL, 'unreferenced', 'holdout'), canonical_sku
                FROM {{linked_shipments}}
                WHERE order_ref IS NULL OR (match_type = 'direct' AND ship_date >= '2025-07-01')"""
    order_skus = set(
        fetch_sql_rows(odd_dir, "SELECT order_id, canonical_sku FROM {{stg_orders}}")
    )
    predictions = links.learn_shipment_links(spark, odd_dir).collect()
    for row, (*id_and_role, sku) in zip(
        sorted(predictions), sorted(fetch_sql_rows(odd_dir, scored_sql)), strict=True
    ):
        assert list(row[:2]) == id_and_role
        assert row[2:] == (None, None) or (
            (row.predicted_order_id, sku) in order_skus and 0 <= row.confidence <= 1
        )


# Label leakage: for each model, changing the holdout labels must not affect the prediction columns.
NEW_ORDERS_FILTER = "parsed_ref IN (SELECT order_id FROM {{stg_orders}} WHERE order_date >= '2025-07-01')"


def test_forecast_does_not_leak_holdout_months(spark, tmp_path):
    history = [order(month, order_date=f"2025-{month}-15") for month in range(1, 10)]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[*history, order(10, ordered_qty=999, order_date="2025-10-01")],
    )
    forecasts = rows_of(
        demand.forecast_product_demand(spark, data_dir), "actual_qty", "forecast_qty"
    )
    assert forecasts == {(999, 10.0): 1, (0, 10.0): 2}


def test_rarest_product_family_affects_predictions_at_high_cardinality(spark, tmp_path):
    rare_family, *families = map(
        "".join, itertools.product(string.ascii_uppercase[:18], repeat=3)
    )
    history = list(enumerate([rare_family] * 4 + families * 5))
    new_orders = [
        order(-1, rare_family, order_date="2025-08-01"),
        order(-2, "UNSEEN", order_date="2025-08-01"),
    ]
    late_and_short = {"shipped_qty": 1, "ship_date": "2025-03-01"}
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(order_id, family) for order_id, family in history]
        + new_orders,
        raw_fulfillment=[
            shipment(
                order_id,
                order_id,
                **(
                    late_and_short
                    if family == rare_family or order_id % 10 == 9
                    else {}
                ),
            )
            for order_id, family in history
        ],
    )
    assert len(families) > 5_000
    for query in (orders.predict_shortfall_risk, orders.predict_lead_time):
        unseen_prediction, rare_prediction = (
            row[-1] for row in sorted(query(spark, data_dir).collect())
        )
        assert rare_prediction > 1.5 * unseen_prediction
