"""Probabilistic record linkage of unreferenced shipments to orders, trained on direct matches.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Candidates are the orders
for the shipment's SKU. A candidate's odds are the product of three learned factors: agreement with
the customer mapped to the shipment's account, agreement on quantity, and order age.

The age factor is unimodal, so among orders that agree on the same fields, the best is the nearest on
either side of the mode. Eight lookups therefore find the exact best of *all* the SKU's orders.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.operators.dedup import deduplicate_by_max
from tallydock.operators.joins import lookup_join, union_by_name, join_non_null_keys
from tallydock.plans.masterdata.customers import resolve_account_customers
from tallydock.plans.models.staging import read_orders, read_shipment_facts
from tallydock.session import scratch_table, run_parallel

_COMPARISON_FIELDS = ("customer_code", "qty")
_BLOCKING_KEY = ("block", "canonical_sku")


@dataclass(frozen=True)
class LinkModel:
    """Fitted linkage parameters.

    ``odds`` maps each field to its agreement odds ratio. The spreads are in days around
    ``usual_lag``, the most common lag from order to shipment.
    """

    accounts: DataFrame
    odds: dict[str, float]
    usual_lag: int
    early_spread: float
    late_spread: float

    def age_factor(self, days_late: Column) -> Column:
        """Return a weight that is 1 at ``usual_lag`` and decays slowly on both sides."""
        distance = F.when(days_late < 0, -days_late / self.early_spread).otherwise(
            days_late / self.late_spread
        )
        return F.pow(1 + distance, -2)


def fit_link_model(matches: DataFrame) -> LinkModel:
    """Fit the model on direct matches: shipments joined to their order's customer, quantity and date."""
    grouped_matches = matches.dropna(subset="account_id").groupBy(
        "account_id", "customer_code"
    )
    accounts = scratch_table(
        resolve_account_customers(
            grouped_matches.agg(F.count_distinct("order_id").alias("orders"))
        )
    )
    lag = F.datediff("ship_date", "order_date")

    def estimate_u_probability(column: str) -> float | None:
        return (
            matches.groupBy(column)
            .count()
            .selectExpr("sum(pow(count, 2)) / pow(sum(count), 2)")
            .first()[0]
        )

    # m is the probability that a field agrees in a true match; u is the probability that it agrees by chance.
    m_customer, u_customer, u_qty, (m_qty, usual_lag, quantiles) = run_parallel(
        matches.sparkSession,
        lambda: accounts.selectExpr(
            "sum(supporting_orders) / sum(total_orders)"
        ).first()[0],
        lambda: estimate_u_probability("customer_code"),
        lambda: estimate_u_probability("ordered_qty"),
        lambda: matches.agg(
            F.expr("avg(int(shipped_qty = ordered_qty))"),
            F.mode(lag, True),
            F.percentile(lag, [0.15, 0.7]),
        ).first(),
    )
    usual_lag, (lag_p15, lag_p70) = usual_lag or 0, quantiles or (0, 0)
    odds = {
        "customer_code": _odds_ratio(m_customer, u_customer),
        "qty": _odds_ratio(m_qty, u_qty),
    }
    return LinkModel(
        accounts,
        odds,
        usual_lag,
        max(usual_lag - lag_p15, 1),
        max(lag_p70 - usual_lag, 1),
    )


def _odds_ratio(m_probability: float | None, u_probability: float | None) -> float:
    """Return the odds ratio of agreement in a true match versus by chance, floored at 1 so it never penalizes."""

    def to_odds(probability: float | None) -> float:
        probability = min(max(probability or 0.0, 1e-6), 1 - 1e-3)
        return probability / (1 - probability)

    return max(to_odds(m_probability) / to_odds(u_probability), 1.0)


def _explode_blocking_keys(
    model: LinkModel, df: DataFrame, id_column: str
) -> DataFrame:
    """Explode each row into one row per subset of its non-null comparison fields.

    ``block`` is a hash of the SKU and those values, and ``odds`` is the factor for agreeing on them.
    An order appears in every block it agrees with, and its ``added_odds`` across them sum to its odds.
    """

    def build_block_expr(fields: tuple[str, ...]) -> str:
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in ("day", *fields))
        hash_inputs = ", ".join(
            ["canonical_sku", *[f"'{name}', {name}" for name in fields]]
        )
        odds, added_odds = (
            math.prod(model.odds[name] - offset for name in fields) for offset in (0, 1)
        )
        return f"""if({all_non_null},
                      struct(xxhash64({hash_inputs}) AS block, {odds}D AS odds, {added_odds}D AS added_odds), NULL)"""

    subsets = [
        fields
        for size in range(len(_COMPARISON_FIELDS) + 1)
        for fields in itertools.combinations(_COMPARISON_FIELDS, size)
    ]
    blocks_expr = f"inline(array({', '.join(map(build_block_expr, subsets))}))"
    return df.selectExpr(id_column, "day", "canonical_sku", blocks_expr).filter(
        "block IS NOT NULL"
    )


def propose_orders(
    model: LinkModel, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return the most likely order for each shipment with candidates, and its share of their total odds."""
    shipments = lookup_join(
        shipments, model.accounts.select("account_id", "customer_code"), ["account_id"]
    )
    expected_order_day = F.unix_date("ship_date") - model.usual_lag
    shipment_blocks = _explode_blocking_keys(
        model,
        shipments.withColumns({"qty": F.col("shipped_qty"), "day": expected_order_day}),
        "fulfillment_id",
    )
    orders = orders.withColumns(
        {"qty": F.col("ordered_qty"), "day": F.unix_date("order_date")}
    )
    order_blocks = _explode_blocking_keys(model, orders, "order_id")

    # Aggregate to one row per block and day, so the number of days bounds the window partition size.
    daily_blocks = (
        union_by_name(order_blocks, shipment_blocks.drop("fulfillment_id"))
        .groupBy(*_BLOCKING_KEY, "day")
        .agg(
            F.expr("any(order_id IS NULL) AS probed"),
            F.expr("count(order_id) AS orders"),
            F.expr("max(order_id) AS order_id"),
        )
    )
    candidate_expr = "if(orders > 0, struct(day AS order_day, orders, order_id), NULL)"
    block_window = Window.partitionBy(*_BLOCKING_KEY).orderBy("day")
    prev_candidate = F.expr(f"last({candidate_expr}, true)").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_candidate = F.expr(f"lead({candidate_expr}) IGNORE NULLS").over(block_window)
    neighbours = daily_blocks.select(
        *_BLOCKING_KEY,
        "day",
        "probed",
        F.array(prev_candidate, next_candidate).alias("neighbours"),
    )

    age_factor = model.age_factor(F.expr("day - order_day"))
    return (
        lookup_join(
            shipment_blocks,
            neighbours.filter("probed"),
            [*_BLOCKING_KEY, "day"],
            "inner",
        )
        .select("*", F.inline("neighbours"))
        .filter("order_id IS NOT NULL")
        .groupBy("fulfillment_id")
        .agg(
            F.max(
                F.struct((age_factor * F.col("odds")).alias("odds"), "order_id")
            ).alias("best"),
            F.sum(age_factor * F.expr("added_odds * orders")).alias("all_odds"),
        )
        .selectExpr(
            "fulfillment_id",
            "best.order_id AS predicted_order_id",
            "round(least(best.odds / all_odds, 1), 6) AS confidence",
        )
    )


def learn_shipment_links(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Train the link model and predict an order for each unreferenced shipment.

    Direct matches from ``cutoff`` on form a holdout set. They are scored without their references
    so that the model's error can be measured.
    """
    orders = read_orders(spark, data_dir)
    deduplicated_orders = deduplicate_by_max(
        orders, ["order_id"], ["order_date", "ordered_qty", "customer_code"]
    )
    input_columns = (
        "fulfillment_id",
        "account_id",
        "canonical_sku",
        "shipped_qty",
        "ship_date",
    )
    shipments = read_shipment_facts(spark, data_dir).selectExpr(
        *input_columns, "order_ref AS order_id"
    )
    split_expr = f"""CASE WHEN order_id IS NULL THEN 'unreferenced'
                    WHEN is_direct AND ship_date < DATE'{cutoff}' THEN 'training'
                    WHEN is_direct AND ship_date >= DATE'{cutoff}' THEN 'holdout' END AS row_role"""
    order_lookup = deduplicated_orders.selectExpr("*", "true AS is_direct")
    shipments = join_non_null_keys(
        shipments,
        "order_id",
        lambda df: lookup_join(df, order_lookup, ["order_id"], hint="merge"),
    )
    shipments = scratch_table(shipments.selectExpr("*", split_expr))

    model = fit_link_model(shipments.filter("row_role = 'training'"))
    scoring_set = shipments.filter("row_role != 'training'")
    predictions = propose_orders(model, orders, scoring_set.select(*input_columns))
    return scoring_set.select("fulfillment_id", "row_role").join(
        predictions, "fulfillment_id", "left"
    )
