"""Top-down demand forecasting for each product.

Most products have too few orders to estimate their own seasonality, so total demand is forecast
first and then allocated to products by their historical share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import sum_if
from tallydock.plans.models.staging import read_orders
from tallydock.session import checkpoint

# Half-life of the exponential decay that weights past months in a product's share.
_HALF_LIFE_MONTHS = 12


def forecast_total(history: Mapping[int, int], month_offset: int) -> float:
    """Forecast total demand ``month_offset`` months from the cutoff; ``history`` is keyed by negative offsets.

    With at least three months of year-over-year data, scale the same season of last year by the
    year-over-year growth. Otherwise use the mean of the last three months.
    """

    def sum_demand(offsets) -> int:
        return sum(history.get(offset, 0) for offset in offsets)

    yoy_months = [offset for offset in range(-12, 0) if offset - 12 in history]
    if len(yoy_months) < 3:
        recent_months = range(max(min(history, default=-1), -3), 0)
        return sum_demand(recent_months) / len(recent_months)
    growth = sum_demand(yoy_months) / sum_demand(offset - 12 for offset in yoy_months)
    year_ago = month_offset % 12 - 12
    return (
        growth
        * sum_demand([year_ago - 1, year_ago, year_ago, min(year_ago + 1, -1)])
        / 4
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each product's monthly demand from ``first_month`` on, alongside the actual ordered quantity."""
    start = f"trunc(DATE'{first_month}', 'month')"
    monthly_demand = checkpoint(
        read_orders(spark, data_dir)
        .filter("ordered_qty > 0")
        .groupBy(
            "canonical_sku",
            F.expr(f"int(months_between(trunc(order_date, 'month'), {start}))").alias(
                "month"
            ),
        )
        .agg(F.sum("ordered_qty").alias("qty"))
    )
    history = dict(
        monthly_demand.filter("month < 0").groupBy("month").sum("qty").collect()
    )
    latest_month = max(history, default=0)
    weighted_total = sum(
        qty * 2 ** ((month - latest_month) / _HALF_LIFE_MONTHS)
        for month, qty in history.items()
    )
    weighted_qty = F.expr(
        f"qty * pow(2, (month - {latest_month}) / {_HALF_LIFE_MONTHS})"
    )
    share = sum_if(F.expr("month < 0"), weighted_qty) / (weighted_total or 1)
    forecasts = [
        F.struct(
            F.expr(f"add_months({start}, {month}) AS forecast_month"),
            sum_if(F.col("month") == month, "qty").alias("actual_qty"),
            F.round(share * forecast_total(history, month), 6).alias("forecast_qty"),
        )
        for month in range(months)
    ]
    return (
        monthly_demand.groupBy("canonical_sku")
        .agg(
            F.min("month").alias("first_ordered"), F.array(forecasts).alias("forecasts")
        )
        .filter("first_ordered < 0")
        .select("canonical_sku", F.inline_outer("forecasts"))
    )
