"""Point-in-time reconciliation metrics for every month end.

Rerunning the match for each month would scan the full history every time. The state of an order id
or SKU only changes in months where it has new rows, so state is computed for those months alone,
and the month-end metrics are the cumulative sum of the deltas. Window partitions here hold at most
one row per month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.plans.changes.merges import summed
from tallydock.plans.models.staging import read_orders, read_shipment_facts
from tallydock.session import scratch_scope, scratch_table
from tallydock.sources.warehouse import Warehouse

MONTH_ENDS_TABLE = "history.month_ends"

_METRIC_COLUMNS = (
    "direct_shipments",
    "inferred_shipments",
    "unmatched_shipments",
    "unfulfilled_orders",
    "total_ordered_qty",
    "total_shipped_qty",
    "qty_at_risk",
    "volume_at_risk",
)


def compute_month_end_metrics(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute reconciliation totals as of the end of each month that has staged ``orders`` or ``shipments``.

    Rows with a null date are excluded.
    """
    events = _build_monthly_events(orders, shipments)
    order_events = events.filter("order_id IS NOT NULL")
    unreferenced = events.filter("order_id IS NULL")
    order_periods = scratch_table(
        _deltas_to_periods(order_events.drop("canonical_sku"), "order_id").filter(
            "order_rows > 0"
        )
    )
    open_order_periods = order_periods.filter("shipments = 0")
    inferred = _find_inferred_link_periods(
        order_events, unreferenced, open_order_periods
    )
    # An order can have inferred links through several SKUs at once; subtract it from the unfulfilled totals only once.
    inferred_orders = _deltas_to_periods(
        _periods_to_deltas(inferred, {"skus": "1"}, "order_id", "at_risk"),
        "order_id",
        "at_risk",
    )

    deltas = union_by_name(
        events.selectExpr(
            "since", "shipments AS unmatched_shipments", "shipped_qty AS volume_at_risk"
        ),
        _periods_to_deltas(
            open_order_periods,
            {"unfulfilled_orders": "1", "qty_at_risk": "order_rows * ordered_qty"},
        ),
        _periods_to_deltas(
            inferred_orders.filter("skus > 0"),
            {"unfulfilled_orders": "-1", "qty_at_risk": "-at_risk"},
        ),
        _periods_to_deltas(
            order_periods, _link_metric_exprs("direct_shipments", "order_rows")
        ),
        _periods_to_deltas(
            inferred, _link_metric_exprs("inferred_shipments", "open_rows")
        ),
    )
    # An unpartitioned window is safe here because its input has only one row per month.
    cumulative_window = Window.orderBy("since")
    totals = [
        F.coalesce(F.sum(name).over(cumulative_window), F.lit(0)).alias(name)
        for name in _METRIC_COLUMNS
    ]
    return summed(deltas, ["since"]).select(F.col("since").alias("month_end"), *totals)


def backfill_month_ends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``history.month_ends`` with the filled, unfulfilled and unmatched quantities at every month end."""
    with scratch_scope(spark), Warehouse(spark, warehouse_dir).draft() as txn:
        metrics = compute_month_end_metrics(
            read_orders(spark, data_dir), read_shipment_facts(spark, data_dir)
        )
        return txn.replace(MONTH_ENDS_TABLE, metrics)


def _build_monthly_events(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Union orders and shipments into events effective from their month end (``since``).

    A shipment is keyed by ``order_id`` if it has a reference, and by ``canonical_sku`` otherwise.
    """
    events = union_by_name(
        orders.selectExpr(
            "last_day(order_date) AS since",
            "order_id",
            "canonical_sku",
            "1 AS order_rows",
            "ordered_qty",
        ),
        shipments.selectExpr(
            "last_day(ship_date) AS since",
            "order_ref AS order_id",
            "if(order_ref IS NULL, canonical_sku, NULL) AS canonical_sku",
            "1 AS shipments",
            "shipped_qty",
        ),
    )
    return scratch_table(
        events.filter("since IS NOT NULL").fillna(0, events.columns[3:])
    )


def _deltas_to_periods(deltas: DataFrame, *keys: str) -> DataFrame:
    """Return running totals per key, valid from ``since`` to ``until`` (exclusive; null if open-ended)."""
    monthly = summed(deltas, [*keys, "since"])
    window = Window.partitionBy(*keys).orderBy("since")
    running_totals = [
        F.sum(name).over(window).alias(name)
        for name in monthly.columns[len(keys) + 1 :]
    ]
    return monthly.select(
        *keys, "since", F.lead("since").over(window).alias("until"), *running_totals
    )


def _periods_to_deltas(
    periods: DataFrame, metrics: Mapping[str, str], *keys: str
) -> DataFrame:
    """Invert :func:`_deltas_to_periods`: add ``metrics`` at the start of each period and subtract them at its end."""
    boundaries = periods.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (moment, sign)"
    ).filter("moment IS NOT NULL")
    return boundaries.selectExpr(
        *keys,
        "moment AS since",
        *[f"sign * ({metrics[name]}) AS {name}" for name in metrics],
    )


def _link_metric_exprs(count_metric: str, row_count_column: str) -> dict[str, str]:
    """Return SQL expressions for the contribution of an order's linked shipments to each metric.

    These account for join fan-out: each shipment joins to the number of rows in ``row_count_column``,
    and each resulting pair joins to every row of the order.
    """
    return {
        count_metric: "shipments",
        "unmatched_shipments": "-shipments",
        "volume_at_risk": "-shipped_qty",
        "total_ordered_qty": f"{row_count_column} * shipments * ordered_qty",
        "total_shipped_qty": f"{row_count_column} * shipped_qty * order_rows",
    }


def _find_inferred_link_periods(
    order_events: DataFrame, unreferenced: DataFrame, open_order_periods: DataFrame
) -> DataFrame:
    """Find periods where a SKU has unreferenced shipments and exactly one open order, with the state of both."""
    # An order closes at the first shipment that references it and never reopens.
    close_dates = open_order_periods.groupBy("order_id").agg(
        F.max_by("until", "since").alias("until")
    )
    open_rows = lookup_join(
        order_events.filter("order_rows > 0"), close_dates, ["order_id"], "inner"
    )
    period_keys = ["canonical_sku", "order_id", "since", "until"]
    open_rows = summed(
        open_rows.filter("(since >= until) IS NOT TRUE").select(
            *period_keys, "order_rows"
        ),
        period_keys,
    )
    is_first = F.expr(
        "int(since = min(since) OVER (PARTITION BY canonical_sku, order_id))"
    )
    open_rows = open_rows.withColumn("is_first", is_first)

    # When exactly one order is open, id_sum equals its order id.
    open_metrics = {
        "open_ids": "is_first",
        "id_sum": "is_first * CAST(order_id AS decimal(20))",
        "open_rows": "order_rows",
    }
    shipment_deltas = unreferenced.select(
        "canonical_sku", "since", "shipments", "shipped_qty"
    )
    sku_periods = _deltas_to_periods(
        union_by_name(
            _periods_to_deltas(open_rows, open_metrics, "canonical_sku"),
            shipment_deltas,
        ),
        "canonical_sku",
    )
    links = sku_periods.filter("open_ids = 1 AND shipments > 0").withColumn(
        "order_id", F.col("id_sum").cast("bigint")
    )

    order_states = open_order_periods.selectExpr(
        "order_id",
        "since AS id_since",
        "until AS id_until",
        "order_rows",
        "ordered_qty",
    )
    overlap = {
        "since": F.greatest("since", "id_since"),
        "until": F.least("until", "id_until"),
    }
    links = (
        lookup_join(links, order_states, ["order_id"])
        .withColumns(overlap)
        .filter("(since >= until) IS NOT TRUE")
    )
    return scratch_table(
        links.withColumn("at_risk", F.expr("order_rows * ordered_qty"))
    )
