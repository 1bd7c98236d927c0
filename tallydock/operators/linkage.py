"""Tiered record linkage of shipments to orders.

1. ``direct``: the shipment's reference matches an order id. An order that no shipment references is *open*.
2. ``inferred``: the shipment has no reference and exactly one open order has its SKU.
3. Each remaining record is an ``unmatched_order`` or an ``unmatched_fulfillment``.

Shipments are never joined to their candidate orders, which for a popular product would be
close to a cross join. Both sides are first aggregated to one row per order id or per SKU, matched
at that grain, and the result is joined back to the rows. A duplicate order id fans out
its links; that fan-out is tracked as counts rather than materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import (
    COPIES_COLUMN,
    lookup_join,
    anti_join,
    union_by_name,
)
from tallydock.session import scratch_table

# The four possible match types.
DIRECT = "direct"
INFERRED = "inferred"
UNMATCHED_ORDER = "unmatched_order"
UNMATCHED_FULFILLMENT = "unmatched_fulfillment"
MATCH_TYPES = (DIRECT, INFERRED, UNMATCHED_ORDER, UNMATCHED_FULFILLMENT)

# Maps each shipment metric to the aggregate function that rolls it up.
_SHIPMENT_AGGREGATES = {
    "shipments": "sum",
    "shipped_qty": "sum",
    "first_ship_date": "min",
    "last_ship_date": "max",
}


def filter_by_match_type(df: DataFrame, *match_types: str) -> DataFrame:
    """Return the rows with one of the given match types."""
    return df.filter(F.col("match_type").isin(*match_types))


def single_order_id() -> Column:
    """Return an aggregate for the group's order id if it has exactly one, else null. Avoids a distinct count."""
    return F.expr("if(min(order_id) = max(order_id), min(order_id), NULL)")


def infer_links(candidates: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute second-tier links: one row per SKU with unreferenced shipments and exactly one open order.

    ``candidates`` contains open order rows, which have an ``order_id``, and rows with a count of
    unreferenced ``shipments``. Returns the ``order_id``, its row count for the SKU (``sku_rows``), and ``agg_exprs``.
    """
    inferred_order_id = F.when(F.sum("shipments") > 0, single_order_id())
    return (
        candidates.groupBy("canonical_sku")
        .agg(
            inferred_order_id.alias("order_id"),
            F.count("order_id").alias("sku_rows"),
            *agg_exprs,
        )
        .filter("order_id IS NOT NULL")
    )


def _rollup_shipment_totals() -> list[Column]:
    return [
        F.expr(f"{agg_fn}({name}) AS {name}")
        for name, agg_fn in _SHIPMENT_AGGREGATES.items()
    ]


@dataclass(frozen=True)
class Linkage:
    """Views of the links between staged ``orders`` and staged ``shipments``.

    Orders require ``order_id`` and ``canonical_sku``; shipments require ``order_ref``, ``canonical_sku``,
    ``shipped_qty`` and ``ship_date``. Other columns pass through.

    The first view accessed materializes the :attr:`ledger`, which all views share. Setting
    ``many_views`` also materializes the second tier, so that it is computed only once. Setting
    ``all_models`` materializes the ledger's unsettled rows separately, since building all models reads them repeatedly.
    """

    orders: DataFrame
    shipments: DataFrame
    many_views: bool = False
    all_models: bool = False

    @cached_property
    def ledger(self) -> DataFrame:
        """The ``order_rows`` and shipment totals per order id, or per ``claimed_sku`` when the id is null."""
        entries = union_by_name(
            self.orders.selectExpr("order_id", "true AS is_order"),
            self._claims.selectExpr(
                "order_ref AS order_id",
                "claimed_sku",
                "true AS is_shipment",
                "shipped_qty",
                "ship_date",
            ),
        )
        totals = entries.groupBy("order_id", "claimed_sku").agg(
            F.expr("count(is_order) AS order_rows"),
            F.expr("count(is_shipment) AS shipments"),
            F.expr("sum(shipped_qty) AS shipped_qty"),
            F.expr("min(ship_date) AS first_ship_date"),
            F.expr("max(ship_date) AS last_ship_date"),
        )
        return scratch_table(totals)

    @cached_property
    def open_orders(self) -> DataFrame:
        """The order rows that no shipment references, each with the ``order_rows`` count for its id."""
        return lookup_join(self.orders, self._open_ids, ["order_id"], "inner")

    @cached_property
    def unreferenced(self) -> DataFrame:
        """The shipments without a usable order reference."""
        return self.shipments.filter("order_ref IS NULL")

    @cached_property
    def candidates(self) -> DataFrame:
        """One row per SKU with open orders, with the exact ``candidate_count`` and the ``only_order_id``."""
        return self.open_orders.groupBy("canonical_sku").agg(
            F.count_distinct("order_id").alias("candidate_count"),
            single_order_id().alias("only_order_id"),
        )

    @cached_property
    def sku_links(self) -> DataFrame:
        """The SKUs with inferred links (see :func:`infer_links`) and their shipment totals."""
        return (
            self._exceptions.filter("order_ref IS NULL").drop("order_ref")
            if self.many_views
            else self._second_tier
        )

    @cached_property
    def direct_totals(self) -> DataFrame:
        """One row per directly matched order id, with its ``match_type`` and shipment totals.

        ``shipments`` and ``shipped_qty`` count each shipment once; ``link_rows`` and ``link_qty``
        count it once per matching order row.
        """
        return self.ledger.filter("order_rows > 0 AND shipments > 0").selectExpr(
            "order_id",
            f"'{DIRECT}' AS match_type",
            *_SHIPMENT_AGGREGATES,
            "order_rows * shipments AS link_rows",
            "order_rows * shipped_qty AS link_qty",
        )

    @cached_property
    def inferred_totals(self) -> DataFrame:
        """One row per inferred order id, with the same schema as :attr:`direct_totals`."""
        return self.sku_links.groupBy("order_id").agg(
            F.lit(INFERRED).alias("match_type"),
            *_rollup_shipment_totals(),
            F.expr("sum(sku_rows * shipments) AS link_rows"),
            F.expr("sum(sku_rows * shipped_qty) AS link_qty"),
        )

    @cached_property
    def linked_orders(self) -> DataFrame:
        """Each order row once, with the direct or inferred totals for its id, or zeros if unmatched."""
        defaults = {
            "match_type": UNMATCHED_ORDER,
            "shipments": 0,
            "shipped_qty": 0,
            "link_rows": 0,
            "link_qty": 0,
        }
        totals = union_by_name(self.direct_totals, self.inferred_totals)
        return lookup_join(self.orders, totals, ["order_id"], hint="merge").fillna(
            defaults
        )

    @cached_property
    def linked_shipments(self) -> DataFrame:
        """One row per shipment, with its ``match_type`` and ``order_id``.

        ``order_rows`` is the number of rows with that id, and ``copies`` the number that the
        shipment matches; both are at least 1. Nearly all references match exactly one order
        row, so only the exceptions are looked up.
        """
        exceptions = self._exceptions.selectExpr(
            "order_ref",
            "canonical_sku AS claimed_sku",
            "order_id AS inferred_id",
            "order_rows",
            "sku_rows",
        )
        is_direct = "order_ref IS NOT NULL AND NOT order_rows <=> 0"
        return lookup_join(
            self._claims, exceptions, ["order_ref", "claimed_sku"]
        ).selectExpr(
            *self.shipments.columns,
            f"""CASE WHEN {is_direct} THEN '{DIRECT}'
                     WHEN inferred_id IS NOT NULL THEN '{INFERRED}'
                     ELSE '{UNMATCHED_FULFILLMENT}' END AS match_type""",
            f"if({is_direct}, order_ref, inferred_id) AS order_id",
            "greatest(order_rows, 1) AS order_rows",
            f"greatest(coalesce(sku_rows, order_rows), 1) AS {COPIES_COLUMN}",
        )

    @cached_property
    def leftover_shipments(self) -> DataFrame:
        """The unreferenced shipments that remain unmatched after the second tier."""
        return anti_join(self.unreferenced, self.sku_links.select("canonical_sku"))

    @cached_property
    def unmatched_orders(self) -> DataFrame:
        """The :attr:`open_orders` without an inferred link."""
        return lookup_join(self.orders, self._unmatched_ids, ["order_id"], "inner")

    @cached_property
    def links(self) -> DataFrame:
        """:attr:`linked_shipments`, plus a row with null shipment columns for each unmatched order id."""
        unmatched = self._unmatched_ids.selectExpr(
            "*", f"'{UNMATCHED_ORDER}' AS match_type", f"order_rows AS {COPIES_COLUMN}"
        )
        return union_by_name(self.linked_shipments, unmatched)

    @cached_property
    def _unsettled(self) -> DataFrame:
        """The ledger, for steps that don't need the common case of a single, directly matched order row."""
        return (
            scratch_table(self.ledger.filter("order_rows != 1 OR shipments = 0"))
            if self.all_models
            else self.ledger
        )

    @cached_property
    def _second_tier(self) -> DataFrame:
        sku_totals = self._unsettled.filter("claimed_sku IS NOT NULL").selectExpr(
            "claimed_sku AS canonical_sku", *_SHIPMENT_AGGREGATES
        )
        candidates = union_by_name(
            self.open_orders.select("canonical_sku", "order_id", "order_rows"),
            sku_totals,
        )
        return infer_links(
            candidates,
            F.expr("max(order_rows) AS order_rows"),
            *_rollup_shipment_totals(),
        )

    @cached_property
    def _exceptions(self) -> DataFrame:
        """The second-tier links, plus each ``order_ref`` that matches zero or multiple order rows."""
        irregular_refs = self._unsettled.filter(
            "order_id IS NOT NULL AND shipments > 0 AND order_rows != 1"
        )
        exceptions = union_by_name(
            self._second_tier,
            irregular_refs.selectExpr("order_id AS order_ref", "order_rows"),
        )
        return scratch_table(exceptions) if self.many_views else exceptions

    @cached_property
    def _claims(self) -> DataFrame:
        return self.shipments.selectExpr(
            "*", "if(order_ref IS NULL, canonical_sku, NULL) AS claimed_sku"
        )

    @cached_property
    def _open_ids(self) -> DataFrame:
        return self._unsettled.filter("shipments = 0").select("order_id", "order_rows")

    @cached_property
    def _unmatched_ids(self) -> DataFrame:
        return anti_join(self._open_ids, self.sku_links.select("order_id"))
