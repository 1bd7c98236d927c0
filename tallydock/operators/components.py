"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in path length, the edge count never
increases, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to the ``smallest`` node in its connected component.

    The smallest node of each component has no row of its own.
    """
    endpoint_columns = edges.columns
    edges = _deduplicate_edges(
        edges.select(
            F.greatest(*endpoint_columns).alias("high"),
            F.least(*endpoint_columns).alias("low"),
        )
    )
    while not _is_star_forest(edges):
        edges = _deduplicate_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "smallest")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter("high != low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    neighbour_edges = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "low AS high", "smallest"
    )
    return union_by_name(min_neighbours, neighbour_edges).withColumnRenamed(
        "smallest", "low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
