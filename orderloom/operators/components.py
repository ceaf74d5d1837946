"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keyed import join_dimension
from orderloom.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to its ``root``, the minimum node of its component.

    The edge count never grows, long chains converge in a logarithmic number of iterations, and a node's
    neighbours are only aggregated to their minimum, never collected into a list.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    current_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)).distinct())
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    return join_dimension(edges, _min_neighbours(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_lower) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
