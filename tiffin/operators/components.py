"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long paths shrink by a constant
factor per step, the number of edges never grows, and a node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import salted_join
from tiffin.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        intermediates = current_edges, materialize(_large_star(current_edges))
        current_edges = materialize(_small_star(intermediates[-1]).distinct())
        release(*intermediates)
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = salted_join(edges, _min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = salted_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(side = 'high') AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
