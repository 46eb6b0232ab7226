"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_lookup
from ledgerspark.workspace import measured


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected through shared links.

    ``memberships`` has one row per ``node`` and ``link``. Returns each node with the minimum node of its
    component as ``root``, excluding the roots themselves.
    """
    # Connect each node to its link's minimum node, which needs one edge per node instead of one per pair.
    min_nodes = memberships.groupBy("link").agg(F.min("node").alias("low"))
    pairs = (
        join_lookup(memberships, min_nodes, "link")
        .selectExpr("node AS high", "low")
        .filter("high <> low")
    )
    edges = measured(pairs.distinct())
    while not _is_star_forest(edges):
        edges = measured(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_edges = join_lookup(edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1, so that neighbour is its root."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("has_lower").alias("has_lower")
    )
    return degrees.filter("has_lower AND edges > 1").isEmpty()
