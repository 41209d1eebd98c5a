"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.operators.frames import join_summary, summarise
from logweir.session import checkpointed


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the ``root`` of its component.

    The root is the component's smallest node. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").filter("a <> b")
    oriented_edges = valid_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = checkpointed(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_summary(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_summary(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summarise(edges, ["high"], lowest="min(low)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    nodes = summarise(
        endpoints, ["node"], unsettled="count(*) > 1 AND max(is_high) = 1"
    )
    return nodes.filter("unsettled").isEmpty()
