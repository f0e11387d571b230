"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in O(log^2 n) iterations regardless of graph diameter, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage

_EDGE_COLUMNS = ("high", "low")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by the component's smallest node.

    ``edge_list`` must have two columns of the same orderable type. Self-loops are ignored.
    """
    node_columns = edge_list.columns
    oriented = edge_list.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    edges = stage(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def _smallest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _EDGE_COLUMNS, low=_smallest_neighbours(edges, "low"))
    return stage(joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _EDGE_COLUMNS, high=_smallest_neighbours(edges, "high"))
    return stage(
        joined.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_larger_end)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_larger_end) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
