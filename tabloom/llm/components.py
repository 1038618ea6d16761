"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tabloom.llm.dataflow import stored
from tabloom.operators.skew import join_skewed


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each non-root ``node`` of the edge list (a, b) with its ``component``: the root, or smallest node.

    Edges point from a child to a smaller parent and are rewired until each component is a star. The iteration count
    is logarithmic in the longest path. Each iteration is materialised, so losing an executor recomputes only one.
    """
    edges = _edges(pairs.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent"))
    for step in cycle((_large_star, _small_star)):
        nodes = stored(_neighbour_stats(edges))
        if nodes.where("n_parents > 0 AND n_parents + n_children > 1").isEmpty():
            break
        edges = _edges(step(edges, nodes))
    return edges.selectExpr("child AS node", "parent AS component")


def _edges(pairs: DataFrame) -> DataFrame:
    return stored(pairs.where("child != parent").distinct())


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``lowest`` parent, if any, and its parent and child counts."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, parent)"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        count("parent").alias("n_parents"),
        count_if(isnull("parent")).alias("n_children"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reattach each node's children to its lowest parent."""
    parents = nodes.where("n_children > 0").selectExpr(
        "node AS parent", "lowest", "n_children"
    )
    joined = join_skewed(edges, parents, ["parent"], "n_children", "child")
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its lowest parent."""
    children = nodes.where("n_parents > 0").selectExpr(
        "node AS child", "lowest", "n_parents"
    )
    joined = join_skewed(edges, children, ["child"], "n_parents", "parent")
    return joined.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
