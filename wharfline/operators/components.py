"""Connected components of a graph represented as a DataFrame of edges.

Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which converge in few iterations even on very long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate
from wharfline.operators.keys import join_skewed
from wharfline.runtime import materialize_with_size_stats


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge DataFrame to `root`, the smallest node in its component.

    Roots and isolated nodes get no row. Edges are materialized after every iteration, so losing an
    executor costs at most one iteration.
    """
    edges = materialize_with_size_stats(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize_with_size_stats(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    oriented_edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return oriented_edges.filter("node != root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)").toDF(
        "root", "lowest"
    )
    return _canonicalize_edges(
        join_skewed(edges, min_neighbours, ["root"]).selectExpr(
            "node", "coalesce(lowest, root)"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)")
    return _canonicalize_edges(
        join_skewed(edges, min_neighbours, ["node"])
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        aggregate(endpoints, ["node"], unfinished="bool_or(is_leaf) AND count(*) > 1")
        .filter("unfinished")
        .isEmpty()
    )
