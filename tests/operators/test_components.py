"""Tests that connected components match an in-memory reference implementation."""

from __future__ import annotations

import random
from itertools import pairwise

from tests.support.comparing import sorted_rows
from wharfline.model import TEXT, columns
from wharfline.operators.components import find_connected_components
from wharfline.runtime import create_small_dataframe


def reference_connected_components(
    edges: list[tuple[str, str]],
) -> list[tuple[str, str]]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def make_edges() -> list[tuple[str, str]]:
    """Build a graph with a long shuffled chain, a star, small clusters, a duplicate edge and a self-loop."""
    rng = random.Random(3)
    chain = pairwise(rng.sample([f"chain {i}" for i in range(200)], 200))
    star = [("hub é", f"spoke {i}") for i in range(100)]
    clusters = [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(140)]
    return [*chain, *star, *clusters, ("Z", "😀"), ("😀", "Z"), ("alone", "alone")]


def test_maps_nodes_to_component_minimum(spark):
    edges = make_edges()
    edges_df = create_small_dataframe(spark, edges, columns(one=TEXT, other=TEXT))
    assert sorted_rows(
        find_connected_components(edges_df)
    ) == reference_connected_components(edges)


def test_empty_input_returns_no_rows(spark):
    assert find_connected_components(
        create_small_dataframe(spark, [], columns(one=TEXT, other=TEXT))
    ).isEmpty()
