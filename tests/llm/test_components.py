"""Test connected components against a reference on chain, star and random graphs."""

import random

from postgrove.llm.components import connected_components
from tests.llm.prose import components


def test_matches_reference_on_chain_star_and_random_graphs(table):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    result = connected_components(table(edges, "a bigint, b bigint"))
    assert dict(result.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_nulls_self_loops_and_duplicate_edges_without_broadcasts(
    table, as_if_large
):
    edges = [
        ("c", "b"),
        ("b", "c"),
        ("c", "b"),
        ("a", "c"),
        ("x", "x"),
        ("y", None),
        (None, None),
    ]
    result = connected_components(table(edges, "a string, b string"))
    assert sorted(map(tuple, result.collect())) == [("a", "a"), ("b", "a"), ("c", "a")]


def test_empty_graph_has_no_components(table):
    assert connected_components(table([], "a bigint, b bigint")).collect() == []
