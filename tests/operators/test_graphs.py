"""Tests for the graph algorithms on worst-case topologies."""

import random

import pytest

from tallyhouse.operators import graphs
from tallyhouse.operators.graphs import connected_components, nearest_sources, page_rank
from tests.support import collect_sorted_rows


def create_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_connected_components_separates_chain_star_and_isolated_nodes(spark):
    chain = [(node, node + 1) for node in range(999)]
    star = [(leaf, 1000) for leaf in range(1001, 1500)]
    edges_df = create_edges_df(spark, [*chain, *star, (1500, 1500)])
    components = {}
    for node, component in connected_components(
        spark.range(1502).toDF("node"), edges_df
    ).collect():
        components.setdefault(component, []).append(node)
    expected = [list(range(1000)), list(range(1000, 1500)), [1500], [1501]]
    assert sorted(map(sorted, components.values())) == expected


def test_nearest_sources_has_no_depth_limit_and_breaks_ties_by_lowest_source(spark):
    cycle = [(node, (node + 1) % 12) for node in range(12)]
    edges_df = create_edges_df(spark, [*cycle, (20, 0), (21, 0), (21, 20), (30, 21)])
    result_df = nearest_sources(spark.range(20, 22).toDF("node"), edges_df)
    cycle_rows = [(node, node + 1, 20) for node in range(12)]
    assert collect_sorted_rows(result_df, "node", "hops", "source") == [
        *cycle_rows,
        (20, 0, 20),
        (21, 0, 21),
    ]


def test_nearest_sources_traverses_long_chains_in_few_iterations(spark, monkeypatch):
    rng = random.Random(0)
    forward_edges = [(node, node + 1) for node in range(1000)]
    reverse_edges = [(node + 1, node) for node in range(600, 1000)]
    random_edges = [
        (rng.randrange(1000, 1040), rng.randrange(1000, 1040)) for _ in range(150)
    ]
    pairs = [
        *forward_edges,
        *reverse_edges,
        *random_edges,
        (-1, 1),
        (100, 160),
        (2000, 2001),
    ]

    expected, frontier, hops = [], {-1: -1, 0: 0}, 0
    while frontier:
        expected += [(node, hops, source) for node, source in frontier.items()]
        visited = {row[0] for row in expected}
        neighbors = (
            (dst, frontier[src])
            for src, dst in pairs
            if src in frontier and dst not in visited
        )
        frontier, hops = dict(sorted(neighbors, reverse=True)), hops + 1

    writes = []
    original_materialize = graphs.materialize_measuring

    def materialize_spy(df, aggregate):
        writes.append(df)
        return original_materialize(df, aggregate)

    monkeypatch.setattr(graphs, "materialize_measuring", materialize_spy)
    result_df = nearest_sources(
        spark.range(-1, 1).toDF("node"), create_edges_df(spark, pairs)
    )
    assert collect_sorted_rows(result_df, "node", "hops", "source") == sorted(expected)
    assert len(writes) < 50 < 900 < hops


def test_page_rank_matches_reference_implementation(spark):
    pairs = [(0, 1), (0, 1), (0, 2), (1, 2), (3, 0)]
    ranks = [0.2] * 5
    for _ in range(3):
        contributions = [(ranks[2] + ranks[4]) / 5] * 5
        for src, dst in pairs:
            contributions[dst] += ranks[src] / sum(
                edge_src == src for edge_src, _ in pairs
            )
        ranks = [0.15 / 5 + 0.85 * contribution for contribution in contributions]
    result_df = page_rank(
        spark.range(5).toDF("node"), create_edges_df(spark, pairs), 3, 0.85
    )
    assert [rank for _, rank in collect_sorted_rows(result_df)] == pytest.approx(ranks)
