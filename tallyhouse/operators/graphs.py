"""Iterative graph algorithms built from joins and aggregations over ``(src, dst)`` edges.

Each iteration is materialized to the shared scratch directory, so query plans stay short and a
lost executor costs at most one iteration's work. Edges only go through aggregations and salted
joins, so high-degree nodes do not cause straggler tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import total
from tallyhouse.operators.joins import lookup_join, repeated_lookup
from tallyhouse.operators.sets import union_by_name, top_n_per_group
from tallyhouse.sources.scratch import materialize, materialize_measuring, release

PLAIN_BFS_LEVELS = 10
"""The number of BFS levels to expand before switching to pointer jumping along chains."""

CHAIN_WIDTH = 2
"""The maximum out-degree of a chain node, and the maximum number of jumps kept per node."""


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours. Each iteration removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    current_edges, edge_count = _materialize_undirected_edges(edges)
    while edge_count:
        mapping = materialize(_min_hash_neighbours(current_edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = lookup_join(current_edges, mapping.toDF("src", "new_src"), "src")
        contracted = lookup_join(
            contracted, mapping.toDF("dst", "new_dst"), "dst", profile=current_edges
        )
        previous_edges = current_edges
        current_edges, edge_count = _materialize_undirected_edges(
            contracted.selectExpr("new_src AS src", "new_dst AS dst")
        )
        release(previous_edges)

    # Compose the mappings in reverse, smallest graph first, so each one is joined only once.
    labels = None
    for mapping in reversed([nodes.selectExpr("node", "node AS component"), *mappings]):
        if labels is not None:
            mapping = lookup_join(
                mapping, labels.toDF("component", "final"), "component", "left"
            )
            mapping = mapping.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        labels = mapping
    return labels


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search along directed edges, with no depth limit.

    Returns each reachable ``node`` with its nearest ``source`` and the distance in ``hops``,
    breaking ties by lowest source. Most graphs are fully traversed in a few levels. Anything left
    after ``PLAIN_BFS_LEVELS`` is chain-like, so visited nodes are pruned and the search continues
    with pointer jumping.
    """
    levels = []
    edges = materialize(edges.select("src", "dst").filter("src <> dst").distinct())
    frontier = sources.selectExpr("node", "node AS source", "0 AS hops").distinct()
    with repeated_lookup(edges, "src") as join_edges:
        while len(levels) < PLAIN_BFS_LEVELS:
            level, level_size = materialize_measuring(frontier, count("*"))
            levels.append(level)
            if not level_size:
                return union_by_name(levels)
            neighbours = join_edges(level.selectExpr("node AS src", "source"), "inner")
            neighbours = neighbours.groupBy("dst").agg(
                F.min("source"), lit(len(levels))
            )
            frontier = neighbours.toDF(*level.columns).join(
                union_by_name(levels), "node", "left_anti"
            )

    visited = union_by_name(levels)
    for endpoint in ("dst", "src"):
        edges = lookup_join(
            edges, visited.select(col("node").alias(endpoint)), endpoint, "left_anti"
        )
    return visited.unionByName(_search_with_jumps(frontier, edges))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its PageRank as ``rank``. The ranks sum to 1.

    Duplicate edges add weight, and both endpoints of every edge must be in ``nodes``. Dangling
    nodes distribute their rank evenly across all nodes. Each rank is tracked as a common base rank
    plus the node's ``received`` contributions, so only nodes with incoming edges are stored between
    iterations.
    """
    weights = materialize(edges.groupBy("src", "dst").agg(count("*").alias("weight")))
    out_degrees = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(weights, out_degrees, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )

    node_count = max(nodes.count(), 1)
    base_rank = 1 / node_count
    contributions = nodes.selectExpr("node AS src", "0D AS received").limit(0)
    weighted_sum = total(expr("share * received"))
    with repeated_lookup(materialize(transitions), "src") as join_transitions:
        for _ in range(iterations):
            incoming_rank = damping * (weighted_sum + base_rank * F.sum("share"))
            next_contributions = (
                join_transitions(contributions, "left")
                .groupBy("dst")
                .agg(incoming_rank)
                .toDF("src", "received")
            )
            previous_contributions = contributions
            contributions, propagated_rank = materialize_measuring(
                next_contributions, total("received")
            )
            release(previous_contributions)
            base_rank = (1 - propagated_rank) / node_count
    ranks = nodes.join(contributions.withColumnRenamed("src", "node"), "node", "left")
    return ranks.select(
        "node", (coalesce("received", lit(0.0)) + base_rank).alias("rank")
    )


def _search_with_jumps(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax edges from the ``start`` frontier until every node's ``hops`` and ``source`` converge.

    Each iteration doubles the jump length along chains, so a chain is traversed in O(log n)
    iterations. Every jump represents a real path, so distances are never underestimated.
    """
    edges = materialize(edges.withColumn("length", lit(1).cast("long")))
    chain_nodes = (
        edges.groupBy("src").count().filter(col("count") <= CHAIN_WIDTH).select("src")
    )
    jumps, chain_edge_count = materialize_measuring(
        lookup_join(edges, chain_nodes, "src", "left_semi"), count("*")
    )
    edge_sets, jump_count = [edges], chain_edge_count
    distances, changed_count = materialize_measuring(
        start.withColumn("changed", lit(True)), count("*")
    )
    while changed_count:
        if jump_count and 2 ** len(edge_sets) <= chain_edge_count:
            jumps, jump_count = materialize_measuring(_double_jumps(jumps), count("*"))
            edge_sets.append(jumps)
        frontier = distances.filter("changed").withColumnRenamed("node", "src")
        candidates = lookup_join(
            union_by_name(edge_sets), frontier, "src", profile=edges
        )
        candidates = candidates.selectExpr(
            "dst AS node", "source", "hops + length AS hops", "changed"
        )
        paths_by_node = union_by_name(
            [distances.withColumn("changed", lit(False)), candidates]
        ).groupBy("node")
        shortest = paths_by_node.agg(
            F.min(struct("hops", "source", "changed")).alias("least")
        )
        previous_distances = distances
        shortest = shortest.select("node", "least.*")
        distances, changed_count = materialize_measuring(shortest, count_if("changed"))
        release(previous_distances)
    release(*edge_sets)
    return distances.selectExpr("node", "source", "int(hops) AS hops")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    first_jumps = jumps.selectExpr("src", "dst AS middle", "2 * length AS length")
    doubled = lookup_join(
        first_jumps, jumps.selectExpr("src AS middle", "dst"), "middle"
    ).filter("src <> dst")
    pruned = top_n_per_group(
        doubled.drop("middle").distinct(), ["src"], ["dst"], CHAIN_WIDTH
    )
    return pruned.drop("place")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node among it and its neighbours."""
    adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
    node_hash, neighbour_hash = (
        xxhash64(name, lit(str(seed))) for name in ("node", "neighbour")
    )
    candidate = when(neighbour_hash < node_hash, col("neighbour")).otherwise(
        col("node")
    )
    return adjacency.groupBy("node").agg(
        min_by(candidate, least(node_hash, neighbour_hash)).alias("component")
    )


def _materialize_undirected_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return materialize_measuring(
        canonical_edges.filter("src <> dst").distinct(), count("*")
    )
