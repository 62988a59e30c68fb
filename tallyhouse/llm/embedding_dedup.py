"""Near-duplicate detection by cosine similarity, using a neighbour graph refined by NN-descent.

Identical vectors are first deduplicated into one point. If a neighbour list is too short to hold
all links, its whole component is *dense* and its links to any point in range are counted exactly.
Only links among non-dense points can be missed, so they alone determine when to stop: their recall
is estimated by brute force on a sample, and NN-descent continues with more seeds until the recall
is high enough.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import sum_measures
from tallyhouse.llm.dense_groups import find_boundary_links, count_links, link_matrix
from tallyhouse.llm.frames import stage
from tallyhouse.llm.nn_descent import (
    VECTOR_SPACE_KEY,
    NNDescentConfig,
    descend,
    has_converged,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.sources.scratch import release

AUDIT_POINTS = 1000
"""Approximate size of the first recall block, which is collected and compared with all points."""

MAX_RECALL_BLOCK_SIZE = 8000
"""Later blocks double in size up to about this many points. The number of blocks is unbounded."""

RECALL_SAMPLE_SIZE = 300
"""Sampling continues until this many sampled points have a link, or all points are exhausted."""

_log = logging.getLogger(__name__)


def link_embeddings(
    vectors: DataFrame,
    settings: NNDescentConfig = NNDescentConfig(),
    min_recall: float = 0.97,
    attempts: int = 5,
) -> DataFrame:
    """Link and cluster vectors with the same ``label`` whose cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the minimum id in its connected component), ``kept`` (true for the row
    with that id) and the estimated ``recall``. Each of the ``attempts`` doubles the seeding. If the
    last one still misses ``min_recall``, a warning is logged and ``recall`` reflects the shortfall.
    No link is below the threshold. Recall covers only links outside the dense components, which are
    counted exactly. It is null if an exhaustive comparison of non-dense points finds no links.

    A row has no links if its id or label is null, or its ``embedding`` is null, empty, all zeros
    or has a null or non-finite element. Vectors of different dimensions never link. Duplicate rows
    link to each other like any identical vectors, and rows that share an id are each matched on
    their own vector. Other columns are ignored, and empty input produces empty output.
    """
    if attempts < 1 or settings.threshold > 1:
        raise ValueError("There must be an attempt, and no cosine is above 1.")
    hashed = vectors.select(
        "vec_id", "label", "embedding", _content_hash().alias("content")
    )
    points = _deduplicate_points(hashed.filter("content IS NOT NULL"))

    graph, tables = None, range(settings.tables)
    for _ in range(attempts):
        graph, members = _run_nn_descent(points, settings, tables, graph)
        point_stats = _with_component_stats(members, graph, settings.threshold)
        recall = _estimate_recall(
            members.filter("NOT dense"), point_stats, settings.threshold
        )
        release(members)
        if recall is None or recall >= min_recall:
            break
        _log.warning("The neighbour graph has a recall of only %.3f.", recall)
        tables = range(tables.stop, 2 * tables.stop)
    release(points, graph)

    joined = lookup_join(
        hashed.select("vec_id", "content"), point_stats, "content", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("recall"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    hashes = (
        xxhash64(lit(field), "label", "embedding").alias(field)
        for field in ("high", "low")
    )
    return when(is_valid & isnotnull("vec_id") & isnotnull("label"), struct(*hashes))


def _deduplicate_points(df: DataFrame) -> DataFrame:
    distinct = df.groupBy("content", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = stage(distinct.select("*", "content.*", size("embedding").alias("dims")))
    points = stage(
        assign_sequential_ids(distinct, "node", ["high", "low"], start=0).drop(
            "high", "low"
        )
    )
    release(distinct)
    return points


def _run_nn_descent(
    points: DataFrame, settings: NNDescentConfig, tables: range, graph: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Run NN-descent until non-dense points converge; return the graph and component members."""
    while True:
        graph = descend(points, settings, tables, graph)
        members = _assign_components(points, graph)
        sparse_graph = graph.join(members.filter("NOT dense"), "node", "left_semi")
        if sparse_graph.agg(has_converged(settings)).first()[0]:
            return graph, members
        release(members)
        tables = range(0)


def _bidirectional_links(graph: DataFrame) -> DataFrame:
    stack_expr = "stack(2, node, neighbour, neighbour, node) AS (src, dst)"
    return graph.filter("is_link").selectExpr(stack_expr)


def _assign_components(points: DataFrame, graph: DataFrame) -> DataFrame:
    """Stage points with their ``component``, flagged ``dense`` if it has a full neighbour list."""
    links = stage(_bidirectional_links(graph).distinct())
    components = stage(connected_components(points, links))
    dense = components.join(graph.filter("saturated"), "node", "left_semi").select(
        "component"
    )
    members = stage(
        points.join(flag_matches(components, dense.distinct(), "dense"), "node")
    )
    release(links, components)
    return members


def _with_component_stats(
    members: DataFrame, graph: DataFrame, threshold: float
) -> DataFrame:
    """Compute each point's ``component_id``, ``n_links`` and ``listed`` (non-dense links found)."""
    dense_counts = count_links(members.filter("dense"), threshold)
    boundary_links, extra_links = find_boundary_links(members, threshold)
    sparse = members.filter("NOT dense")
    links = _bidirectional_links(graph).unionByName(extra_links)
    links = stage(
        lookup_join(
            links, sparse.selectExpr("node AS src", "component"), "src"
        ).distinct()
    )
    sparse_links = lookup_join(
        links, sparse.selectExpr("node AS dst", "copies", "component AS other"), "dst"
    )
    sparse_links = sparse_links.selectExpr(
        "src AS node",
        "1L AS partners",
        "copies AS linked_rows",
        "component AS src",
        "other AS dst",
    )
    sparse_links = sparse_links.withColumn("listed", col("partners"))
    combined_links = stage(
        sparse_links.unionByName(boundary_links, allowMissingColumns=True)
    )
    ids = _component_ids(
        members, combined_links.filter("src <> dst").select("src", "dst")
    )

    counts = combined_links.unionByName(dense_counts, allowMissingColumns=True)
    counts = counts.groupBy("node").agg(*sum_measures("listed", "linked_rows"))
    stats = lookup_join(members.drop("embedding"), ids, "component").join(
        counts, "node", "left"
    )
    stats = stats.fillna(0, ["listed", "linked_rows"])
    stats = stats.withColumn("n_links", expr("linked_rows + copies - 1"))
    stats = stage(stats.select("content", "node", "component_id", "listed", "n_links"))
    release(dense_counts, boundary_links, extra_links, links, combined_links, ids)
    return stats


def _component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Stage a mapping from each ``component`` to its minimum id after merging along ``edges``."""
    nodes = members.groupBy(col("component").alias("node")).agg(
        F.min("first_id").alias("id")
    )
    merged = stage(nodes.join(connected_components(nodes, edges), "node"))
    min_ids = merged.groupBy("component").agg(F.min("id").alias("component_id"))
    ids = stage(
        lookup_join(merged, min_ids, "component").selectExpr(
            "node AS component", "component_id"
        )
    )
    release(merged)
    return ids


def _links_by_brute_force(
    points: DataFrame, block: Column, threshold: float
) -> DataFrame:
    """Return the exact neighbour count, ``expected``, for each linked ``node`` in the block."""
    points = points.select(
        "node", "embedding", xxhash64(*VECTOR_SPACE_KEY).alias("space")
    )
    sample = points.filter(block).toArrow()

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], sample["space"]):
                queries = sample.filter(
                    pc.equal(sample["space"], space)
                ).combine_chunks()
                candidates = batch.filter(pc.equal(batch["space"], space))
                for query_batch in queries.to_batches(AUDIT_POINTS):
                    n_neighbours = link_matrix(query_batch, candidates, threshold).sum(
                        axis=1
                    )
                    yield pa.record_batch(
                        {"node": query_batch["node"], "partners": n_neighbours}
                    )

    counts = points.mapInArrow(count_neighbours, "node long, partners long").filter(
        "partners > 0"
    )
    return counts.groupBy("node").agg(F.sum("partners").alias("expected"))


def _estimate_recall(
    points: DataFrame, point_stats: DataFrame, threshold: float
) -> float | None:
    """Return the lower of a sample's overall link recall and its mean per-point recall.

    Nodes are numbered in hash order, so the first nodes form an unbiased sample. Returns None if
    no two points are linked.
    """
    n_points, max_node = points.agg(count("*"), F.max("node")).first()
    samples, start, block_size = [], 0, AUDIT_POINTS
    while n_points and start <= max_node and len(samples) < RECALL_SAMPLE_SIZE:
        stop = start + block_size * (max_node + 1) // n_points
        block = col("node").between(start, stop - 1)
        ground_truth = _links_by_brute_force(points, block, threshold)
        samples += (
            ground_truth.join(point_stats.filter(block), "node")
            .select("listed", "expected")
            .collect()
        )
        start = stop
        block_size = min(2 * block_size, MAX_RECALL_BLOCK_SIZE)
    if not samples:
        return None
    found, expected = np.array(samples).T
    return round(float(min(found.sum() / expected.sum(), np.mean(found / expected))), 6)
