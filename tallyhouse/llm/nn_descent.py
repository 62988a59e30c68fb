"""NN-descent (Dong, Charikar and Li, 2011) for cosine similarity, using joins on an edge table.

Each point keeps a short list of its best neighbours so far. The lists are seeded by
random-hyperplane locality-sensitive hashing (LSH). Each iteration compares the forward and reverse
neighbours of every point with each other, since a neighbour's neighbour is a likely neighbour.

A *link* is a neighbour whose similarity is at or above the threshold. A list that fills up with
links doubles in capacity, up to a limit, at which its point is marked *saturated* for the caller to
handle with an exact search. This bounds the size of each comparison group, however dense the data.

Points have the columns ``node`` (consecutive ids from 0), ``embedding`` (finite, non-zero),
``label`` and ``dims``. Only points with the same ``label`` and ``dims`` are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    every,
    expr,
    floor,
    least,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    flat_lists,
    slice_by_weight,
    splitmix64,
)
from tallyhouse.llm.frames import freeing_shuffles, stage, build_tiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import union_by_name, top_n_per_group
from tallyhouse.sources.scratch import materialize_measuring, release

VECTOR_SPACE_KEY = ["label", "dims"]

LINK_SCORE = 2.0
"""Base score (``merit``) of a link, to which a hash of the pair is added. Others score their cosine.

Neighbour lists are ranked by score, so in a dense region they hold a random sample of links. This
keeps the region connected, whereas keeping only the nearest neighbours would form isolated cliques.
"""

_NO_SCORE_FLOOR = -2.0
_NUM_HYPERPLANES = 62
_MEMBER_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for building the nearest-neighbour graph.

    Attributes:
        threshold: Minimum cosine similarity for a link.
        neighbours: Initial capacity of each neighbour list.
        max_neighbours: Maximum capacity. A list with this many links is saturated.
        tables: Number of LSH tables used to seed the lists.
        bucket_size: Approximate number of points compared per bucket.
        tolerance: Stop when an iteration adds at most this fraction of the links.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 32
    tables: int = 6
    bucket_size: int = 256
    tolerance: float = 0.002

    def __post_init__(self):
        if not 1 <= self.neighbours <= self.max_neighbours:
            raise ValueError(
                "A list starts with at least one place, and no more than its bound."
            )
        if self.tables < 1 or self.bucket_size < 2:
            raise ValueError(
                "Seeding needs a table, and buckets of at least two points."
            )


def descend(
    points: DataFrame,
    settings: NNDescentConfig,
    tables: range,
    graph: DataFrame | None = None,
) -> DataFrame:
    """Seed a new or existing ``graph`` from the LSH ``tables`` and refine it until convergence.

    Returns the materialized edges as ``node``, ``neighbour``, ``merit``, ``is_link``, ``floor`` (the
    score needed to enter the neighbour list), ``saturated`` and ``fresh`` (added in the last
    iteration). The input graph is released.
    """
    # Seed a few tables at a time to limit the number of copies of each vector in a shuffle.
    for start in range(0, len(tables), settings.tables):
        buckets = _build_lsh_buckets(
            points, settings, tables[start : start + settings.tables]
        )
        seed_edges = _generate_candidates(
            buckets, settings, best=(settings.neighbours + 1) // 2
        )
        graph, _ = _merge_candidates(graph, seed_edges, settings)
    while True:
        candidates = _generate_candidates(
            _build_neighbourhoods(points, graph, settings),
            settings,
            settings.neighbours,
        )
        graph, converged = _merge_candidates(graph, candidates, settings)
        if converged:
            return graph


def has_converged(settings: NNDescentConfig) -> Column:
    """Return an aggregate that is true if new links of unsaturated nodes are within tolerance."""
    is_unsaturated_link = col("is_link") & ~col("saturated")
    return count_if(
        is_unsaturated_link & col("fresh")
    ) <= settings.tolerance * count_if(is_unsaturated_link)


def normalize_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize vectors in double precision and return their flattened values and offsets."""
    values, dims = flat_lists(embeddings)
    offsets = lengths_to_offsets(dims)
    # Divide by the largest magnitude first to avoid overflow or underflow when squaring.
    values = values.astype(float) / np.repeat(
        np.maximum.reduceat(abs(values), offsets[:-1]), dims
    )
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), dims),
        offsets,
    )


def _build_lsh_buckets(
    points: DataFrame, settings: NNDescentConfig, tables: range
) -> DataFrame:
    """Bucket points using enough LSH bits to reach the target size, and split oversized buckets."""
    required_planes = ceil(log2(count("*") / settings.bucket_size) + 0.5)
    num_planes = (
        when(count("*") > settings.bucket_size, required_planes)
        .otherwise(0)
        .cast("int")
    )
    with_planes = lookup_join(
        points,
        stage(points.groupBy(*VECTOR_SPACE_KEY).agg(num_planes.alias("planes"))),
        VECTOR_SPACE_KEY,
    )

    @arrow_udf("array<long>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        return _lsh_signatures(embeddings, tables)

    hashed = with_planes.select(
        "*", posexplode(compute_signatures("embedding")).alias("table", "sides")
    )
    hashed = hashed.withColumn("bucket", expr("sides % shiftleft(1L, planes)"))
    member = struct(
        "node",
        "embedding",
        lit(_NO_SCORE_FLOOR).alias("floor"),
        array("node").alias("known"),
    )
    salt = xxhash64("node", col("table") + tables.start)
    return build_tiles(
        hashed,
        [*VECTOR_SPACE_KEY, "table", "bucket"],
        member,
        salt,
        settings.bucket_size,
    )


def _build_neighbourhoods(
    points: DataFrame, graph: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Group each node (the ``hub``) with its neighbours and top-scoring reverse neighbours."""
    edges = graph.filter("NOT saturated")
    reverse_edges = top_n_per_group(
        edges, ["neighbour"], [desc("merit"), "node"], settings.neighbours
    )
    members = [
        edges.selectExpr("node AS hub", "neighbour AS node"),
        reverse_edges.selectExpr("neighbour AS hub", "node"),
        points.selectExpr("node AS hub", "node"),
    ]
    neighbour_lists = graph.groupBy("node").agg(
        F.min("floor").alias("floor"), collect_list("neighbour").alias("known")
    )
    node_states = points.select("node", "embedding").join(neighbour_lists, "node")
    neighbour_ids = graph.selectExpr("neighbour AS node")
    grouped = lookup_join(
        union_by_name(members).distinct(), node_states, "node", profile=neighbour_ids
    ).groupBy("hub")
    return grouped.agg(collect_list(struct(*node_states.columns)).alias("members"))


def _generate_candidates(
    groups: DataFrame, settings: NNDescentConfig, best: int
) -> DataFrame:
    candidate_fn = partial(_candidate_batches, settings=settings, best=best)
    return groups.select("members").mapInArrow(
        candidate_fn, "node long, neighbour long, merit double"
    )


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, settings: NNDescentConfig
) -> tuple[DataFrame, bool]:
    """Merge candidates into the graph and return the new graph and whether it has converged.

    Each node keeps its top-scoring neighbours. Its list capacity doubles until it exceeds the
    node's link count or reaches ``max_neighbours``.
    """
    candidates = candidates.withColumn("fresh", lit(True))
    if graph is not None:
        candidates = candidates.unionByName(
            graph.withColumn("fresh", lit(False)).select(*candidates.columns)
        )
    candidates = candidates.groupBy("node", "neighbour").agg(
        F.max("merit").alias("merit"), every("fresh").alias("fresh")
    )
    ranked = top_n_per_group(
        candidates, ["node"], [desc("merit"), "neighbour"], settings.max_neighbours
    )

    node_window = Window.partitionBy("node")
    ranked = ranked.withColumn("is_link", col("merit") >= LINK_SCORE)
    ranked = ranked.withColumn("links", count_if("is_link").over(node_window))
    doublings = ceil(log2(floor(col("links") / settings.neighbours) + 1))
    capacity = least(settings.neighbours * 2**doublings, lit(settings.max_neighbours))
    cutoff_score = F.max(when(col("place") == capacity, col("merit"))).over(node_window)
    edges = ranked.filter(col("place") <= capacity).select(
        *("node", "neighbour", "merit", "is_link", "fresh"),
        least(coalesce(cutoff_score, lit(_NO_SCORE_FLOOR)), lit(LINK_SCORE)).alias(
            "floor"
        ),
        (col("links") >= settings.max_neighbours).alias("saturated"),
    )
    with freeing_shuffles(edges.sparkSession):
        result = materialize_measuring(edges, has_converged(settings))
    if graph is not None:
        release(graph)
    return result


def _lsh_signatures(embeddings: pa.Array, tables: range) -> pa.Array:
    """Return an LSH signature for each vector and table, with one sign bit per hyperplane."""
    values, offsets = normalize_embeddings(embeddings)
    signatures = np.zeros((len(embeddings), len(tables)), np.int64)
    for dims in np.unique(np.diff(offsets)):
        rows = np.flatnonzero(np.diff(offsets) == dims)
        vectors = values[offsets[rows, None] + np.arange(dims)]
        for index, table in enumerate(tables):
            planes = np.random.default_rng(table).standard_normal(
                (dims, _NUM_HYPERPLANES)
            )
            signatures[rows, index] = (vectors @ planes > 0) @ (
                1 << np.arange(_NUM_HYPERPLANES)
            )
    return pa.ListArray.from_arrays(
        np.arange(len(signatures) + 1) * len(tables), signatures.ravel()
    )


def _candidate_batches(
    batches: Iterator[pa.RecordBatch], settings: NNDescentConfig, best: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in slice_by_weight(group_sizes, _MEMBER_BATCH_SIZE):
            yield _select_candidates(
                batch["members"][chunk].flatten(), group_sizes[chunk], settings, best
            )


def _select_candidates(
    members: pa.StructArray,
    group_sizes: np.ndarray,
    settings: NNDescentConfig,
    best: int,
) -> pa.RecordBatch:
    """Score all pairs within each group and return candidate edges, excluding known neighbours.

    A member's candidates are its links, up to ``max_neighbours``, and any of its top ``best``
    matches that score above its floor.
    """
    nodes = members.field("node").to_numpy()
    score_floors = members.field("floor").to_numpy()
    values, offsets = normalize_embeddings(members.field("embedding"))
    group_starts = lengths_to_offsets(group_sizes)[:-1]
    shapes = np.stack([group_sizes, np.diff(offsets)[group_starts]], axis=1)

    candidates = []
    for size, dims in np.unique(shapes, axis=0):
        rows = group_starts[(shapes == (size, dims)).all(axis=1), None] + np.arange(
            size
        )
        vectors = values[offsets[rows, None] + np.arange(dims)]
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores[:, np.arange(size), np.arange(size)] = -np.inf
        group, src, dst = np.nonzero(scores >= settings.threshold)
        pair_hashes = splitmix64(nodes[rows[group, src]]) ^ splitmix64(
            nodes[rows[group, dst]]
        )
        # Round so that the ranking does not depend on how the matrix products were batched.
        scores = scores.round(9)
        scores[group, src, dst] = LINK_SCORE + splitmix64(pair_hashes) / 2**64

        order = np.argsort(-scores, axis=2)[:, :, : settings.max_neighbours]
        scores = np.take_along_axis(scores, order, axis=2)
        is_top_match = (np.arange(order.shape[2]) < best) & (
            scores > score_floors[rows, None]
        )
        group, src, rank = np.nonzero(is_top_match | (scores >= LINK_SCORE))
        neighbours = nodes[rows[group, order[group, src, rank]]]
        candidates.append((rows[group, src], neighbours, scores[group, src, rank]))

    src_rows, neighbours, scores = map(np.concatenate, zip(*candidates))
    known_neighbours, counts = flat_lists(members.field("known"))
    known_edge_keys = known_neighbours * len(nodes) + np.repeat(
        np.arange(len(nodes)), counts
    )
    is_new = ~np.isin(
        neighbours * len(nodes) + src_rows, known_edge_keys, assume_unique=True
    )
    return pa.record_batch(
        {
            "node": nodes[src_rows[is_new]],
            "neighbour": neighbours[is_new],
            "merit": scores[is_new],
        }
    )
