"""Compute exact similarity link counts in dense vector groups without materializing the pairs.

Angular distance obeys the triangle inequality, so each point's angle to its group's centroid prunes
many comparisons. Points within half the maximum link angle of the centroid (the *core*) form a
clique and only need counting, so a group of near-duplicates takes linear time. The other points are
bucketed into *rings* one link angle wide and compared in tiles with their own and adjacent rings.

An outside point can link into a group only if it is within one link angle of the group's radius.
These *boundary candidates* are compared with the group's rings and with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    floor,
    greatest,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import sum_measures
from tallyhouse.llm.frames import stage, build_tiles
from tallyhouse.llm.nn_descent import VECTOR_SPACE_KEY, normalize_embeddings
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import release

TILE_SIZE = 512

CENTROID_SAMPLE_SIZE = 64
"""Maximum number of points averaged per centroid. Affects performance only, not the counts."""

# Tolerance in radians. Well above rounding error, so pairs at the threshold are always compared.
_MARGIN = 1e-6
_CORE_RING = 0
_COUNTS_SCHEMA = "node long, partners long, linked_rows long"
_CROSS_LINKS_SCHEMA = f"{_COUNTS_SCHEMA}, src long, dst long"
_ADJACENT_RINGS_EXPR = (
    "explode(sequence(if(ring > 2, ring - 1, 0), greatest(ring, 1) + 1))"
)
_RING_KEY = ["host", "ring"]


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count ``partners`` and ``linked_rows`` for each ``node`` within its ``component``.

    Each member represents ``copies`` rows and must have a finite, non-zero ``embedding``. The
    result is staged.
    """
    bucketed = _with_rings(
        members.select("component", "node", "embedding", "copies"), threshold
    )
    core = bucketed.filter(col("ring") == _CORE_RING).select(
        "component", "node", "copies"
    )
    core_sizes = core.groupBy("component").agg(
        count("*").alias("n"), F.sum("copies").alias("rows")
    )
    core_counts = lookup_join(core, core_sizes, "component")
    core_counts = core_counts.selectExpr(
        "node", "n - 1 AS partners", "rows - copies AS linked_rows"
    )

    member = struct("node", "embedding", "copies")
    tiled = stage(
        build_tiles(
            bucketed, ["component", "ring"], member, xxhash64("node"), TILE_SIZE
        )
    )
    compare_fn = partial(_compare_tiles, threshold=threshold)
    ring_counts = _tile_pairs(tiled).mapInArrow(compare_fn, _COUNTS_SCHEMA)
    counts = (
        core_counts.unionByName(ring_counts)
        .groupBy("node")
        .agg(*sum_measures("partners", "linked_rows"))
    )
    counts = stage(counts)
    release(bucketed, tiled)
    return counts


def find_boundary_links(
    points: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Find all links that leave a ``dense`` ``component`` or connect its boundary candidates.

    ``points`` must contain all points, both dense and non-dense. Returns two staged DataFrames.
    The first holds cross-component ``partners`` and ``linked_rows`` counts, in one or more rows per
    ``node`` of component ``src``; its ``(src, dst)`` edges connect all components joined by these
    links. The second lists links between non-dense candidates as ``(src, dst)`` node pairs.
    """
    members = points.filter("dense")
    centroids = _compute_centroids(members)
    with_angles = lookup_join(members, centroids, "component").withColumn(
        "angle", _angle_to_centroid()
    )
    with_angles = stage(with_angles.drop("centre"))
    radii = with_angles.groupBy("component", *VECTOR_SPACE_KEY).agg(
        F.max("angle").alias("radius")
    )
    group_bounds = stage(radii.join(centroids, "component"))
    candidates = _replicate_to_nearby_groups(points, group_bounds, threshold)
    if candidates.isEmpty():
        release(centroids, with_angles, group_bounds, candidates)
        return _empty_dataframe(points, _CROSS_LINKS_SCHEMA), _empty_dataframe(
            points, "src long, dst long"
        )

    point_cols = ["node", "component", "embedding", "copies"]
    target_members = with_angles.withColumns(
        {"host": col("component"), "ring": _ring_index(threshold)}
    )
    target_members = lookup_join(
        target_members, candidates.select("host").distinct(), "host", "left_semi"
    )
    member_tiles, candidate_tiles, non_dense_tiles = (
        _stage_tiles(df, _RING_KEY, point_cols)
        for df in (target_members, candidates, candidates.filter("NOT dense"))
    )

    def compare_rings(
        left: DataFrame, right: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        pairs = _pair_tiles(
            left.withColumn("ring", expr(_ADJACENT_RINGS_EXPR)), right, _RING_KEY
        )
        return pairs.mapInArrow(partial(compare_fn, threshold=threshold), schema)

    cross_counts = compare_rings(
        candidate_tiles, member_tiles, _count_cross_links, _CROSS_LINKS_SCHEMA
    ).groupBy("node", "src", "dst")
    cross_counts = stage(cross_counts.agg(*sum_measures("partners", "linked_rows")))
    candidate_links = stage(
        compare_rings(
            non_dense_tiles, non_dense_tiles, _list_links, "src long, dst long"
        ).distinct()
    )
    release(
        centroids,
        with_angles,
        group_bounds,
        candidates,
        member_tiles,
        candidate_tiles,
        non_dense_tiles,
    )
    return cross_counts, candidate_links


def link_matrix(
    points: pa.RecordBatch, others: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return the boolean adjacency matrix between two batches in the same vector space."""
    not_self = points["node"].to_numpy()[:, None] != others["node"].to_numpy()
    return (
        _cosine_similarities(points["embedding"], others["embedding"]) >= threshold
    ) & not_self


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> np.ndarray:
    left, right = (
        normalize_embeddings(side)[0].reshape(len(side), -1)
        for side in (vectors, others)
    )
    return left @ right.T


def _max_link_angle(threshold: float) -> float:
    return math.acos(max(threshold, -1))


def _angle_to_centroid() -> Column:
    @arrow_udf("double")
    def angle_udf(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        (values, offsets), (centroid_values, _) = normalize_embeddings(
            embeddings
        ), normalize_embeddings(centroids)
        return pa.array(
            np.arccos(
                np.add.reduceat(values * centroid_values, offsets[:-1]).clip(-1, 1)
            )
        )

    return angle_udf("embedding", "centre")


def _ring_index(threshold: float) -> Column:
    """Bucket the ``angle`` to the centroid into rings from 1; the core, inside ring 1, gets 0."""
    angle = col("angle")
    max_angle = _max_link_angle(threshold)
    ring = 1 + floor(angle / (max_angle + _MARGIN))
    return when(angle < max_angle / 2 - _MARGIN, _CORE_RING).otherwise(ring)


def _with_rings(members: DataFrame, threshold: float) -> DataFrame:
    centroids = _compute_centroids(members)
    with_angles = lookup_join(members, centroids, "component").withColumn(
        "angle", _angle_to_centroid()
    )
    bucketed = stage(
        with_angles.withColumn("ring", _ring_index(threshold)).drop("centre", "angle")
    )
    release(centroids)
    return bucketed


def _compute_centroids(members: DataFrame) -> DataFrame:
    buckets = members.groupBy(
        "component", (col("node") % CENTROID_SAMPLE_SIZE).alias("slot")
    )
    samples = buckets.agg(min_by("embedding", "node").alias("embedding")).groupBy(
        "component"
    )
    return stage(
        samples.applyInArrow(_compute_centroid, "component long, centre array<double>")
    )


def _compute_centroid(points: pa.Table) -> pa.Table:
    """Return the mean of the unit vectors, falling back to the first one if the mean is zero."""
    unit_vectors = normalize_embeddings(points["embedding"])[0].reshape(len(points), -1)
    mean = unit_vectors.mean(axis=0)
    centroid = mean if mean.any() else unit_vectors[0]
    return pa.table({"component": points["component"][:1], "centre": [centroid]})


def _tile_pairs(tiled: DataFrame) -> DataFrame:
    """Self-join tiles on same or adjacent rings as ``(members, others)``, skipping core-core pairs."""
    tile_key = ["component", "ring", "tile"]
    adjacent_expr = f"{_ADJACENT_RINGS_EXPR} AS other_ring"
    probes = tiled.selectExpr(*tile_key, adjacent_expr).filter(
        greatest("ring", "other_ring") != _CORE_RING
    )
    tile_counts = tiled.selectExpr(
        "component", "ring AS other_ring", "n_tiles"
    ).distinct()
    probes = lookup_join(probes, tile_counts, ["component", "other_ring"]).join(
        tiled.drop("n_tiles"), tile_key
    )
    probes = probes.withColumn("other_tile", expr("explode(sequence(0, n_tiles - 1))"))
    other_tiles = tiled.withColumnsRenamed(
        {"ring": "other_ring", "tile": "other_tile", "members": "others"}
    )
    pairs = probes.join(other_tiles, ["component", "other_ring", "other_tile"])
    return pairs.select("members", "others")


def _replicate_to_nearby_groups(
    points: DataFrame, group_bounds: DataFrame, threshold: float
) -> DataFrame:
    """Stage one copy of each point per ``host`` group in range, with its ``ring`` in that group."""
    group_tiles = _stage_tiles(
        group_bounds, VECTOR_SPACE_KEY, ["component", "centre", "radius"]
    )
    eligible_points = lookup_join(
        points,
        group_bounds.select(*VECTOR_SPACE_KEY).distinct(),
        VECTOR_SPACE_KEY,
        "left_semi",
    )
    point_tiles = _stage_tiles(
        eligible_points, VECTOR_SPACE_KEY, ["node", "component", "dense", "embedding"]
    )
    match_fn = partial(_find_boundary_candidates, threshold=threshold)
    matches = _pair_tiles(point_tiles, group_tiles, VECTOR_SPACE_KEY).mapInArrow(
        match_fn, "node long, host long, angle double"
    )
    candidates = stage(
        matches.withColumn("ring", _ring_index(threshold)).join(points, "node")
    )
    release(group_tiles, point_tiles)
    return candidates


def _stage_tiles(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Stage ``columns`` in tiles, hash-partitioned by the first column."""
    return stage(
        build_tiles(df, group_cols, struct(*columns), xxhash64(columns[0]), TILE_SIZE)
    )


def _pair_tiles(
    tiled: DataFrame, other_tiles: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Cross join two sets of tiles within each group, returning ``(members, others)`` pairs."""
    tile_key = [*group_cols, "tile"]
    tile_counts = other_tiles.select(*group_cols, "n_tiles").distinct()
    probes = lookup_join(
        tiled.selectExpr(*group_cols, "tile AS own_tile", "members"),
        tile_counts,
        group_cols,
    )
    probes = probes.withColumn("tile", expr("explode(sequence(0, n_tiles - 1))"))
    pairs = lookup_join(
        probes, other_tiles.selectExpr(*tile_key, "members AS others"), tile_key
    )
    return pairs.select("members", "others")


def _empty_dataframe(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema).limit(0)


def _iter_tile_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    for batch in batches:
        for pair in zip(*batch.columns):
            yield [pa.RecordBatch.from_struct_array(tile.values) for tile in pair]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for members, others in _iter_tile_pairs(batches):
        yield pa.record_batch(
            _aggregate_link_counts(
                members, others, link_matrix(members, others, threshold)
            )
        )


def _aggregate_link_counts(
    members: pa.RecordBatch, others: pa.RecordBatch, adjacency: np.ndarray
) -> dict:
    return {
        "node": members["node"],
        "partners": adjacency.sum(axis=1),
        "linked_rows": adjacency @ others["copies"].to_numpy(),
    }


def _find_boundary_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for points, group_bounds in _iter_tile_pairs(batches):
        angles = np.arccos(
            _cosine_similarities(points["embedding"], group_bounds["centre"]).clip(
                -1, 1
            )
        )
        in_range = (
            angles
            <= group_bounds["radius"].to_numpy() + _max_link_angle(threshold) + _MARGIN
        )
        src_groups = points["component"].to_numpy()[:, None]
        dst_groups = group_bounds["component"].to_numpy()
        # Compare each pair of dense groups in one direction only to avoid double-counting links.
        is_eligible = ~points["dense"].to_numpy(zero_copy_only=False)[:, None] | (
            src_groups > dst_groups
        )
        point_idx, group_idx = np.nonzero(in_range & is_eligible)
        yield pa.record_batch(
            {
                "node": points["node"].take(point_idx),
                "host": dst_groups[group_idx],
                "angle": angles[point_idx, group_idx],
            }
        )


def _count_cross_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for candidates, members in _iter_tile_pairs(batches):
        matrix = link_matrix(candidates, members, threshold)
        for src, dst, adjacency in (candidates, members, matrix), (
            members,
            candidates,
            matrix.T,
        ):
            endpoints = {
                "src": src["component"],
                "dst": dst["component"].take(adjacency.argmax(axis=1)),
            }
            yield pa.record_batch(
                _aggregate_link_counts(src, dst, adjacency) | endpoints
            ).filter(adjacency.any(axis=1))


def _list_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for members, others in _iter_tile_pairs(batches):
        src, dst = np.nonzero(link_matrix(members, others, threshold))
        yield pa.record_batch(
            {"src": members["node"].take(src), "dst": others["node"].take(dst)}
        )
