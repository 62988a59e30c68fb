"""SimHash near-duplicate detection using single-bit wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Masking that bit gives a shared variant that serves as an
equi-join key. The segments stay long, so the join produces few false positives.

Each step operates on distinct values: documents are deduplicated into fingerprints, and those into
segment values, so at most two values share a variant. Fingerprints with matching segment values are
verified in tiles of bounded size, which emit a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    flat_lists,
    slice_by_weight,
    expand_indices,
    split_text_batches,
)
from tallyhouse.llm.frames import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    deduplicate_by_key,
    stage,
    build_tiles,
)
from tallyhouse.llm.words import WHITESPACE_SPLITTER
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

TILE_SIZE = 512
"""Approximate number of fingerprints with the same segment value per verification tile."""

_BLOCK_BYTES = 2**20
_COMPARISON_BATCH_SIZE = 2**20


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    For each input row, returns ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` (the group's
    smallest id), the document's ``key``, and ``kept`` (true for the document with that id).

    A text shorter than ``shingle_words`` is treated as one shingle. A text that is null or has no
    words gets fingerprint 0 and is matched like any other. Rows that share an id are grouped by
    their own texts, and duplicate rows get identical results. Null ids sort last, so
    ``component_id`` is null only if every id in the group is. Other columns are ignored, and empty
    input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = stage(
        select_keyed_texts(documents).mapInArrow(
            fingerprint_fn, f"key {KEY_TYPE}, node long"
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes = stage(fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")))

    edges = link_fingerprints(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    # Avoid broadcast joins: these tables have a row for nearly every document.
    components = stage(
        nodes.join(connected_components(nodes, edges).hint("merge"), "node")
    )
    representatives = components.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = stage(
        lookup_join(
            components, representatives, "component", may_broadcast=False
        ).select("node", "leader")
    )
    release(nodes, edges, components)
    return lookup_join(fingerprints, assignments, "node", may_broadcast=False).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "key",
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, preserving all columns."""
    representative_keys = (
        simhash_groups(documents, shingle_words, max_distance)
        .filter("kept")
        .select("key")
    )
    deduplicated = deduplicate_by_key(documents, document_key())
    return deduplicated.join(representative_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect near-duplicates among distinct fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance`` bits would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance between 64-bit fingerprints is from 0 to 63.")
    num_segments = max_distance // 2 + 1
    masks = [
        _bit_mask(64 * i // num_segments, 64 * (i + 1) // num_segments)
        for i in range(num_segments)
    ]
    segments = fingerprints.select(
        "fingerprint", explode(lit(np.array(masks))).alias("mask")
    )
    segments = segments.withColumn("value", expr("fingerprint & mask"))
    member = col("fingerprint")
    tiles = stage(
        build_tiles(segments, ["mask", "value"], member, xxhash64(member), tile_size)
    )

    collisions = tiles.filter("n_tiles > 1 OR size(members) > 1")
    exact_matches = collisions.selectExpr("mask", "value", "value AS other").distinct()
    segment_matches = stage(
        _join_one_bit_neighbours(tiles.select("mask", "value").distinct()).unionByName(
            exact_matches
        )
    )

    # Include the tile number in the key to spread a skewed value's tile pairs across tasks.
    # Never broadcast tiles: size estimates ignore array lengths and their exploded copies.
    tile_counts = tiles.selectExpr("mask", "value AS other", "n_tiles").distinct()
    left_tiles = segment_matches.join(tile_counts, ["mask", "other"])
    left_tiles = left_tiles.join(tiles.drop("n_tiles").hint("merge"), ["mask", "value"])
    left_tiles = left_tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "value", "other", "tile"
    )
    left_tiles = left_tiles.withColumn(
        "other_tile", expr("explode(sequence(if(value = other, tile, 0), n_tiles - 1))")
    )
    right_tiles = tiles.selectExpr(
        "mask", "value AS other", "tile AS other_tile", "members AS others"
    )
    tile_pairs = left_tiles.join(
        right_tiles.hint("merge"), ["mask", "other", "other_tile"]
    )
    tile_pairs = tile_pairs.select("members", "others")
    verify_fn = partial(_verify_candidates, max_distance=max_distance)
    edges = stage(tile_pairs.mapInArrow(verify_fn, "src long, dst long"))
    release(tiles, segment_matches)
    return edges


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash as the strict bitwise majority of its shingles' XXH64 hashes."""
    words = WHITESPACE_SPLITTER.split(texts)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    rows, positions = expand_indices(shingle_counts)
    first_words = lengths_to_offsets(words.counts)[rows] + positions
    starts = words.bounds[first_words]
    stops = words.bounds[first_words + shingle_lengths[rows]] - 1
    shingles = map(
        words.data.__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )

    # Building a histogram per byte takes 8 passes, whereas counting each bit would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            rows * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprints[:, index] = np.packbits(
            2 * (histogram @ byte_to_bits) > shingle_counts[:, None]
        )
    return fingerprints.view("<i8").ravel()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BLOCK_BYTES):
        fingerprints = compute_fingerprints(batch["text"], shingle_words)
        yield pa.record_batch({"key": batch["key"], "node": fingerprints})


def _bit_mask(low: int, high: int) -> int:
    """Return a signed 64-bit mask with the bits in ``[low, high)`` set."""
    return int.from_bytes((2**high - 2**low).to_bytes(8), signed=True)


def _join_one_bit_neighbours(segment_values: DataFrame) -> DataFrame:
    """Pair each segment ``value`` with every ``other`` that differs only by one extra set bit."""
    variants = segment_values.selectExpr(
        "mask", "value", "explode(sequence(0, 63)) AS wildcard"
    )
    variants = variants.filter("getbit(mask, wildcard) = 1").selectExpr(
        "mask",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "wildcard",
        "getbit(value, wildcard) = 1 AS is_set",
    )
    set_bit_variants = variants.filter("is_set").select("variant", "wildcard")
    # Force a sort-merge join: Spark's row estimate ignores explode and would broadcast all variants.
    matches = variants.filter("NOT is_set").join(
        set_bit_variants.hint("merge"), ["variant", "wildcard"]
    )
    other_expr = "variant | shiftleft(1L, wildcard) AS other"
    return matches.selectExpr("mask", "variant AS value", other_expr)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left_values, left_sizes), (right_values, right_sizes) = map(
            flat_lists, batch.columns
        )
        left_offsets = lengths_to_offsets(left_sizes)
        right_offsets = lengths_to_offsets(right_sizes)
        for chunk in slice_by_weight(left_sizes * right_sizes, _COMPARISON_BATCH_SIZE):
            rows, pair_indices = expand_indices(left_sizes[chunk] * right_sizes[chunk])
            rows += chunk.start
            left = left_values[left_offsets[rows] + pair_indices // right_sizes[rows]]
            right = right_values[right_offsets[rows] + pair_indices % right_sizes[rows]]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _to_star_edges(left[is_match], right[is_match])


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component to a star graph centred on its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]})
