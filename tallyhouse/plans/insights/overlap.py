"""Approximate audience overlap between communities, without an all-pairs comparison.

Locality-sensitive hashing (LSH) of MinHash signatures generates candidate pairs, and theta sketches
estimate their similarity. Signatures and sketches are both bounded in size regardless of audience
size, ignore duplicate users, and are partially aggregated before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from tallyhouse.model.forum import VOTES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.reports.counted import get_posts_in_known_communities
from tallyhouse.sizes import choose_num_partitions
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source

SKETCH_LG_K = 12
"""Sketches are exact up to 2**12 users. Above that, similarity has a standard error near 0.01."""

ESTIMATE_MARGIN = 0.02
"""Tolerance below the threshold, to avoid false negatives caused by estimation error."""

MINHASH_SIGNATURE_SIZE = 512
ROWS_PER_BAND = 3

EXPECTED_BANDS = 10
"""Expected number of matching bands for a pair at the threshold; determines the band count."""

BUCKET_CHUNK_SIZE = 128
"""Approximate number of communities per salted chunk when self-joining an LSH bucket."""


def find_similar_communities(audiences: DataFrame, threshold: float) -> DataFrame:
    """Return community pairs whose Jaccard similarity is approximately ``threshold`` or higher.

    Args:
        audiences: ``community_id, user_id`` rows, duplicates allowed. Scanned twice.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and up to 1, unlike {threshold}."
        )
    sketch = theta_sketch_agg("user_id", SKETCH_LG_K)
    size = theta_sketch_estimate(sketch).alias("size")
    sketches = materialize(
        audiences.groupBy("community_id").agg(sketch.alias("sketch"), size)
    )

    # Pairs are tiny but expensive to score, so repartition to spread the work across all tasks.
    pairs = find_candidate_pairs(audiences, threshold)
    pairs = pairs.repartition(choose_num_partitions(pairs), *pairs.columns)
    for side in "ab":
        side_sketches = sketches.toDF(
            f"community_{side}", f"sketch_{side}", f"size_{side}"
        )
        pairs = pairs.join(side_sketches, f"community_{side}")
    intersection_expr = (
        "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)) AS common"
    )
    sizes = materialize(
        pairs.selectExpr(
            "community_a", "community_b", "size_a", "size_b", intersection_expr
        )
    )
    similarity_expr = "least(common / (size_a + size_b - common), 1D) AS similarity"
    scored_pairs = sizes.selectExpr("community_a", "community_b", similarity_expr)
    return scored_pairs.filter(col("similarity") >= threshold - ESTIMATE_MARGIN)


def approx_community_overlap(
    spark: SparkSession, source: Source, threshold: float = 0.15
) -> DataFrame:
    """Find community pairs whose voter overlap is approximately ``threshold`` or higher.

    ``similarity`` is the estimated Jaccard similarity (intersection over union) of the voter sets.
    """
    forum = Forum(spark, source)
    votes = lookup_join(
        forum[VOTES].select(*VOTES.key),
        get_posts_in_known_communities(forum),
        "post_id",
    )
    return find_similar_communities(
        materialize(votes.select("community_id", "user_id")), threshold
    )


def find_candidate_pairs(audiences: DataFrame, threshold: float) -> DataFrame:
    """Return community pairs that share an LSH bucket. Recall at the threshold is 99.9%."""
    buckets = materialize(
        _compute_lsh_buckets(
            materialize(_compute_minhash_signatures(audiences)), threshold
        )
    )
    shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
    salt_counts = materialize(
        shared_buckets.selectExpr(
            "bucket", f"ceil(count / {BUCKET_CHUNK_SIZE}) AS parts"
        )
    )
    bucket_members = lookup_join(buckets, salt_counts, "bucket")
    salt_expr = "pmod(xxhash64(community_id), parts)"
    all_salts_expr = "explode(sequence(0, parts - 1))"
    salted = bucket_members.selectExpr(
        "bucket", "community_id AS community_a", f"{salt_expr} AS part"
    )
    replicated = bucket_members.selectExpr(
        "bucket", "community_id AS community_b", f"{all_salts_expr} AS part"
    )
    pairs = salted.join(replicated, ["bucket", "part"]).filter(
        "community_a < community_b"
    )
    return pairs.select("community_a", "community_b").distinct()


def _compute_minhash_signatures(audiences: DataFrame) -> DataFrame:
    """Return each community's MinHash ``signature`` and its non-empty slot count (``filled``).

    One-permutation hashing keeps the minimum user hash per slot. Empty slots are densified from
    non-empty ones, in a per-slot order shared by all communities (Shrivastava, 2017).
    """
    user_hash = xxhash64("user_id")
    source_slot = pmod(user_hash, lit(MINHASH_SIGNATURE_SIZE)).alias("home")
    by_slot = audiences.groupBy("community_id", source_slot)
    min_hashes = by_slot.agg(F.min(user_hash).alias("member"))
    slot_candidates = min_hashes.repartition(
        choose_num_partitions(audiences), "community_id"
    ).selectExpr("*", f"explode(sequence(0L, {MINHASH_SIGNATURE_SIZE - 1}L)) AS slot")
    fill_priority = expr(
        "if(slot = home, -1, shiftrightunsigned(xxhash64(slot, home), 1))"
    )
    slots = slot_candidates.groupBy("community_id", "slot").agg(
        min_by("member", fill_priority).alias("member"), count("*").alias("filled")
    )
    sorted_slots = sort_array(collect_list(struct("slot", "member")))
    return slots.groupBy("community_id", "filled").agg(
        sorted_slots["member"].alias("signature")
    )


def _compute_lsh_buckets(signatures: DataFrame, threshold: float) -> DataFrame:
    """Hash each band of ``ROWS_PER_BAND`` pseudo-randomly chosen slots into a ``bucket``.

    A band whose slots all hold the same hash indicates only one shared voter. That is not enough
    for audiences larger than 1 / threshold to be similar, so such bands are dropped for them.
    """
    num_bands = math.ceil(EXPECTED_BANDS / threshold**ROWS_PER_BAND)
    slots = (
        f"pmod(hash(band, {row}), {MINHASH_SIGNATURE_SIZE})"
        for row in range(ROWS_PER_BAND)
    )
    min_hashes = [expr(f"signature[{slot}]") for slot in slots]
    is_informative = (least(*min_hashes) < greatest(*min_hashes)) | (
        col("filled") * threshold <= 1
    )
    bands = signatures.selectExpr(
        "*", f"explode(sequence(1, {num_bands})) AS band"
    ).filter(is_informative)
    return bands.select("community_id", xxhash64("band", *min_hashes).alias("bucket"))
