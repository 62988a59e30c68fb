"""Test that multi-tier aggregation preserves totals and bounds group size under key skew."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import ngram_totals
from tallyhouse.llm.arrays import splitmix64, decompress_ints
from tallyhouse.llm.ngram_totals import (
    FAN_OUT,
    ShardRoute,
    aggregate_totals,
    lookup_totals,
)


@pytest.mark.parametrize(
    "shards, tiers", [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (10**7, 3)]
)
def test_requests_per_block_are_bounded_by_fan_out(shards, tiers):
    route = ShardRoute.to(shards)
    hashes = np.sort(splitmix64(np.arange(50_000)))
    assert (
        len(route.requests(0, hashes, np.ones(len(hashes), int)))
        <= route.fan
        <= FAN_OUT
    )
    for _ in range(tiers - 1):
        assert route.span > 1
        route = route.onward()
    assert route.span == 1


def test_three_tier_aggregation_is_exact_with_bounded_group_size(spark, monkeypatch):
    rng = np.random.default_rng(0)
    route = ShardRoute.to(25, fan_out=3)
    original_tally = ngram_totals._tally
    hashed_texts = [splitmix64(rng.zipf(1.3, 400)) for _ in range(27)]
    blocks = [
        np.unique(word_hashes, return_counts=True) for word_hashes in hashed_texts
    ]
    expected = Counter(np.concatenate(hashed_texts).tolist())

    def tally_with_size_limit(requests):
        if len(requests) > 3:
            raise MemoryError("A group has more requests than the fan-out.")
        return original_tally(requests)

    monkeypatch.setattr(ngram_totals, "_tally", tally_with_size_limit)
    batches = [
        route.requests(block_id, *block) for block_id, block in enumerate(blocks)
    ]
    requests_df = spark.createDataFrame(pa.Table.from_batches(batches))
    responses_df, distinct_count = lookup_totals(requests_df, route)
    actual = np.concatenate(
        [
            decompress_ints(row.totals)
            for row in responses_df.sort("block", "shard").collect()
        ]
    )
    assert actual.tolist() == [
        expected[ngram] for hashes, _ in blocks for ngram in hashes.tolist()
    ]
    assert distinct_count == len(expected)

    rows = aggregate_totals(requests_df, route).collect()
    shard_counts = (
        zip(
            decompress_ints(row.hashes).view(np.uint64).tolist(),
            decompress_ints(row.counts),
        )
        for row in rows
    )
    assert sorted(pair for pairs in shard_counts for pair in pairs) == sorted(
        expected.items()
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="two receivers"):
        ShardRoute.to(5, fan_out=1)
