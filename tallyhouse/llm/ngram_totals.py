"""Distributed lookup of corpus-wide n-gram counts for each block of texts.

Every n-gram hash is owned by one *shard*. A block sends a shard one *request*: compressed arrays of
its distinct hashes in that shard and their counts. The *reply* holds the totals in the same order.

With many blocks and shards, these arrays would be tiny and common words would become hot keys. So,
as in a tree aggregation, a *pool* pre-aggregates the requests of a few blocks for a range of
shards, forwards them as a single block, and routes the replies back. With enough tiers of pools,
the requests and n-grams per group stay roughly constant as the corpus grows. Totals are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from tallyhouse.functions.values import total
from tallyhouse.llm.arrays import lengths_to_offsets, compress_ints, decompress_ints
from tallyhouse.llm.frames import freeing_shuffles, group_round_robin, stage
from tallyhouse.sources.scratch import materialize_measuring, release

FAN_OUT = 1024
"""Approximate maximum number of requests that a block or pool splits its n-grams into."""

REQUESTS_SCHEMA = "shard long, block long, hashes binary, counts binary"

STORED_BLOCK_ID = -1
"""Sentinel block id used to send stored totals to the shards. Its replies are empty."""

_REPLIES_SCHEMA = "shard long, block long, totals binary"
_TOTALS_SCHEMA = "occurrences long, hashes binary, counts binary"

_NGRAMS_PER_ROW = 2**12


@dataclass(frozen=True)
class ShardRoute:
    """One tier of the aggregation tree that routes requests from blocks to ``shards``.

    Attributes:
        fan: Number of senders per pool, and of subranges that a pool splits its range into.
        span: Number of shards each receiver covers; 1 if the receivers are the shards.
    """

    shards: int
    fan: int
    span: int

    @classmethod
    def to(cls, shards: int, fan_out: int = FAN_OUT) -> ShardRoute:
        """Return the first tier of the shallowest uniform tree that ``fan_out`` allows."""
        if fan_out < 2:
            raise ValueError("Requests fan out to at least two receivers.")
        n_tiers = next(n_tiers for n_tiers in count(1) if fan_out**n_tiers >= shards)
        fan = next(fan for fan in count(1) if fan**n_tiers >= shards)
        return cls(shards, fan, fan ** (n_tiers - 1))

    def onward(self) -> ShardRoute:
        """Return the next tier."""
        return ShardRoute(self.shards, self.fan, self.span // self.fan)

    def requests(
        self, block: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition n-grams, already sorted by unsigned hash, into one request per receiver."""
        receiver_ids = (hashes // np.uint64((2**64 - 1) // self.shards)).view(
            np.int64
        ) // self.span
        starts = np.flatnonzero(np.diff(receiver_ids, prepend=-1))
        chunks = [slice(*bounds) for bounds in pairwise([*starts, len(hashes)])]
        return pa.record_batch(
            {
                "shard": receiver_ids[starts],
                "block": np.full(len(chunks), block),
                "hashes": pa.array(
                    [compress_ints(hashes[chunk]) for chunk in chunks], pa.binary()
                ),
                "counts": pa.array(
                    [compress_ints(counts[chunk]) for chunk in chunks], pa.binary()
                ),
            }
        )


def lookup_totals(
    requests: DataFrame, route: ShardRoute, stored_totals: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return a materialized reply per request, and the number of n-grams with a nonzero total.

    Args:
        route: The tier that produced the requests.
        stored_totals: Previous output of :func:`aggregate_totals` to include in the totals.
    """
    if route.span == 1:
        return _lookup_shard_totals(requests, route, stored_totals)
    requests = stage(requests)
    next_tier_replies, n_seen = lookup_totals(
        _merge_pool_requests(requests, route), route.onward(), stored_totals
    )
    pool_totals = next_tier_replies.filter(col("block") != STORED_BLOCK_ID)
    pool_totals = pool_totals.withColumn(
        "range", expr(f"shard div {route.fan}")
    ).groupBy("block", "range")
    replies = stage(
        _group_by_pool(requests, route)
        .cogroup(pool_totals)
        .applyInArrow(_build_pool_replies, _REPLIES_SCHEMA)
    )
    release(requests, next_tier_replies)
    return replies, n_seen


def aggregate_totals(requests: DataFrame, route: ShardRoute) -> DataFrame:
    """Return totals as ``hashes`` and ``counts`` arrays; ``occurrences`` sums each row's counts."""
    while route.span > 1:
        requests = _merge_pool_requests(requests, route)
        route = route.onward()
    return group_round_robin(requests, "shard").applyInArrow(
        _aggregate_shard, _TOTALS_SCHEMA
    )


def _lookup_shard_totals(
    requests: DataFrame, route: ShardRoute, stored_totals: DataFrame | None
) -> tuple[DataFrame, int]:
    if stored_totals is not None:
        to_requests = partial(_stored_totals_to_requests, route=route)
        requests = requests.union(
            stored_totals.select("hashes", "counts").mapInArrow(
                to_requests, REQUESTS_SCHEMA
            )
        )
    by_shard = group_round_robin(requests, "shard")
    replies = by_shard.applyInArrow(
        _build_shard_replies, f"{_REPLIES_SCHEMA}, n_seen long"
    )
    with freeing_shuffles(replies.sparkSession):
        return materialize_measuring(replies, total("n_seen"))


def _group_by_pool(requests: DataFrame, route: ShardRoute) -> GroupedData:
    return requests.withColumn("pool", expr(f"block div {route.fan}")).groupBy(
        "pool", "shard"
    )


def _merge_pool_requests(requests: DataFrame, route: ShardRoute) -> DataFrame:
    """Merge each pool's requests into requests for the next tier."""

    def merge_requests(pool: pa.Table) -> pa.Table:
        hashes, totals, _ = _tally(pool)
        return pa.table(
            route.onward().requests(pool["pool"][0].as_py(), hashes, totals)
        )

    return _group_by_pool(requests, route).applyInArrow(merge_requests, REQUESTS_SCHEMA)


def _stored_totals_to_requests(
    batches: Iterator[pa.RecordBatch], route: ShardRoute
) -> Iterator[pa.RecordBatch]:
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        yield route.requests(
            STORED_BLOCK_ID,
            decompress_ints(row["hashes"]).view(np.uint64),
            decompress_ints(row["counts"]),
        )


def _tally(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a group's sorted unique hashes, their totals, and each request's indices into them."""
    counts = [decompress_ints(blob.as_py()) for blob in requests["counts"]]
    hashes = np.concatenate(
        [decompress_ints(blob.as_py()) for blob in requests["hashes"]]
    )
    hashes, inverse = np.unique(hashes.view(np.uint64), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    return (
        hashes,
        totals,
        np.split(inverse, lengths_to_offsets([len(chunk) for chunk in counts])[1:-1]),
    )


def _build_replies(
    requests: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    lookups = zip(requests["block"].to_pylist(), request_indices)
    payloads = [
        b"" if block == STORED_BLOCK_ID else compress_ints(totals[indices])
        for block, indices in lookups
    ]
    return pa.table(
        {"shard": requests["shard"], "block": requests["block"], "totals": payloads}
    )


def _build_shard_replies(requests: pa.Table) -> pa.Table:
    """Build one shard's replies. The first also holds its number of n-grams with nonzero totals."""
    _, totals, request_indices = _tally(requests)
    n_seen = np.count_nonzero(totals) * (np.arange(len(requests)) == 0)
    return _build_replies(requests, totals, request_indices).append_column(
        "n_seen", [n_seen]
    )


def _build_pool_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Build one pool's replies from the totals returned by the next tier."""
    _, _, request_indices = _tally(requests)
    totals = [
        decompress_ints(blob.as_py()) for blob in answers.sort_by("shard")["totals"]
    ]
    return _build_replies(requests, np.concatenate(totals), request_indices)


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    """Return one shard's totals, chunked into rows small enough to read thousands per batch."""
    hashes, totals, _ = _tally(requests)
    chunks = [
        slice(start, start + _NGRAMS_PER_ROW)
        for start in range(0, len(hashes), _NGRAMS_PER_ROW)
    ]
    return pa.table(
        {
            "occurrences": [totals[chunk].sum() for chunk in chunks],
            "hashes": [compress_ints(hashes[chunk]) for chunk in chunks],
            "counts": [compress_ints(totals[chunk]) for chunk in chunks],
        }
    )
