"""Text scoring with an unpruned n-gram language model trained on the whole corpus.

The model is about as large as the corpus, so it is never broadcast or loaded in full:

1. Texts are split into blocks of a few megabytes and staged as token ids.
2. For each n-gram length, a block sends the hashes of its distinct n-grams, with their training
   counts, to the shards that own those hashes. Each shard sums the counts and returns the totals.
3. Each block uses the totals to build and traverse the part of the backoff automaton that is
   reachable from its texts.

N-grams are deduplicated within each block, and :mod:`ngram_totals` merges requests from many
blocks, so frequent words do not become hot keys. N-grams are identified by 64-bit hashes.

The totals can also be persisted to score other texts later. They are then sent to the shards as
the counts of one additional block, which needs no reply.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from xxhash import xxh64_intdigest

from tallyhouse.functions.values import total
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    splitmix64,
    split_text_batches,
    decompress_ints,
)
from tallyhouse.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGrams,
    SmoothingConfig,
    extract_ngrams,
)
from tallyhouse.llm.frames import group_round_robin, stage
from tallyhouse.llm.ngram_totals import (
    FAN_OUT,
    REQUESTS_SCHEMA,
    STORED_BLOCK_ID,
    ShardRoute,
    aggregate_totals,
    lookup_totals,
)
from tallyhouse.llm.words import WHITESPACE_SPLITTER
from tallyhouse.operators.sets import union_by_name
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import release

BLOCK_BYTES = 2**22

SHARD_TOKENS = 2**21
"""Maximum number of corpus tokens per shard, which bounds each shard's memory usage."""

_BLOCKS_SCHEMA = """part long, place long, n_tokens long, n_training long, tokens binary,
    word_hashes binary, doc_ids array<long>, in_training array<boolean>"""
_SCORES_SCHEMA = """doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long,
    unigram_score double, score double"""


def write_ngram_counts(
    documents: DataFrame,
    path: str,
    order: int = SmoothingConfig.order,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> None:
    """Count n-grams up to ``order`` over all full texts and write them to a new directory ``path``.

    :func:`score_texts` can use the Parquet table as a model, with any smoothing up to that order.
    Counts are additive, so the union of several tables is the model of their combined texts.
    """
    staged = _stage_token_blocks(documents, lit(True), block_bytes)
    blocks = _assign_block_ids(staged)
    route = _plan_route(blocks, blocks.agg(total("n_tokens")).first()[0], fan_out)
    lengths = range(1, order + 1)
    counts = [
        stage(aggregate_totals(_build_requests(blocks, length, route), route))
        for length in lengths
    ]
    _union_by_length(counts).write.parquet(path)
    release(staged, *counts)


def score_texts(
    documents: DataFrame,
    training: Column | None = None,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
    counts: DataFrame | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Texts are lowercased, split on whitespace, and terminated with an end token. To score against a
    reference corpus, pass the output of :func:`write_ngram_counts` as ``counts``; it is treated as
    additional training data. Counts of a lower order than ``smoothing`` are rejected.
    ``block_bytes`` and ``fan_out`` bound per-task memory and do not affect scores.

    Returns ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), the
    number of ``train_tokens``, the text's log10 probability under add-one smoothed unigrams
    (``unigram_score``) and under the full model (``score``), and its ``perplexity``.

    A null or empty text has only the end token. A null ``training`` is treated as false, and with
    no training data every score is 0. Each row is counted and scored separately, even if it or its
    id is duplicated or null. Other columns are ignored, and empty input produces empty output.
    """
    training = lit(False) if training is None else training
    blocks = _assign_block_ids(_stage_token_blocks(documents, training, block_bytes))
    total_tokens, train_tokens = blocks.agg(
        total("n_tokens"), total("n_training")
    ).first()
    stored_tokens = (
        0 if counts is None else _count_stored_tokens(counts, smoothing.order)
    )
    train_tokens += stored_tokens
    route = _plan_route(blocks, total_tokens + stored_tokens, fan_out)

    def lookup_totals_for_length(length: int) -> tuple[DataFrame, int]:
        stored_totals = (
            None if counts is None else counts.filter(col("length") == length)
        )
        return lookup_totals(
            _build_requests(blocks, length, route), route, stored_totals
        )

    replies, n_seen = zip(*map(lookup_totals_for_length, range(1, smoothing.order + 1)))
    root_mass = train_tokens + n_seen[0] + 1

    def score_group(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, train_tokens, root_mass, smoothing)

    block_replies = _union_by_length(replies).filter(col("block") != STORED_BLOCK_ID)
    cogrouped = group_round_robin(blocks, "block").cogroup(
        group_round_robin(block_replies, "block")
    )
    scores = cogrouped.applyInArrow(score_group, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def _stage_token_blocks(
    documents: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize the texts and stage them as blocks keyed by ``part`` and ``place``."""
    texts = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        coalesce(training, lit(False)).alias("in_training"),
    )
    return stage(
        texts.mapInArrow(partial(_tokenize, block_bytes=block_bytes), _BLOCKS_SCHEMA)
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign ``block`` ids round-robin across partitions, which keeps them nearly contiguous."""
    n_partitions = blocks.agg(F.max("part") + 1).first()[0] or 0
    return blocks.withColumn("block", col("place") * n_partitions + col("part"))


def _plan_route(blocks: DataFrame, n_tokens: int, fan_out: int) -> ShardRoute:
    n_shards = max(
        -(-n_tokens // SHARD_TOKENS), get_shuffle_partitions(blocks.sparkSession)
    )
    return ShardRoute.to(n_shards, fan_out)


def _union_by_length(tables: Sequence[DataFrame]) -> DataFrame:
    """Union one table per n-gram ``length``, starting at 1, and record the maximum as ``order``."""
    labelled = (
        df.withColumn("length", lit(length)) for length, df in enumerate(tables, 1)
    )
    return union_by_name(labelled).withColumn("order", lit(len(tables)))


def _count_stored_tokens(counts: DataFrame, order: int) -> int:
    unigrams = counts.filter("length = 1")
    n_tokens, stored_order = unigrams.agg(total("occurrences"), F.min("order")).first()
    if n_tokens and stored_order < order:
        raise ValueError(
            f"The stored counts have order {stored_order}, which is below {order}."
        )
    return n_tokens


def _build_requests(blocks: DataFrame, length: int, route: ShardRoute) -> DataFrame:
    return blocks.mapInArrow(
        partial(_emit_requests, length=length, route=route), REQUESTS_SCHEMA
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(split_text_batches(batches, block_bytes)):
        words = WHITESPACE_SPLITTER.split(block["text"])
        vocabulary, word_ids = words.numbered()
        tokens = np.insert(word_ids + 1, np.cumsum(words.counts), END_TOKEN)
        hashes = np.fromiter(
            map(xxh64_intdigest, [b"", *vocabulary.to_pylist()]), np.uint64
        )
        in_training = block["in_training"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "place": [block_index],
                "n_tokens": [len(tokens)],
                "n_training": [(words.counts + 1) @ in_training],
                "tokens": [compress_ints(tokens)],
                "word_hashes": [compress_ints(hashes)],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "in_training": pa.ListArray.from_arrays(
                    [0, len(block)], block["in_training"]
                ),
            }
        )


def _emit_requests(
    batches: Iterator[pa.RecordBatch], length: int, route: ShardRoute
) -> Iterator[pa.RecordBatch]:
    """Yield shard requests with each block's n-grams of one length and their training counts."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        tokens = decompress_ints(block["tokens"])
        levels = extract_ngrams(tokens, length)
        hashes = _hash_ngrams(levels, decompress_ints(block["word_hashes"]))[-1]
        in_training = np.repeat(block["in_training"], _text_lengths(tokens))
        counts = np.bincount(levels[-1].at[in_training] + 1, minlength=len(hashes) + 1)[
            1:
        ]

        sort_indices = np.argsort(hashes)
        yield route.requests(block["block"], hashes[sort_indices], counts[sort_indices])


def _score_block(
    block_table: pa.Table,
    replies: pa.Table,
    train_tokens: int,
    root_mass: int,
    smoothing: SmoothingConfig,
) -> pa.Table:
    (block,) = block_table.to_pylist()
    tokens = decompress_ints(block["tokens"])
    levels = extract_ngrams(tokens, smoothing.order)

    replies = replies.sort_by([("length", "ascending"), ("shard", "ascending")])
    totals = np.concatenate(
        [decompress_ints(blob.as_py()) for blob in replies["totals"]]
    )
    counts = np.split(
        totals, lengths_to_offsets([len(level.words) for level in levels])[1:-1]
    )
    for level_counts, hashes in zip(
        counts, _hash_ngrams(levels, decompress_ints(block["word_hashes"]))
    ):
        level_counts[np.argsort(hashes)] = level_counts.copy()

    automaton = BackoffAutomaton(levels, counts, root_mass, smoothing)
    lengths = _text_lengths(tokens)
    sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "in_training": block["in_training"],
            "n_tokens": lengths,
            "n_known": sum_per_text((counts[0] > 0).astype(np.int64)[tokens]),
            "train_tokens": np.full(len(lengths), train_tokens),
            "unigram_score": sum_per_text(
                np.log10((counts[0] + 1) / root_mass)[tokens]
            ),
            "score": sum_per_text(automaton.traverse(tokens)),
        }
    )


def _text_lengths(tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens == END_TOKEN), prepend=-1)


def _hash_ngrams(levels: list[NGrams], word_hashes: np.ndarray) -> list[np.ndarray]:
    """Return the n-gram hashes for each length. Hashes are consistent across blocks."""
    hashes = [word_hashes.view(np.uint64)]
    for level in levels[1:]:
        hashes.append(splitmix64(hashes[-1])[level.histories] + hashes[0][level.words])
    return hashes
