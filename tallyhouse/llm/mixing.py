"""Weighted source mixing using Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many full epochs as fit. The remainder
is a quality-weighted sample without replacement: each document gets an exponential random key
divided by its quality, and documents are selected in key order until the budget is met. Keys are
hash-based, so they are deterministic across reruns and task retries. Prefix sums are
range-partitioned, so no task holds an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.values import total
from tallyhouse.llm.frames import document_key, deduplicate_by_key, repeat_rows, stage
from tallyhouse.llm.words import WHITESPACE_SPLITTER
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids, with_running_total
from tallyhouse.sources.scratch import release

MIN_QUALITY = 1e-6
"""Quality floor. Replaces lower, null and NaN values, so those documents are sampled last."""


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a mixture.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence
            assigned round-robin to the sources in code point order, with the null source last.
        budget: Total words to sample, as a multiple of the corpus word count.
        max_epochs: Cap on each source's contribution, as a multiple of its word count. Any excess
            budget is redistributed to the other sources by weight.
        seed: Seed for the random sampling keys.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters, whitespace, commas or periods."""
    return 1 - try_divide(
        regexp_count(text, lit(r"[^a-z\s.,\p{L}\p{M}]")), length(text)
    )


def plan_mix(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Compute each row's sample count, weighted by ``quality`` (default: :func:`prose_ratio`).

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    sampled word count ``taken``, ``source`` and the number of ``copies``. Documents are never
    split, so a source deviates from its target by at most half a document.

    A null source is treated as a separate source. A text that is null or has no words has size 0
    and is never sampled. Key ties are broken by ``doc_id``, which may be null. Each duplicate row
    is counted and returned. Other columns are ignored, and empty input produces empty output.
    """
    allocations = repeat_rows(_allocate_epochs(documents, mixture, quality), "n_rows")
    copies = col("epochs") + (col("repeat") < col("extra")).cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    size_cols = ("size", "source_size", "target")
    return allocations.select(
        "key.doc_id", *size_cols, sampled_words, "origin.source", copies.alias("copies")
    )


def mix_documents(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Return the mixed dataset, with all columns and each row repeated per :func:`plan_mix`.

    Rows with the same ``doc_id``, ``text`` and ``source`` are treated as copies of one such row.
    """
    copy_counts = _allocate_epochs(documents, mixture, quality).select(
        struct("key", "origin").alias("key"),
        expr("epochs * n_rows + extra").alias("copies"),
    )
    deduplicated = deduplicate_by_key(
        documents, struct(document_key().alias("key"), _source_join_key())
    )
    return repeat_rows(deduplicated.join(copy_counts, "key"), "copies").select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _allocate_epochs(
    documents: DataFrame, mixture: MixtureConfig, quality: Column | None
) -> DataFrame:
    """Compute the full ``epochs`` and ``extra`` copies for each group of ``n_rows`` equal rows."""
    text = col("text").cast("string")
    quality = (prose_ratio(text) if quality is None else quality).cast("double")
    doc_stats = documents.select(
        document_key().alias("key"),
        _source_join_key(),
        WHITESPACE_SPLITTER.count(text).alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)).alias("quality"),
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(str(mixture.seed)), "key"), 12)
    sampling_key = -log((hash_bits + 0.5) / 2**52) / F.max("quality")
    candidates = doc_stats.groupBy("key", "origin", "size")
    candidates = stage(
        candidates.agg(count("*").alias("n_rows"), sampling_key.alias("draw"))
    )

    n_words = col("size") * col("n_rows")
    sources = stage(
        candidates.groupBy("origin").agg(F.sum(n_words).alias("source_size"))
    )
    targets = _with_targets(stage(_with_weights(sources, mixture.weights)), mixture)

    sort_cols = ["draw", "doc_id", "text_hash"]
    flattened = candidates.select("*", "key.*", "origin.*")
    running_totals = with_running_total(
        flattened, "so_far", n_words, sort_cols, within=["source"]
    )
    epochs = floor(try_divide("target", "source_size"))
    remaining_budget = (
        col("target") - epochs * col("source_size") - (col("so_far") - n_words)
    )
    extra_copies = least(
        greatest(floor(try_divide(remaining_budget, "size") + 0.5), lit(0)), "n_rows"
    )
    has_words = col("size") > 0
    allocations = lookup_join(
        running_totals, targets, "origin", profile=candidates
    ).select(
        *("key", "origin", "size", "n_rows", "source_size", "target"),
        when(has_words, epochs).otherwise(0).alias("epochs"),
        when(has_words, extra_copies).otherwise(0).alias("extra"),
    )
    allocations = stage(allocations)
    release(candidates, sources)
    return allocations


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    name = col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(name.eqNullSafe(source), float(weights[source])) for source in weights
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    sources = sources.withColumns({"unnamed": name.isNull(), "name": name})
    ranked = assign_sequential_ids(sources, "rank", ["unnamed", "name"], start=0)
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute word targets by water-filling, redistributing excess budget to uncapped sources."""
    cap = col("source_size") * float(mixture.max_epochs)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            total("source_size") * mixture.budget - total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(cap, weight * words_per_weight).alias("target")
            return sources.select("origin", "source_size", target)
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
