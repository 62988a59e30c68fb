"""Near-duplicate line removal using a deletion-neighborhood join.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each.
All variants with up to ``k`` deletions are hashed and joined on the hash, and the resulting
candidate pairs are verified by edit distance. Lines with the same variant and gap positions are
interchangeable as matches, so the join uses only the earliest one. This avoids generating all pairs
within a cluster of similar lines.

A line has about ``length ** k`` variants, so lines that cannot match are filtered out first:
``k`` edits leave one of a line's ``k + 1`` segments intact, and most lines share no segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import code_points, decode_texts, splitmix64
from tallyhouse.llm.frames import select_keyed_texts, stage
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import release

MAX_EDITS = 1
MIN_CHARS = 16

_VARIANT_BATCH_SIZE = 2**16
_LINE_KEY = ["key", "line_no"]


def dedup_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove every line within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    They are ordered by ``doc_id`` (nulls first), then by line number, and an earlier line counts
    even if it is itself removed. Lines shorter than ``min_chars`` are often similar by chance, so
    they match only exact duplicates. Blank lines are always kept.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, the original
    ``n_lines``, ``n_removed``, and the zero-based line numbers in ``removed_lines``.

    A null text stays null and has zero lines; a text with all lines removed becomes empty. Distinct
    texts sharing an id are ordered by hash. Rows with the same id and text count as one document
    and get identical results. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(documents)
    duplicates = _collect_line_numbers(
        find_duplicate_lines(documents, max_edits, min_chars)
    )
    joined = texts.join(duplicates, "key", "left").select(
        "key.doc_id",
        _split_lines().alias("lines"),
        coalesce("numbers", array()).alias("numbers"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "numbers"
    )
    return joined.select(
        "doc_id",
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        array_size("numbers").cast("long").alias("n_removed"),
        col("numbers").alias("removed_lines"),
    )


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the document ``key`` and ``line_no`` of each line that :func:`dedup_lines` removes."""
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "Edits can't be negative, and a line needs at least one character."
        )
    candidates = _stage_candidate_lines(
        select_keyed_texts(documents), max_edits, min_chars
    )
    first_seen = candidates.groupBy("line").agg(
        F.min(struct(*_LINE_KEY)).alias("place")
    )
    first_seen = stage(first_seen.select("line", "place.*"))

    fuzzy_keys = _find_candidate_keys(
        first_seen.filter(length("line") >= min_chars), max_edits, min_chars
    )
    fuzzy_candidates = stage(
        first_seen.join(fuzzy_keys, _LINE_KEY).select("*", "key.*")
    )
    ranked = stage(
        assign_sequential_ids(
            fuzzy_candidates, "rank", ["doc_id", "text_hash", "line_no"]
        )
    )
    near_duplicates = ranked.join(
        _find_near_duplicate_ranks(ranked, max_edits), "rank", "left_semi"
    )
    exact_duplicates = candidates.join(first_seen, _LINE_KEY, "left_anti")
    duplicates = stage(
        exact_duplicates.select(*_LINE_KEY).unionByName(
            near_duplicates.select(*_LINE_KEY)
        )
    )
    release(candidates, first_seen, fuzzy_keys, fuzzy_candidates, ranked)
    return duplicates


def _split_lines() -> Column:
    return split("text", "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r")).alias("line")


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy("key").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _stage_candidate_lines(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Stage the lines that share a segment with another; the rest are shuffled only as hashes."""
    lines = texts.select("key", posexplode(_split_lines()).alias("line_no", "line"))
    lines = lines.select(*_LINE_KEY, _trim_line(col("line"))).filter(col("line") != "")
    candidate_keys = _find_candidate_keys(lines, max_edits, min_chars)
    candidate_docs = texts.join(_collect_line_numbers(candidate_keys), "key")
    candidate_docs = candidate_docs.select(
        "key", "numbers", _split_lines().alias("lines")
    )
    line_structs = transform(
        "numbers", lambda i: struct(i.alias("line_no"), _trim_line(get("lines", i)))
    )
    candidates = stage(candidate_docs.select("key", inline(line_structs)))
    release(candidate_keys)
    return candidates


def _find_candidate_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the keys of lines that may match another line. A short line is a single segment."""
    line = col("line")
    short_line_hash = when(length(line) < min_chars, array(xxhash64(line)))
    hashes = short_line_hash.otherwise(_segment_hashes(line, max_edits))
    hashed = stage(lines.select(*_LINE_KEY, hashes.alias("pieces")))
    segments = hashed.select(*_LINE_KEY, explode("pieces").alias("piece"))
    shared_segments = stage(
        segments.groupBy("piece").count().filter("count > 1").select("piece")
    )
    keys = stage(
        lookup_join(segments, shared_segments, "piece", "left_semi")
        .select(*_LINE_KEY)
        .distinct()
    )
    release(hashed, shared_segments)
    return keys


def _segment_hashes(line: Column, max_edits: int) -> Column:
    """Hash a line's segments so that any line within ``max_edits`` shares at least one hash.

    Either some segment ``i`` of the shorter line is intact with at most ``i`` edits before it, and
    so is shifted by at most ``i`` characters, or the last segment is intact as a suffix. The
    shorter line determines the segment width, so there are two possible widths.
    """
    hashes = []
    for length_diff in {0, max_edits}:
        width = (greatest(length(line) - length_diff, lit(0)) / (max_edits + 1)).cast(
            "int"
        )
        for index in range(max_edits):
            starts = (index * width + shift + 1 for shift in range(-index, index + 1))
            hashes += [
                xxhash64(lit(index), substr(line, start, width)) for start in starts
            ]
        hashes.append(xxhash64(lit(max_edits), right(line, width)))
    return array_distinct(array(*hashes))


def _find_near_duplicate_ranks(ranked: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the ``rank`` of each within ``max_edits`` of an earlier one."""
    lines = ranked.select("rank", "line")
    repartitioned = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), "rank"
    )
    emit_variants = partial(_variant_batches, max_edits=max_edits)
    variants = stage(
        repartitioned.mapInArrow(
            emit_variants, "variant long, gaps array<long>, rank long"
        )
    )
    earliest = variants.groupBy("variant", col("gaps").alias("other_gaps"))
    earliest = earliest.agg(F.min("rank").alias("other"))

    # A gap shared by both lines is one substitution; a gap in only one line is one insertion.
    n_edits = size(array_union("gaps", "other_gaps"))
    pairs = (
        variants.join(earliest, "variant")
        .filter("other < rank")
        .filter(n_edits <= max_edits)
    )
    pairs = stage(pairs.select("rank", "other").distinct())
    release(variants)

    earlier_lines = lines.toDF("other", "earlier")
    line_pairs = lookup_join(
        pairs.join(lines, "rank"), earlier_lines, "other", profile=pairs
    )
    return line_pairs.filter(levenshtein("line", "earlier", max_edits) >= 0).select(
        "rank"
    )


def _variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_pylist(), decode_texts(batch["line"])):
            for hashes, gaps in deletion_variants(line, max_edits):
                offsets = np.arange(len(gaps) + 1, dtype=np.int32) * gaps.shape[1]
                columns = [hashes, pa.ListArray.from_arrays(offsets, gaps.ravel())]
                columns.append(np.full(len(gaps), rank))
                buffer.append(pa.record_batch(columns, ["variant", "gaps", "rank"]))
                n_rows += len(gaps)
                if n_rows >= _VARIANT_BATCH_SIZE:
                    yield pa.concat_batches(buffer)
                    buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of a line's deletion variants, each with a row of encoded gap positions.

    A hash is the sum of one pseudorandom value per (character, position) pair. Deletions shift the
    following characters, so prefix sums for each shift give any variant's hash without a rescan.
    """
    characters = code_points(line).astype(np.int64) << 32
    shifts = np.arange(max_edits + 1)
    prefix_sums = np.zeros((max_edits + 1, len(line) + 1), np.uint64)
    prefix_sums[:, 1:] = splitmix64(
        characters + np.arange(len(line)) - shifts[:, None]
    ).cumsum(axis=1)

    yield prefix_sums[0, -1:].view(np.int64), np.empty((1, 0), np.int64)
    for n_deletions in range(1, max_edits + 1):
        position_iter = chain.from_iterable(combinations(range(len(line)), n_deletions))
        prior_shifts = shifts[:n_deletions]
        while len(
            positions := np.fromiter(
                islice(position_iter, _VARIANT_BATCH_SIZE * n_deletions), np.int64
            )
        ):
            positions = positions.reshape(-1, n_deletions)
            deltas = (
                prefix_sums[prior_shifts, positions]
                - prefix_sums[prior_shifts + 1, positions + 1]
            )
            # An ordinal disambiguates deletions that share the same gap position.
            gaps = positions - prior_shifts
            ordinals = np.tril(gaps[:, :, None] == gaps[:, None, :], -1).sum(axis=2)
            hashes = deltas.sum(axis=1) + prefix_sums[n_deletions, -1]
            yield hashes.view(np.int64), gaps * max_edits + ordinals
