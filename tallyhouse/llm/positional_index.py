"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of consecutive documents
and stores one posting list per term. Frequent terms therefore have many short posting lists instead
of one long one, and every match can be evaluated within a single segment.

Each phrase is routed only to the segments that contain its rarest term. There, the posting lists of
its terms are shifted back by their offsets in the phrase and intersected from shortest to longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    explode,
    posexplode,
    split,
    struct,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    flat_lists,
    slice_by_weight,
    expand_indices,
    split_text_batches,
)
from tallyhouse.llm.frames import KEY_TYPE, select_keyed_texts, stage
from tallyhouse.llm.words import ALPHANUMERIC_SPLITTER
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import release

SEGMENT_BYTES = 2**23

_CANDIDATE_BATCH_SIZE = 2**19

# Each segment has a directory row, with a null term, that stores document keys and start offsets.
_INDEX_SCHEMA = f"segment long, term string, frequency int, positions array<int>, keys array<{KEY_TYPE}>"
_MATCHES_SCHEMA = "segment long, entry long, doc_id long, phrase string, first_word long, last_word long"


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized posting lists for all lower-cased alphanumeric words in a corpus."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index all documents without a shuffle.

        The index is written to the new directory ``path``, or staged for this run if it is omitted.
        """
        index_fn = partial(_index_batches, segment_bytes=segment_bytes)
        postings = select_keyed_texts(documents).mapInArrow(index_fn, _INDEX_SCHEMA)
        if path is None:
            return cls(stage(postings))
        postings.write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the index that :meth:`build` wrote to ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's ``key`` and ``n_words``, identified by ``(segment, entry)``."""
        word_counts_expr = (
            "transform(keys, (key, at) -> positions[at + 1] - positions[at]) AS n_words"
        )
        directories = self.table.filter("term IS NULL").selectExpr(
            "segment", "keys AS key", word_counts_expr
        )
        entries = directories.select(
            "segment", posexplode(arrays_zip("key", "n_words"))
        )
        return entries.selectExpr("segment", "bigint(pos) AS entry", "col.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all in-order occurrences of the space-separated words of each ``phrase``.

        A match may contain up to ``slop`` intervening words in total and ends at the earliest
        possible position. Returns ``segment``, ``entry``, ``doc_id``, ``phrase``, and the match's
        ``first_word`` and ``last_word`` as zero-based positions in the document.
        """
        if slop < 0:
            raise ValueError("The slop can't be negative.")
        phrases = phrases.select("phrase").distinct()
        terms_col = array_distinct(split("phrase", " "))
        phrase_terms = stage(phrases.withColumn("term", explode(terms_col)))
        query_terms = stage(phrase_terms.select("term").distinct())
        posting_lists = self.table.join(query_terms, "term", "left_semi")
        term_segments = stage(posting_lists.select("term", "segment", "frequency"))

        term_frequencies = term_segments.groupBy("term").agg(
            F.sum("frequency").alias("total")
        )
        rarest_terms = lookup_join(
            phrase_terms, term_frequencies, "term", "left"
        ).groupBy("phrase")
        rarest_terms = stage(
            rarest_terms.agg(F.min(struct("total", "term"))["term"].alias("term"))
        )
        # To avoid skew, spread a term's segments across tasks if it is the rarest in many phrases.
        probes = lookup_join(
            term_segments, rarest_terms, "term", profile=rarest_terms
        ).select("segment", "phrase")

        segments = posting_lists.unionByName(self.table.filter("term IS NULL")).groupBy(
            "segment"
        )
        matches = segments.cogroup(probes.groupBy("segment")).applyInArrow(
            lambda rows, queries: _search_segment(rows, queries["phrase"], slop),
            _MATCHES_SCHEMA,
        )
        matches = stage(matches)
        release(phrase_terms, query_terms, term_segments, rarest_terms)
        return matches


def _index_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's index rows. A single task attempt writes them, so retries are safe."""
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        split_text_batches(batches, segment_bytes), first_segment_id
    ):
        yield _index_segment(segment_id, batch)


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, term_ids, doc_offsets = _encode_terms(batch["text"])
    lengths = np.append(
        len(doc_offsets), np.bincount(term_ids, minlength=len(vocabulary))
    )
    postings = _encode_postings(term_ids, np.arange(len(term_ids), dtype=np.int32))
    postings.sort()
    # Casting a posting to 32 bits drops the term id and keeps the position.
    positions = np.concatenate([doc_offsets, postings], dtype=np.int32)

    key_offsets = np.minimum(np.arange(len(lengths) + 1), 1) * len(batch)
    terms = vocabulary.view(pa.large_string()).cast(pa.string())
    return pa.record_batch(
        {
            "segment": np.full(len(lengths), segment_id),
            "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms]),
            "frequency": lengths.astype(np.int32),
            "positions": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), positions
            ),
            "keys": pa.ListArray.from_arrays(key_offsets, batch["key"]),
        }
    )


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's term id and the document offsets, freeing the raw tokens."""
    words = ALPHANUMERIC_SPLITTER.split(texts)
    return *words.numbered(), lengths_to_offsets(words.counts)


def _search_segment(rows: pa.Table, phrases: pa.ChunkedArray, slop: int) -> pa.Table:
    has_term = rows["term"].is_valid()
    posting_lists = rows.filter(has_term)
    directory = rows.filter(pc.invert(has_term))
    postings = _Postings(*flat_lists(posting_lists["positions"]))

    words = pc.split_pattern(phrases, " ")
    phrase_lengths = pc.list_value_length(words).to_numpy()
    term_ids = (
        pc.index_in(pc.list_flatten(words), posting_lists["term"])
        .fill_null(len(posting_lists))
        .to_numpy()
    )
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(phrase_lengths):
        phrase_ids = np.flatnonzero(phrase_lengths == length)
        encoded_phrases = term_ids[
            lengths_to_offsets(phrase_lengths)[phrase_ids, None] + np.arange(length)
        ]
        for chunk in slice_by_weight(
            postings.lengths[encoded_phrases].min(axis=1) * (slop + 1),
            _CANDIDATE_BATCH_SIZE,
        ):
            matched_rows, first_pos, last_pos = postings.intersect(
                encoded_phrases[chunk], slop
            )
            matches.append(
                np.stack([phrase_ids[chunk][matched_rows], first_pos, last_pos])
            )

    matches = np.hstack(matches)
    doc_offsets, _ = flat_lists(directory["positions"])
    entries = np.searchsorted(doc_offsets, matches[1], "right") - 1
    in_one_document = matches[2] < doc_offsets[entries + 1]
    (matched_rows, first_pos, last_pos), entries = (
        matches[:, in_one_document],
        entries[in_one_document],
    )
    return pa.table(
        {
            "segment": pa.repeat(directory["segment"][0], len(entries)),
            "entry": entries,
            "doc_id": pc.struct_field(
                pc.list_flatten(directory["keys"]), "doc_id"
            ).take(entries),
            "phrase": phrases.take(matched_rows),
            "first_word": first_pos - doc_offsets[entries],
            "last_word": last_pos - doc_offsets[entries],
        }
    )


def _encode_postings(term_ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
    """Pack each term id and position into an int64 that sorts by term, then position."""
    return (term_ids.astype(np.int64) << 32) + positions


class _Postings:
    """The posting lists of one segment. The id after the last term represents any missing term."""

    def __init__(self, positions: np.ndarray, lengths: np.ndarray):
        self.positions = positions
        self.lengths = np.append(lengths, 0)
        sorted_postings = _encode_postings(
            np.repeat(np.arange(len(lengths)), lengths), positions
        )
        self.ordered = np.append(sorted_postings, np.iinfo(np.int64).max)

    def intersect(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the row index in ``phrases``, first position and last position of every match."""
        offsets = np.argsort(self.lengths[phrases], axis=1, kind="stable")
        terms_by_frequency = np.take_along_axis(phrases, offsets, axis=1)
        rows, posting_indices = expand_indices(self.lengths[terms_by_frequency[:, 0]])
        anchors = self.positions[
            lengths_to_offsets(self.lengths)[terms_by_frequency[rows, 0]]
            + posting_indices
        ]
        first_pos = anchors - offsets[rows, 0]
        if slop:
            candidate_starts = np.maximum(first_pos[:, None] - np.arange(slop + 1), 0)
            rows, first_pos = np.divmod(
                np.unique(_encode_postings(rows[:, None], candidate_starts)), 2**32
            )

        for rank in range(1, phrases.shape[1]):
            expected_pos = first_pos + offsets[rows, rank]
            within_slop = (
                self._next(terms_by_frequency[rows, rank], expected_pos)
                <= expected_pos + slop
            )
            rows = rows[within_slop]
            first_pos = first_pos[within_slop]

        # All terms are within the slop. Scan the phrase to verify their order and find the match end.
        last_pos = first_pos - 1
        for offset in range(phrases.shape[1]):
            last_pos = self._next(phrases[rows, offset], last_pos + 1)
            is_match = last_pos <= first_pos + (offset and offset + slop)
            rows = rows[is_match]
            first_pos = first_pos[is_match]
            last_pos = last_pos[is_match]
        return rows, first_pos, last_pos

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is greater than any valid position.
        """
        indices = np.searchsorted(self.ordered, _encode_postings(term_ids, positions))
        return self.ordered[indices] - _encode_postings(term_ids, 0)
