"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.frames import document_key, pack_rows, stage
from tallyhouse.llm.positional_index import PositionalIndex
from tallyhouse.llm.words import ALPHANUMERIC_SPLITTER
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import release

WINDOW_WORDS = 10


def find_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    A window is ``window_words`` consecutive words of an item's ``text``, or an entire shorter item.
    A match may contain up to ``slop`` inserted words. Pass a prebuilt index as ``corpus`` to check
    additional benchmarks without rescanning the documents.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids``,
    disjoint ``spans`` of matched words as ``(first_word, last_word)``, and the document ``key``.

    Text that is null or has no words never matches, on either side. Rows are evaluated
    independently, even with null or duplicate IDs. Items sharing an ID count as one, and items with
    a null ID can match but are omitted from ``item_ids``. Other columns are ignored, and either
    input may be empty.
    """
    if isinstance(corpus, DataFrame):
        index = PositionalIndex.build(corpus)
        result = find_contamination(index, benchmark, window_words, slop)
        release(index.table)
        return result

    key_cols = ["segment", "entry"]
    windows = stage(build_benchmark_windows(benchmark, window_words))
    matches = corpus.search(windows, slop)
    matched_phrases = matches.select(*key_cols, "phrase").distinct()
    items = lookup_join(matched_phrases, windows, "phrase", profile=matches)
    items = items.groupBy(*key_cols).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = _merge_spans(matches, key_cols).join(items, key_cols)
    result = corpus.documents().join(hits, key_cols, "left")
    result = result.select(
        "key.doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        "key",
    )
    result = stage(result)
    release(windows, matches)
    return result


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows with any match from :func:`find_contamination`, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window_words, slop)
    contaminated_keys = stage(
        contamination.filter("n_hit > 0").select("key").distinct()
    )
    release(contamination)
    return (
        pack_rows(documents, document_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` pairs from a sliding window over each item's words."""
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    words = ALPHANUMERIC_SPLITTER.extract(col("text").cast("string"))
    items = benchmark.select("item_id", words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    phrases = transform(
        starts, lambda pos: array_join(F.slice("words", pos, window_words), " ")
    )
    windows = items.select("item_id", explode(phrases).alias("phrase"))
    return windows.filter("phrase <> ''").distinct()


def _merge_spans(matches: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent matches per document and count the words they cover."""
    window_spec = Window.partitionBy(*key_cols).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = matches.withColumn("opens", col("first_word") > prev_max_end + 1)
    with_span_ids = with_start_flags.withColumn(
        "span", count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy(*key_cols, "span").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )
    return spans.groupBy(*key_cols).agg(
        F.sum(expr("last_word - first_word + 1")).alias("n_hit"),
        sort_array(collect_list(struct("first_word", "last_word"))).alias("spans"),
    )
