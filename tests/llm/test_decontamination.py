"""Tests for the positional index and decontamination against a brute-force sliding window."""

import hashlib
import random
from collections import defaultdict

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.positional_index import PositionalIndex
from tests.llm.corpus import alphanumeric_words, create_documents_df
from tests.support import sort_rows, collect_sorted_rows


def test_benchmark_overlap_matches_sliding_window_reference(
    spark, corpus, documents, benchmark
):
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        words = alphanumeric_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item["item_id"])
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def compute_overlap(row):
        words = alphanumeric_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(
                        str(item_id) for item_id in matched_ids if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        return (
            row["doc_id"],
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )

    assert collect_sorted_rows(jobs.benchmark_overlap(spark, corpus)) == sort_rows(
        map(compute_overlap, documents)
    )


def test_persisted_index_matches_phrases_with_slop(shuffling_spark, target):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=size % 30))
        for size in range(60)
    ]
    phrases = {" ".join(rng.choices("abcdez", k=rng.randint(1, 4))) for _ in range(60)}
    PositionalIndex.build(
        create_documents_df(shuffling_spark, texts), target, segment_bytes=200
    )
    index = PositionalIndex.open(shuffling_spark, target)

    def find_matches(text, phrase):
        """Yield match spans. Words are single letters, so word position is half the offset."""
        for first in (
            offset for offset, letter in enumerate(text) if letter == phrase[0]
        ):
            last = first
            for letter in phrase.split()[1:]:
                last = f"{text}{' ' * 99}{phrase * 4}".index(letter, last + 1)
            if last < len(text) and last - first <= len(phrase) - 1 + 2 * 2:
                yield first // 2, last // 2

    matches_df = index.search(
        shuffling_spark.createDataFrame(zip(phrases), "phrase string"), slop=2
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "phrase", "first_word", "last_word"
    ) == sort_rows(
        (doc_id, phrase, *span)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for span in find_matches(text, phrase)
    )


def test_overlapping_and_adjacent_matches_merge_into_one_span(spark):
    documents_df = create_documents_df(spark, ["x a b c d a b c y a b c", "a b x c"])
    benchmark_df = spark.createDataFrame([(7, "A b, c d")], "item_id long, text string")
    actual = collect_sorted_rows(
        find_contamination(documents_df, benchmark_df, 3), "doc_id", "item_ids", "spans"
    )
    assert actual == [(0, [7], [(1, 7), (9, 11)]), (1, [], [])]
    assert collect_sorted_rows(
        find_contamination(documents_df, benchmark_df.limit(0)), "n_hit"
    ) == [(0,), (0,)]


def test_search_handles_phrases_sharing_the_same_rarest_term(shuffling_spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join([*words, *words, "rare", word, word]) for word in words]
    phrases = [(f"rare {first} {second}",) for first in words for second in words]
    index = PositionalIndex.build(
        create_documents_df(shuffling_spark, texts), segment_bytes=700
    )
    matches_df = index.search(shuffling_spark.createDataFrame(phrases, "phrase string"))
    expected = [
        (doc_id, f"rare {word} {word}", 80) for doc_id, word in enumerate(words)
    ]
    assert collect_sorted_rows(matches_df, "doc_id", "phrase", "first_word") == expected
