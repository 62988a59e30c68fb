"""Test backoff automaton scores against the smoothing formula applied to raw n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs
from tallyhouse.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    SmoothingConfig,
    extract_ngrams,
)
from tallyhouse.llm.lm_scoring import score_texts, write_ngram_counts
from tallyhouse.llm.ngram_totals import FAN_OUT
from tests.llm.corpus import assign_fold, spaced_words, create_documents_df
from tests.support import sort_rows, collect_sorted_rows


def compute_reference_scores(rows, smoothing):
    """Score ``(doc_id, in_training, text)`` rows, using None as the start and end token."""

    def get_ngrams(text):
        tokens = (None, *spaced_words(text), None)
        return [
            tokens[max(end - smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for _, in_training, text in rows
        if in_training
        for ngram in get_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_denominator = (
        len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        backoff_prob = probability(ngram[1:])
        denominator = context_counts[ngram[:-1]] + smoothing.prior
        smoothed_prob = (counts[ngram] + smoothing.prior * backoff_prob) / denominator
        return (
            1 - smoothing.reserve
        ) * smoothed_prob + smoothing.reserve * backoff_prob

    for doc_id, in_training, text in rows:
        doc_ngrams = get_ngrams(text)
        in_vocab_count = sum(ngram[-1:] in counts for ngram in doc_ngrams)
        scores = (
            sum(math.log10(probability(ngram[start:])) for ngram in doc_ngrams)
            for start in (-1, 0)
        )
        yield doc_id, in_training, len(doc_ngrams), in_vocab_count, len(
            train_ngrams
        ), *scores


def approx_rows(rows):
    return [(*row[:5], *map(pytest.approx, row[5:])) for row in sort_rows(rows)]


def test_scores_match_smoothing_formula(spark, corpus, documents):
    rows = [
        (row["doc_id"], assign_fold(row["doc_id"], 7) != 2, row["text"])
        for row in documents
    ]
    actual = jobs.lm_scores(spark, corpus).drop("perplexity")
    actual = actual.withColumn("held_out", ~col("held_out"))
    assert (actual := collect_sorted_rows(actual)) == approx_rows(
        compute_reference_scores(rows, SmoothingConfig())
    )
    assert sum(row[6] - row[5] for row in actual if not row[1]) > 0


@pytest.mark.parametrize("order, every", [(1, 2), (4, 2), (2, 1000)])
def test_splitting_into_blocks_preserves_scores(spark, order, every):
    rng = np.random.default_rng(order)
    texts = [
        " ".join(rng.choice(list("abcdef"), size)) for size in rng.integers(0, 300, 30)
    ]
    texts += [None, "", "a", "z" * 600, ""]
    smoothing = SmoothingConfig(order, prior=2.0)
    in_training = when(col("doc_id") % every == every - 1, True)
    scores_df = score_texts(
        create_documents_df(spark, texts), in_training, smoothing, block_bytes=500
    )
    rows = [
        (doc_id, doc_id % every == every - 1, text) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scores_df.drop("perplexity")) == approx_rows(
        compute_reference_scores(rows, smoothing)
    )


@pytest.mark.parametrize("fan_out", [2, FAN_OUT])
def test_stored_counts_give_same_scores_as_training_rows(spark, tmp_path, fan_out):
    rng = np.random.default_rng(5)
    texts = [
        " ".join(rng.choice(list("abcdef"), size)) for size in rng.integers(0, 90, 30)
    ]
    texts = ["only stored", None, *texts, "", "never seen"]
    documents_df = create_documents_df(spark, texts)
    paths = [f"{tmp_path}/first", f"{tmp_path}/second"]
    write_ngram_counts(
        documents_df.filter("doc_id < 10"), paths[0], order=2, block_bytes=300
    )
    write_ngram_counts(
        documents_df.filter("doc_id BETWEEN 10 AND 19"), paths[1], fan_out=fan_out
    )

    counts_df = spark.read.parquet(*paths)
    new_documents_df = documents_df.filter("doc_id >= 20")
    smoothing = SmoothingConfig(2, prior=2.0)
    scores_df = score_texts(
        new_documents_df,
        col("doc_id") < 23,
        smoothing,
        counts=counts_df,
        fan_out=fan_out,
    )
    rows = [(doc_id, doc_id < 23, text) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(scores_df.drop("perplexity"))
        == approx_rows(compute_reference_scores(rows, smoothing))[20:]
    )
    with pytest.raises(ValueError, match="order 2"):
        score_texts(new_documents_df, counts=counts_df)


def test_transition_probabilities_sum_to_one_for_every_state():
    train_tokens = np.append(np.random.default_rng(0).integers(0, 6, 150), END_TOKEN)
    tokens = np.append(train_tokens, [6, END_TOKEN])
    levels = extract_ngrams(tokens, 3)
    train_ngram_ids = [level.at[: len(train_tokens)] for level in levels]
    counts = [
        np.bincount(ids[ids >= 0], minlength=len(level.words))
        for ids, level in zip(train_ngram_ids, levels)
    ]
    automaton = BackoffAutomaton(
        levels, counts, len(train_tokens) + 6 + 1, SmoothingConfig(prior=3.0)
    )
    for state in np.unique(automaton.targets):
        _, log_probs = automaton.step(np.full(7, state), np.arange(7))
        assert (10**log_probs).sum() == pytest.approx(1)
