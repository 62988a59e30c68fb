"""Test the language identification kernel against n-gram sets, and accuracy on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
)
from tallyhouse.llm.string_kernel import (
    MAX_NGRAM_LENGTH,
    Landmarks,
    PresenceMatrix,
    build_ngram_index,
)
from tests.llm.corpus import assign_fold, create_documents_df
from tests.support import sort_rows, collect_sorted_rows


def grams_of(text):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = f" {' '.join(words)} " if words else ""
    lengths = range(1, MAX_NGRAM_LENGTH + 1)
    return {
        padded[i : i + size] for size in lengths for i in range(len(padded) - size + 1)
    }


def cosine_similarity(ngrams, other_ngrams):
    return len(ngrams & other_ngrams) / max(len(ngrams) * len(other_ngrams), 1) ** 0.5


def test_kernel_matches_cosine_similarity_of_full_text_ngrams():
    landmarks = ["The cat sat.", "Die Katze saß!", "zq"]
    texts = ["", "the CAT, the cat", "42", "z", "saß " * 80_000 + "zq"]
    expected = [
        [
            cosine_similarity(ngrams, landmark_ngrams)
            for landmark_ngrams in map(grams_of, landmarks)
        ]
        for ngrams in map(grams_of, texts)
    ]
    basis = Landmarks(landmarks)
    presence = PresenceMatrix.of(texts)
    assert basis.kernel(presence) == pytest.approx(np.array(expected))

    coefficients = np.arange(6.0).reshape(3, 2)
    scores = presence.times(build_ngram_index(basis.grams), basis.folded(coefficients))
    assert scores == pytest.approx(expected @ coefficients)


def test_predicts_language_of_held_out_documents(spark, corpus, documents):
    predictions = jobs.language_id(spark, corpus).collect()
    actual = sort_rows(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
    )
    assert actual == sort_rows(
        (
            row["doc_id"],
            assign_fold(row["doc_id"], 5) == 0,
            any(map(str.isalpha, row["text"] or "")),
        )
        for row in documents
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)

    lang_by_id = {row["doc_id"]: row["lang"] for row in documents[:200]}
    eval_rows = [
        row
        for row in predictions
        if row.held_out and row.doc_id in lang_by_id and row.score
    ]
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in eval_rows]) >= 0.95
    )


def test_model_depends_only_on_distinct_texts_and_rejects_unseen_scripts(
    spark, corpus, documents
):
    labelled_df = jobs.read_table(spark, corpus, "documents")
    model = fit_language_model(labelled_df, per_language=12, landmarks=64)
    shuffled_df = (
        labelled_df.union(labelled_df).withColumn("doc_id", lit(1)).repartition(3)
    )
    assert np.array_equal(
        fit_language_model(shuffled_df, 12, 64).weights, model.weights
    )

    documents_df = create_documents_df(
        spark, [documents[0]["text"], "Съвсем друга азбука", "123", None]
    )
    assert collect_sorted_rows(
        filter_by_language_score(documents_df, model), "doc_id"
    ) == [(0,)]


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    unlabelled_df = create_documents_df(spark, ["words", "123"]).withColumn(
        "lang", lit(None)
    )
    assert collect_sorted_rows(
        filter_by_language_score(unlabelled_df, fit_language_model(unlabelled_df)),
        "doc_id",
    ) == [(0,)]


@pytest.mark.parametrize("languages, grams", [(("de", "en"), [7, 2**21]), ((), [])])
def test_saved_model_round_trips_exactly(spark, target, languages, grams):
    weights = np.random.default_rng(0).standard_normal((len(languages), len(grams) + 1))
    LanguageModel(languages, np.array(grams, np.uint32), weights).write(spark, target)
    model = LanguageModel.open(spark, target)
    assert (model.languages, model.grams.tolist()) == (languages, grams)
    assert np.array_equal(model.weights, weights)
