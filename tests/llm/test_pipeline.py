"""Test each pipeline stage on a corpus with edge-case rows."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.llm.corpus import alphanumeric_words, find_connected_components, spaced_words
from tests.llm.test_simhash import compute_reference_simhash
from tests.plans import PlanRecorder


@pytest.fixture(scope="module")
def tables(spark, corpus):
    """Run the pipeline once and return each stage's input rows, followed by the final output."""
    stage_inputs = []
    schema = jobs.read_table(spark, corpus, "documents").dtypes

    def record_input(stage_fn):
        def wrapper(spark, documents_df, corpus_dir):
            assert documents_df.dtypes == schema
            stage_inputs.append(documents_df.collect())
            return stage_fn(spark, documents_df, corpus_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, record_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, corpus).collect()
    return [*stage_inputs, result]


def counted(rows):
    return Counter((row.doc_id, row.text) for row in rows)


def test_language_filter_drops_texts_without_letters_and_keeps_prose(tables):
    before, after = map(counted, tables[:2])
    assert all(text and any(map(str.isalpha, text)) for _, text in after)
    assert all(len(spaced_words(text)) < 10 for _, text in before - after)


def test_dedup_keeps_one_document_per_component(tables):
    rows = tables[1]
    fingerprints = [compute_reference_simhash(row.text) for row in tables[1]]
    components = find_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    sort_keys = [(row.doc_id is None, row.doc_id) for row in rows]
    canonical_indices = {
        min(component, key=sort_keys.__getitem__) for component in components
    }
    assert (
        counted(tables[2])
        == counted(rows[i] for i in canonical_indices)
        != counted(rows)
    )


def test_decontamination_removes_only_documents_with_benchmark_overlap(
    tables, benchmark
):
    items = [words for item in benchmark if (words := alphanumeric_words(item["text"]))]
    benchmark_ngrams = {
        tuple(item[i : i + 10]) for item in items for i in range(max(len(item) - 9, 1))
    }

    def is_clean(row):
        words = alphanumeric_words(row.text)
        ngram_sizes = set(map(len, benchmark_ngrams))
        starts = range(len(words))
        return benchmark_ngrams.isdisjoint(
            tuple(words[i : i + n]) for n in ngram_sizes for i in starts
        )

    assert (
        counted(tables[3]) == counted(filter(is_clean, tables[2])) != counted(tables[2])
    )


def test_mixing_upsamples_documents_to_meet_budget(tables):
    before, after = map(counted, tables[3:5])
    assert after.keys() < before.keys() and set(after.values()) == {1, 2}
    words_before, words_after = (
        sum(len(spaced_words(row.text)) for row in rows) for rows in tables[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)


def test_sharding_assigns_unique_position_to_each_copy(tables):
    assert counted(tables[5]) == counted(tables[4])
    assert sorted(row.slot * 8 + row.shard for row in tables[5]) == list(
        range(len(tables[4]))
    )


def test_near_duplicate_removal_does_not_broadcast_variants(spark, corpus, monkeypatch):
    def deduplicate(spark, corpus_dir):
        documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
        return corpus_pipeline.remove_near_duplicates(spark, documents_df, corpus_dir)

    *_, plans = PlanRecorder(monkeypatch).run(deduplicate, spark, corpus)
    assert set(re.findall(r"(\w+Join) \[variant#", plans)) == {"SortMergeJoin"}
