"""Test that source mixing meets its targets, samples by quality, and is deterministic."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import MixtureConfig, mix_documents, plan_mix
from tests.llm.corpus import spaced_words
from tests.support import sort_rows, collect_sorted_rows


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * scale > 2 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {
            source: 2 * source_sizes[source] for source in capped if weights.pop(source)
        }


def test_mix_approximates_source_targets_regardless_of_partitioning(
    spark, corpus, documents
):
    plan = jobs.source_mix(spark, corpus).collect()
    doc_sizes = [
        (row["doc_id"], row["source"], len(spaced_words(row["text"])))
        for row in documents
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in plan) == sort_rows(
        doc_sizes
    )

    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_expected_targets(source_sizes).items():
        rows = [row for row in plan if row.source == source]
        epochs = target // max(source_sizes[source], 1)
        assert all(row.source_size == source_sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )

    documents_df = jobs.read_table(spark, corpus, "documents")
    mixed_df = mix_documents(documents_df.repartition(5))
    assert mixed_df.dtypes == documents_df.dtypes
    expected = ((row.doc_id, row.source) for row in plan for _ in range(row.copies))
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == sort_rows(expected)


def test_sampling_follows_quality_and_explicit_source_weights(shuffling_spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 9000 THEN NULL ELSE 'unnamed' END AS source"
    # The 3,000 rows with a null source are exact duplicates.
    columns = ("least(id, 6000) AS doc_id", "'w' AS text", source_expr)
    documents_df = shuffling_spark.range(10_000).selectExpr(*columns)
    quality = expr("element_at(array(4D, 1D, double('nan')), int(doc_id % 3 + 1))")
    plan = plan_mix(
        documents_df, MixtureConfig({"web": 3, None: 1}, budget=0.08), quality
    ).collect()

    sample_counts = Counter((row.source, row.doc_id % 3) for row in plan if row.taken)
    assert sample_counts.keys() == {("web", 0), ("web", 1), (None, 0)}
    assert (
        sample_counts["web", 0] + sample_counts["web", 1],
        sample_counts[None, 0],
    ) == (600, 200)
    assert 2.8 < sample_counts["web", 0] / sample_counts["web", 1] < 4.8
