"""Test that the permutation is bijective and shards are balanced, contiguous and reproducible."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.support import sort_rows, collect_sorted_rows


def places(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


def test_permutation_is_bijective_and_depends_on_seed(spark):
    for size in (1, 2, 3, 5, 16, 17, 1000, 10_001):
        permutations_df = spark.range(size).select(
            *(feistel_permute(col("id"), size, seed) for seed in (0, 1))
        )
        permutation_a, permutation_b = np.array(permutations_df.collect()).T
        assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    correlations = np.corrcoef(
        [np.arange(size), permutation_a, permutation_b, np.roll(permutation_a, 1)]
    )
    assert correlations == pytest.approx(np.eye(4), abs=0.05)


def test_permutation_stays_in_range_for_trillions_of_rows(spark):
    size = 5 * 10**12 + 1
    tail_df = spark.range(size - 99, size)
    positions = {
        position
        for (position,) in collect_sorted_rows(
            tail_df.select(feistel_permute(col("id"), size))
        )
    }
    assert len(positions) == 99 and all(0 <= position < size for position in positions)


def test_manifest_assigns_unique_position_to_each_row(spark, corpus, documents):
    manifest = jobs.shard_manifest(spark, corpus).collect()
    assert sorted((row.shard, row.slot) for row in manifest) == places(
        len(documents), 8
    )
    encoded_texts = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    assert sort_rows((*row[:4], row.grown_shard) for row in manifest) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts
    )


def test_written_shard_contents_and_order_are_independent_of_partitioning(
    shuffling_spark, corpus, target
):
    documents_df = jobs.read_table(shuffling_spark, corpus, "documents")
    write_shards(
        assign_shards(documents_df.withColumn("Slot", lit("old")), 3, seed=7), target
    )
    written_rows = [
        (shard, *row.values())
        for shard in range(3)
        for file in sorted(Path(target, f"shard={shard}").glob("*.parquet"))
        for row in pq.ParquetFile(file)
        .read()
        .select(["slot", "doc_id", "text", "a.b"])
        .to_pylist()
    ]
    resharded_df = assign_shards(documents_df.repartition(4), 3, seed=7)
    assert written_rows == collect_sorted_rows(
        resharded_df, "shard", "slot", "doc_id", "text", "`a.b`"
    )
    assert sort_rows(row[2:4] for row in written_rows) == collect_sorted_rows(
        documents_df, "doc_id", "text"
    )
