"""Tests for the tokenization, batching and row replication helpers shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import slice_by_weight
from tallyhouse.llm.frames import (
    REPEATS_PER_TASK,
    group_round_robin,
    repeat_rows,
    build_tiles,
)
from tallyhouse.llm.words import ALPHANUMERIC_SPLITTER, WHITESPACE_SPLITTER
from tests.llm.corpus import alphanumeric_words, spaced_words
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "rule, plain",
    [(WHITESPACE_SPLITTER, spaced_words), (ALPHANUMERIC_SPLITTER, alphanumeric_words)],
)
@pytest.mark.parametrize("bytes_at_once", [9, 2**20])
@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | st.text() | st.text("aZÉ9_@[ \t\n\x1f ")))
def test_batch_tokenization_matches_per_text_reference(
    rule, plain, bytes_at_once, texts
):
    words = rule.split(pa.array(["cut off", *texts], pa.string())[1:], bytes_at_once)
    vocabulary, word_ids = words.numbered()
    assert words.counts.tolist() == [len(plain(text)) for text in texts]
    expected = [word.encode() for text in texts for word in plain(text)]
    assert vocabulary.take(word_ids).to_pylist() == expected


@pytest.mark.parametrize(
    "rule, plain",
    [(WHITESPACE_SPLITTER, spaced_words), (ALPHANUMERIC_SPLITTER, alphanumeric_words)],
)
def test_column_expressions_split_exactly_on_separators(spark, rule, plain):
    characters = [*map(chr, range(0x102)), "\u2028", "\u212a", "\U0001f600"]
    texts = [
        None,
        "",
        " .,",
        "same",
        "same",
        *(f"{char}A{char}{char}b" for char in characters),
    ]
    df = spark.createDataFrame(enumerate(texts), "id long, text string")
    result_df = df.select("id", rule.extract(col("text")), rule.count(col("text")))
    assert collect_sorted_rows(result_df) == [
        (id, plain(text), len(plain(text))) for id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("rule", [WHITESPACE_SPLITTER, ALPHANUMERIC_SPLITTER])
def test_word_pattern_has_no_character_ranges(rule):
    assert "-" not in rule.pattern


def test_slices_are_balanced_by_weight_and_cover_all_items():
    slices = list(slice_by_weight(np.array([4, 6, 0, 25, 1, 9, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_repeat_rows_spreads_skewed_row_across_partitions(spark):
    num_repeats = 20 * REPEATS_PER_TASK + 1
    repeated_df = repeat_rows(
        spark.createDataFrame([(0,), (2,), (num_repeats,)], "times long"), "times"
    )
    spans_partitions = count_distinct("task") > 1
    agg_exprs = (
        count("*"),
        count_distinct("repeat"),
        F.max("repeat"),
        spans_partitions,
    )
    result_df = (
        repeated_df.withColumn("task", spark_partition_id())
        .groupBy("times")
        .agg(*agg_exprs)
    )
    assert collect_sorted_rows(result_df) == [
        (2, 2, 2, 1, False),
        (num_repeats, num_repeats, num_repeats, num_repeats - 1, True),
    ]


def test_tiles_split_skewed_group_and_preserve_all_rows(shuffling_spark):
    df = shuffling_spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS group")
    tiles = build_tiles(df, ["group"], col("id"), xxhash64("id"), 100).collect()
    assert sorted(member for tile in tiles for member in tile.members) == list(
        range(3000)
    )
    assert max(len(tile.members) for tile in tiles) < 150


def test_round_robin_distributes_groups_evenly_across_partitions(spark):
    group_counts_df = group_round_robin(
        spark.range(600).selectExpr("id % 6 AS number"), "number"
    ).count()
    partition_counts_df = group_counts_df.groupBy(spark_partition_id()).agg(
        F.sum("count").alias("rows")
    )
    assert collect_sorted_rows(partition_counts_df, "rows") == [(200,)] * 3
