"""Tests that row numbers and running totals match a plain window, without its single partition."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from tallyhouse.operators.numbering import assign_sequential_ids, with_running_total
from tests.support import sort_rows, collect_sorted_rows

KEYS = st.tuples(
    st.none() | st.text(max_size=2),
    st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
    st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(KEYS, min_size=30, max_size=120, unique=True), st.integers(-5, 2**40))
def test_sequential_ids_follow_key_order(spark, keys, start):
    df = spark.createDataFrame(keys, "text string, time timestamp_ntz, number long")
    numbered_df = assign_sequential_ids(df, "n", df.columns, start)
    assert collect_sorted_rows(numbered_df) == [
        (*key, n) for n, key in enumerate(sort_rows(keys), start)
    ]


def test_sequential_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(xxhash64("id").alias("key"))
    single_partition_df, multi_partition_df = (
        assign_sequential_ids(df.repartition(num_partitions), "n", ["key"])
        for num_partitions in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_running_total_is_computed_per_group(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 40 WHEN 1 THEN NULL ELSE id % 97 END AS owner",
        "CAST((hash(id) % 100000) / 10000 AS DECIMAL(19, 4)) AS amount",
    )
    totals_df = with_running_total(df, "total", col("amount"), ["id"], within=["owner"])
    window_sum = F.sum("amount").over(Window.partitionBy("owner").orderBy("id"))
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.withColumn("total", window_sum)
    )


def test_skewed_group_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS owner")
    numbered_df = assign_sequential_ids(df, "n", ["id"], within=["owner"])
    partition_stats = (
        numbered_df.groupBy(spark_partition_id()).agg(count("*"), F.max("n")).collect()
    )
    assert max(max_id for _, _, max_id in partition_stats) == 30_000
    assert max(size for _, size, _ in partition_stats) < 2.5 * 60_000 / 16
