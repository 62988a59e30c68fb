"""Tests that salted joins match plain joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import count, expr, lit, spark_partition_id, to_json

from tallyhouse.operators.joins import (
    flag_matches,
    lookup_join,
    prefilter_by_keys,
    join_table_versions,
    repeated_lookup,
    join_with_bitmap_filter,
)
from tests.support import collect_sorted_rows


def create_skewed_df(spark, num_rows=3000):
    """Create a DataFrame where a third of the rows have key 7 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def names(spark):
    return spark.range(1, 500, 2).selectExpr(
        "int(id) AS key", "concat('name', id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    df = create_skewed_df(shuffling_spark)
    lookup_df = names(shuffling_spark)
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_handles_struct_keys_with_different_nullability(shuffling_spark):
    df = create_skewed_df(shuffling_spark).selectExpr(
        "id", "struct(coalesce(key, 7) AS number) AS key"
    )
    lookup_df = shuffling_spark.createDataFrame([((7,),)], "key struct<number: bigint>")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key"), "id"
    ) == collect_sorted_rows(df.join(lookup_df, "key"), "id")


def test_inaccurate_skew_profile_does_not_change_result(shuffling_spark):
    df = create_skewed_df(shuffling_spark)
    lookup_df = names(shuffling_spark)
    joined_df = lookup_join(df, lookup_df, "key", profile=df.withColumn("key", lit(9)))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )


def test_hot_keys_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    joined_df = lookup_join(
        create_skewed_df(session, 60_000), names(session), "key", "left"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("name")).collect()
    )
    assert max(size for _, size, _ in partition_stats) < 2 * 60_000 / 16


def test_floating_point_error_does_not_change_partition_assignment(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def get_partition_assignments(total):
        joined_df = lookup_join(
            create_skewed_df(session).withColumn("total", lit(total)),
            names(session),
            "key",
        )
        return collect_sorted_rows(joined_df.select("id", spark_partition_id()))

    assert get_partition_assignments(0.1 + 0.2) == get_partition_assignments(0.3)


def test_repeated_lookup_joins_multiple_tables(shuffling_spark):
    df = create_skewed_df(shuffling_spark)
    lookup_df = names(shuffling_spark)
    with repeated_lookup(df, "key") as join:
        for right_df in (lookup_df, lookup_df.filter("key > 7")):
            assert collect_sorted_rows(join(right_df, "left")) == collect_sorted_rows(
                df.join(right_df, "key", "left")
            )


def test_prefilter_applies_only_when_keys_are_broadcastable(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    lookup_df = names(session)
    assert collect_sorted_rows(
        prefilter_by_keys(lookup_df, session.range(4).toDF("key")), "key"
    ) == [(1,), (3,)]
    assert prefilter_by_keys(lookup_df, session.range(4000).toDF("key")) is lookup_df


def test_null_key_never_matches(shuffling_spark):
    keys_df = shuffling_spark.createDataFrame([(7,), (None,)], "key long")
    flagged_df = flag_matches(create_skewed_df(shuffling_spark, 3), keys_df, "found")
    assert collect_sorted_rows(flagged_df) == [
        (0, 7, True),
        (1, None, False),
        (2, 2, False),
    ]


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(create_skewed_df(spark), names(spark), "key", "full")


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bitmap_filter_reduces_join_input_without_changing_result(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = session.range(10_000).selectExpr("id", "nullif(id % 5000, 2) AS key")
    lookup_df = names(session).union(names(session).filter("key < 9"))
    input_counts = []

    def join(candidates_df):
        input_counts.append(candidates_df.count())
        return candidates_df.join(lookup_df, "key", how)

    assert collect_sorted_rows(
        join_with_bitmap_filter(df, lookup_df, "key", join)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))
    assert 500 <= sum(input_counts) < 2000


def test_join_table_versions_matches_full_outer_join(shuffling_spark):
    df = create_skewed_df(shuffling_spark).selectExpr(
        "id % 2700 AS id", "ifnull(key, 7) AS key", "id AS n"
    )
    before_df = df.filter("n % 5 > 0").withColumn("n", expr("nullif(n % 4, 0)"))
    after_df = df.filter("n % 7 > 0").withColumn("n", expr("nullif(n % 8, 0)"))
    left_df = before_df.selectExpr("id", "key", "struct(n) AS before")
    expected_df = left_df.join(
        after_df.selectExpr("id", "key", "struct(n) AS after"), ["id", "key"], "full"
    )

    def collect_as_json(pairs_df):
        return collect_sorted_rows(pairs_df.select(to_json("before"), to_json("after")))

    assert collect_as_json(
        join_table_versions(before_df, after_df, ["id", "key"])
    ) == collect_as_json(expected_df)
