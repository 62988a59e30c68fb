"""Vote totals broken down by flair, post type, community and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping_id,
    lit,
    row_number,
    to_date,
)

from tallyhouse.functions.dates import month_key
from tallyhouse.functions.values import sum_measures, total
from tallyhouse.model.forum import COMMENT_VOTES, COMMENTS, FLAIRS, POST_VOTES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import union_and_sum
from tallyhouse.plans.reports.counted import (
    filter_valid_votes,
    aggregate_known_user_votes,
    filter_known_users,
    get_posts_in_known_communities,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source

_SUBTOTAL_ATTRIBUTES = ("community_id", "type", "month_key")


def report_votes_per_flair(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each community's post votes by flair.

    Posts with a missing or unknown flair are grouped under a null flair, so a community's
    ``vote_share`` sums to 1.
    """
    forum = Forum(spark, source)
    flairs = forum[FLAIRS].selectExpr(
        "id AS chosen", "id AS flair_id", "text AS flair_text"
    )
    posts = lookup_join(
        get_posts_in_known_communities(forum, "flair_id AS chosen"),
        flairs,
        "chosen",
        "left",
    )
    flair_totals = (
        aggregate_known_user_votes(forum[POST_VOTES], forum)
        .join(posts, "post_id")
        .groupBy("community_id", "flair_id", "flair_text")
        .agg(count("*").alias("voted_posts"), *sum_measures("votes", "net_score"))
    )
    community_votes = F.sum("votes").over(Window.partitionBy("community_id"))
    return flair_totals.withColumn("vote_share", col("votes") / community_votes)


def report_vote_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate post votes over a cube of community, post type and month.

    ``total_level`` is a bitmask of the rolled-up columns (4 = community, 2 = type, 1 = month),
    which distinguishes a subtotal from a null type or month. ``voters`` is exact at every level.
    """
    forum = Forum(spark, source)
    month = month_key("voted_at").alias("month_key")
    voter_totals = (
        filter_valid_votes(
            forum[POST_VOTES].select("user_id", "post_id", "value", month),
            forum,
            "type",
        )
        .groupBy("user_id", *_SUBTOTAL_ATTRIBUTES)
        .agg(count("*").alias("votes"), total("value").alias("net_score"))
    )

    # A distinct count in the cube would shuffle eight copies of these rows. Instead, flag one row
    # per voter and group at each level, then sum the flags as an additive measure.
    voter_flags = {f"voters_{level}": _distinct_voter_flag(level) for level in range(8)}
    flagged = (
        voter_totals.repartition("user_id").withColumns(voter_flags).drop("user_id")
    )
    level = grouping_id().cast("int")
    return (
        union_and_sum([flagged], by=_SUBTOTAL_ATTRIBUTES)
        .cube(*_SUBTOTAL_ATTRIBUTES)
        .agg(
            level.alias("total_level"),
            *sum_measures("votes", "net_score"),
            array(*map(F.sum, voter_flags))[level].alias("voters"),
        )
        .select("total_level", *_SUBTOTAL_ATTRIBUTES, "votes", "net_score", "voters")
    )


def report_drill_across(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the measures of all three fact tables by community and month.

    Posts are attributed to the month they were created, and votes to the month they were cast.
    """
    forum = Forum(spark, source)
    month = month_key("voted_at").alias("month_key")
    post_vote_totals = aggregate_known_user_votes(
        forum[POST_VOTES].filter("voted_at IS NOT NULL"), forum, month
    )
    comment_vote_totals = aggregate_known_user_votes(
        forum[COMMENT_VOTES].filter("voted_at IS NOT NULL"), forum, "seq", month
    ).join(forum[COMMENTS].select(*COMMENTS.key), list(COMMENTS.key))
    grain = ["post_id", "month_key"]
    measures = (
        totals.selectExpr(
            *grain, f"votes AS {kind}_votes", f"net_score AS {kind}_net_score"
        )
        for kind, totals in (
            ("post", post_vote_totals),
            ("comment", comment_vote_totals),
        )
    )
    vote_measures = union_and_sum(measures, by=grain)

    posts = get_posts_in_known_communities(
        forum, "user_id", "score", "to_date(created_at) AS day"
    )
    comment_counts = (
        forum[COMMENTS].groupBy("post_id", to_date("created_at").alias("day")).count()
    )
    post_measures = (
        filter_known_users(posts.filter("day IS NOT NULL"), forum)
        .join(comment_counts, ["post_id", "day"], "left")
        .withColumn("month_key", month_key("day"))
        .selectExpr(
            "community_id",
            "month_key",
            "1 AS posts",
            "score AS stored_score",
            "count AS first_day_comments",
        )
    )
    vote_measures = vote_measures.join(
        get_posts_in_known_communities(forum), "post_id"
    ).drop("post_id")
    return union_and_sum(
        [post_measures, vote_measures], by=["community_id", "month_key"]
    )


def _distinct_voter_flag(level: int) -> Column:
    """Return 1 for one row per voter and group at the given cube level, and 0 for the rest.

    Assumes one row per voter and group at the finest grain (level 0).
    """
    if not level:
        return lit(1)
    group_cols = [
        name for name, bit in zip(_SUBTOTAL_ATTRIBUTES, (4, 2, 1)) if not level & bit
    ]
    rollup_cols = [name for name in _SUBTOTAL_ATTRIBUTES if name not in group_cols]
    row_num = row_number().over(
        Window.partitionBy("user_id", *group_cols).orderBy(*rollup_cols)
    )
    return (row_num == 1).cast("int")
