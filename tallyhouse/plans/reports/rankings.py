"""Post, comment and community rankings, computed from votes rather than stored scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, month, rank, when

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.values import sum_measures
from tallyhouse.model.forum import (
    COMMENT_VOTES,
    COMMENTS,
    COMMUNITIES,
    POST_VOTES,
    USERS,
)
from tallyhouse.operators.sets import top_n_per_group
from tallyhouse.plans.reports.counted import (
    aggregate_known_user_votes,
    get_posts_in_known_communities,
)
from tallyhouse.plans.warehouse.dimensions import CALENDAR_START
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source


def report_top_posts(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """List each community's top posts by net score, then lowest id, with title and author."""
    forum = Forum(spark, source)
    totals = aggregate_known_user_votes(forum[POST_VOTES], forum)
    posts = totals.join(
        get_posts_in_known_communities(forum, "title", "user_id"), "post_id"
    )
    top_posts = top_n_per_group(
        posts, ["community_id"], [desc("net_score"), "post_id"], top_n
    )
    authors = forum[USERS].selectExpr("id AS user_id", "username AS author")
    return top_posts.join(authors, "user_id", "left").select(
        "community_id", "place", "post_id", "title", "author", "votes", "net_score"
    )


def report_top_comments(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """List each post's top comments by net score, breaking ties by lowest ``seq``."""
    forum = Forum(spark, source)
    totals = aggregate_known_user_votes(forum[COMMENT_VOTES], forum, "seq")
    authors = forum[COMMENTS].selectExpr("post_id", "seq", "user_id AS author_id")
    comments = totals.join(authors, ["post_id", "seq"])
    top_comments = top_n_per_group(
        comments, ["post_id"], [desc("net_score"), "seq"], top_n
    )
    return top_comments.join(get_posts_in_known_communities(forum), "post_id").select(
        "post_id", "place", "seq", "author_id", "votes", "net_score"
    )


def report_community_scores(
    spark: SparkSession, source: Source, year: int = CALENDAR_START.year
) -> DataFrame:
    """Rank communities by the net score of their post votes in each month of a year.

    ``score_change`` is the month-over-month change (null in January); a month without votes counts
    as 0. ``ytd_score`` is the year-to-date total. Tied scores share a ``month_rank``.
    """
    forum = Forum(spark, source)
    votes = forum[POST_VOTES].filter(
        in_date_range("voted_at", date(year, 1, 1), date(year, 12, 31))
    )
    monthly_totals = (
        aggregate_known_user_votes(votes, forum, month("voted_at").alias("month"))
        .join(get_posts_in_known_communities(forum), "post_id")
        .groupBy("community_id", "month")
        .agg(*sum_measures("votes", "net_score"))
        .join(
            forum[COMMUNITIES].selectExpr("id AS community_id", "name"), "community_id"
        )
    )
    ytd_window = Window.partitionBy("community_id").orderBy("month")
    previous_score = coalesce(
        F.sum("net_score").over(ytd_window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly_totals.select(
        "community_id",
        "month",
        "name",
        "votes",
        "net_score",
        when(col("month") > 1, col("net_score") - previous_score).alias("score_change"),
        F.sum("net_score").over(ytd_window).alias("ytd_score"),
        rank()
        .over(Window.partitionBy("month").orderBy(desc("net_score")))
        .alias("month_rank"),
    )
