"""Builders for the three warehouse fact tables.

A row is included only if its user, post, community and (for comment votes) comment exist in the
dimensions. An unknown flair yields a null key. Rows are never filtered by value or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import date_key
from tallyhouse.model.forum import COMMENT_VOTES, COMMENTS, POST_VOTES, POSTS
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_DATE,
    DIM_FLAIR,
    DIM_POST,
    DIM_SUB,
    DIM_USER,
    DIMENSIONS,
    FACT_COMMENT_VOTE,
    FACT_POST_DAILY,
    FACT_POST_VOTE,
)
from tallyhouse.operators.integrity import profile_foreign_keys
from tallyhouse.operators.joins import HotKeyProfile, lookup_join
from tallyhouse.operators.sets import union_and_sum
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.dimensions import build_dimension
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source


def get_lookup_dimensions(fact: TableSpec) -> list[TableSpec]:
    """Return the dimensions needed for a fact's key lookups; the date key is computed instead."""
    return [
        dim for dim in DIMENSIONS if dim is not DIM_DATE and dim.key[0] in fact.columns
    ]


def build_post_vote_fact(
    votes: DataFrame, dims: Tables, keep: Sequence[str] = ()
) -> DataFrame:
    """Look up surrogate keys for post votes, passing through the columns in ``keep``."""
    profile = profile_foreign_keys(votes, POST_VOTES)
    df = _with_user_key(
        _select_vote_measures(votes, "user_id", "post_id", *keep), dims, profile
    )
    df = _with_post_keys(df, dims, profile)
    return _with_flair_key(df, dims).select(*FACT_POST_VOTE.columns, *keep)


def build_comment_vote_fact(votes: DataFrame, dims: Tables) -> DataFrame:
    """Look up surrogate keys for comment votes, joining posts per comment rather than per vote."""
    profile = profile_foreign_keys(votes, COMMENT_VOTES)
    df = _with_user_key(
        _select_vote_measures(votes, "user_id", "post_id", "seq"), dims, profile
    )
    comments = dims[DIM_COMMENT].select("post_id", "seq", "comment_key")
    comments = _with_post_keys(comments, dims, HotKeyProfile(comments, "post_id"))
    df = lookup_join(df, comments, ["post_id", "seq"], profile=profile)
    return df.select(*FACT_COMMENT_VOTE.columns)


def build_post_daily_fact(
    posts: DataFrame, comments: DataFrame, votes: DataFrame, dims: Tables
) -> DataFrame:
    """Return each post's stored score and its comment and post-vote counts on its creation date."""
    activity = union_and_sum(
        [
            comments.selectExpr(
                "post_id", "to_date(created_at) AS day", "1 AS comment_count"
            ),
            votes.selectExpr("post_id", "to_date(voted_at) AS day", "1 AS vote_count"),
        ],
        by=["post_id", "day"],
    )
    dated_posts = posts.selectExpr(
        "id AS post_id", "user_id", "to_date(created_at) AS day", "score AS post_score"
    )
    df = dated_posts.join(activity, ["post_id", "day"], "left")
    df = df.fillna(0, ["comment_count", "vote_count"]).withColumn(
        "date_key", date_key("day")
    )
    profile = HotKeyProfile(dated_posts, "post_id", "user_id")
    df = _with_user_key(_with_post_keys(df, dims, profile), dims, profile)
    return _with_flair_key(df, dims).select(*FACT_POST_DAILY.columns)


def build_fact(fact: TableSpec, forum: Tables, dims: Tables) -> DataFrame:
    """Build the given fact table using the surrogate keys in ``dims``."""
    if fact is FACT_POST_VOTE:
        return build_post_vote_fact(forum[POST_VOTES], dims)
    if fact is FACT_COMMENT_VOTE:
        return build_comment_vote_fact(forum[COMMENT_VOTES], dims)
    if fact is FACT_POST_DAILY:
        return build_post_daily_fact(
            forum[POSTS], forum[COMMENTS], forum[POST_VOTES], dims
        )
    raise ValueError(f"{fact.name} is not a fact of the warehouse.")


def fact_post_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Build the post-vote fact: one row per vote, keyed by voter, community, post and flair."""
    return _build_fact_from_forum(FACT_POST_VOTE, Forum(spark, source))


def fact_comment_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Build the comment-vote fact: a row per vote, keyed by voter, community, post and comment."""
    return _build_fact_from_forum(FACT_COMMENT_VOTE, Forum(spark, source))


def fact_post_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Build the post fact: each post's stored score and creation-date comment and vote counts.

    Despite the name, the grain is one row per post. See ``post_daily_snapshot`` for a daily grain.
    """
    return _build_fact_from_forum(FACT_POST_DAILY, Forum(spark, source))


def _build_fact_from_forum(fact: TableSpec, forum: Forum) -> DataFrame:
    dims = run_in_parallel(
        forum.spark,
        get_lookup_dimensions(fact),
        lambda dim: build_dimension(dim, forum),
    )
    return build_fact(fact, forum, dims)


def _select_vote_measures(votes: DataFrame, *columns: str) -> DataFrame:
    return votes.select(
        *columns,
        date_key("voted_at").alias("date_key"),
        expr("value AS vote_value"),
        expr("1L AS vote_count"),
    )


def _with_user_key(df: DataFrame, dims: Tables, profile: HotKeyProfile) -> DataFrame:
    return lookup_join(
        df, dims[DIM_USER].select("user_id", "user_key"), "user_id", profile=profile
    )


def _with_post_keys(df: DataFrame, dims: Tables, profile: HotKeyProfile) -> DataFrame:
    posts = dims[DIM_POST].select("post_id", "post_key", "sub_id", "flair_id")
    df = lookup_join(df, posts, "post_id", profile=profile)
    return lookup_join(df, dims[DIM_SUB].select("sub_id", "sub_key"), "sub_id")


def _with_flair_key(df: DataFrame, dims: Tables) -> DataFrame:
    return lookup_join(
        df, dims[DIM_FLAIR].select("flair_id", "flair_key"), "flair_id", "left"
    )
