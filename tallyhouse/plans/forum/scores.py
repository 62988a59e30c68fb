"""Compute metrics from posts and votes, and repair stale stored aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from tallyhouse.model.forum import COMMUNITIES, POSTS, USERS
from tallyhouse.model.spec import Tables
from tallyhouse.operators.sets import union_by_name, union_and_sum
from tallyhouse.plans.forum.votes import VOTE_KINDS, VoteKind, aggregate_votes
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target


def count_posts_per_user(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's post count, or 0 for users with no posts."""
    counts = posts.groupBy("user_id").agg(count("*").alias("post_count"))
    return (
        users.selectExpr("id AS user_id")
        .join(counts, "user_id", "left")
        .fillna(0, "post_count")
    )


def compute_mean_post_score(communities: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each community's mean stored post score, or null if it has no scored posts."""
    means = posts.groupBy("community_id").agg(avg("score").alias("avg_score"))
    return communities.selectExpr("id AS community_id").join(
        means, "community_id", "left"
    )


def with_recomputed_scores(forum: Tables, kind: VoteKind) -> DataFrame:
    """Return posts or comments with the vote table's key names and vote sum as ``true_score``."""
    key = kind.rated_key
    vote_sums = aggregate_votes(forum[kind.votes], kind).selectExpr(
        *key, "score AS true_score"
    )
    return (
        kind.keyed_like_votes(forum[kind.rated])
        .join(vote_sums, key, "left")
        .fillna(0, "true_score")
    )


def compute_user_karma(forum: Tables) -> DataFrame:
    """Return the vote totals for each user's posts and comments, and their sum as ``karma``."""
    karma_dfs = (
        with_recomputed_scores(forum, kind).selectExpr(
            "user_id", f"true_score AS {kind.subject}_karma"
        )
        for kind in VOTE_KINDS
    )
    users = forum[USERS].selectExpr("id AS user_id")
    karma = users.join(
        union_and_sum(karma_dfs, by=["user_id"]), "user_id", "left"
    ).fillna(0)
    return karma.withColumn("karma", expr("post_karma + comment_karma"))


def post_count_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return the post count for each user."""
    forum = Forum(spark, source)
    return count_posts_per_user(forum[USERS], forum[POSTS])


def avg_post_score(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average stored post score for each community."""
    forum = Forum(spark, source)
    return compute_mean_post_score(forum[COMMUNITIES], forum[POSTS])


@writes_to_target
def score_drift_repair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write posts and comments with scores recomputed from the votes, and return the mismatches.

    The vote jobs refresh only the affected scores, so other stale scores persist until repaired.
    ``seq`` is null for posts in the result.
    """
    forum = Forum(spark, source)
    recomputed = union_by_name(
        with_recomputed_scores(forum, kind) for kind in VOTE_KINDS
    )
    drift = recomputed.filter("score IS DISTINCT FROM true_score")
    drift = materialize(
        drift.selectExpr("post_id", "seq", "score AS stored_score", "true_score")
    )
    overwrite_tables(
        {
            kind.rated: kind.set_scores(
                forum[kind.rated], kind.share_of(drift), "true_score"
            )
            for kind in VOTE_KINDS
        },
        target,
    )
    return drift


@writes_to_target
def karma_rebuild(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write users with karma recomputed from votes, and return post, comment and total karma.

    The forum itself never updates karma. Stored scores are ignored because they may be stale.
    """
    forum = Forum(spark, source)
    karma = materialize(compute_user_karma(forum))
    users = (
        forum[USERS]
        .drop("karma")
        .join(karma.selectExpr("user_id AS id", "karma"), "id")
    )
    overwrite_table(users, USERS, target)
    return karma
