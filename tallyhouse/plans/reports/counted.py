"""Source rows that qualify for the warehouse's fact tables, identified by natural keys.

Reports that show natural keys read these instead of the facts. They count exactly the same rows,
but need no load or surrogate keys, and can aggregate votes per post before joining the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tallyhouse.functions.values import total
from tallyhouse.model.forum import COMMUNITIES, POSTS, USERS
from tallyhouse.model.spec import Tables
from tallyhouse.operators.joins import lookup_join


def filter_known_users(df: DataFrame, forum: Tables) -> DataFrame:
    """Keep the rows whose ``user_id`` exists in the users table."""
    return lookup_join(
        df, forum[USERS].selectExpr("id AS user_id"), "user_id", "left_semi"
    )


def get_posts_in_known_communities(forum: Tables, *columns: str) -> DataFrame:
    """Return ``post_id``, ``community_id`` and ``columns`` for posts whose community exists."""
    posts = forum[POSTS].selectExpr("id AS post_id", "community_id", *columns)
    communities = forum[COMMUNITIES].selectExpr("id AS community_id")
    return lookup_join(posts, communities, "community_id", "left_semi")


def filter_valid_votes(
    votes: DataFrame, forum: Tables, *post_columns: str
) -> DataFrame:
    """Keep the votes whose user, post and community exist, and enrich them with post columns."""
    posts = get_posts_in_known_communities(forum, *post_columns)
    return lookup_join(
        filter_known_users(votes, forum), posts, "post_id", profile=votes
    )


def aggregate_known_user_votes(
    votes: DataFrame, forum: Tables, *group_cols: Column | str
) -> DataFrame:
    """Aggregate ``votes`` and ``net_score`` from existing users by post and ``group_cols``."""
    projected = votes.select("user_id", "value", "post_id", *group_cols)
    grouped = filter_known_users(projected, forum).groupBy(*projected.columns[2:])
    return grouped.agg(count("*").alias("votes"), total("value").alias("net_score"))
