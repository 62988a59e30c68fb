"""Audits that explain which rows a warehouse load excludes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.values import first_matching_label, total
from tallyhouse.model.forum import (
    COMMENT_VOTES,
    COMMENTS,
    COMMUNITIES,
    POST_VOTES,
    POSTS,
    USERS,
)
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    FACT_COMMENT_VOTE,
    FACT_POST_DAILY,
    FACT_POST_VOTE,
)
from tallyhouse.operators.integrity import profile_foreign_keys
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.warehouse.dimensions import CALENDAR_END, CALENDAR_START
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source


def classify_fact_source_rows(forum: Tables) -> DataFrame:
    """Return ``fact, outcome, day, measure`` for every source row of the three fact tables.

    The outcome is ``loaded`` or names the first missing parent: ``unknown_user``, ``unknown_post``,
    ``unknown_comment`` or ``unknown_community``.
    """
    users = forum[USERS].selectExpr("id AS user_id")
    posts = forum[POSTS].selectExpr(
        "id AS post_id",
        "user_id",
        "community_id",
        "to_date(created_at) AS day",
        "score AS measure",
    )
    communities = forum[COMMUNITIES].selectExpr("id AS community_id")
    flagged_posts = flag_matches(posts, communities, "has_community")

    profiles = {
        table: profile_foreign_keys(forum[table], table)
        for table in (POST_VOTES, COMMENT_VOTES)
    }

    def flag_vote_parents(table: TableSpec) -> DataFrame:
        votes = forum[table].selectExpr(
            *table.key, "to_date(voted_at) AS day", "value AS measure"
        )
        df = flag_matches(votes, users, "has_user", profiles[table])
        parents = flagged_posts.select("post_id", "has_community")
        df = lookup_join(df, parents, "post_id", "left", profiles[table])
        return df.withColumn("has_post", isnotnull("has_community"))

    def label_outcomes(df: DataFrame, fact: TableSpec, *parents: str) -> DataFrame:
        orphan_conditions = {
            f"unknown_{parent}": ~col(f"has_{parent}") for parent in parents
        }
        outcome = first_matching_label(orphan_conditions, otherwise="loaded").alias(
            "outcome"
        )
        return df.select(lit(fact.name).alias("fact"), outcome, "day", "measure")

    comments = forum[COMMENTS].select(*COMMENTS.key)
    comment_votes = flag_vote_parents(COMMENT_VOTES)
    comment_votes = flag_matches(
        comment_votes, comments, "has_comment", profiles[COMMENT_VOTES]
    )
    posts_with_user_flag = flag_matches(flagged_posts, users, "has_user", profile=posts)
    return union_by_name(
        [
            label_outcomes(
                flag_vote_parents(POST_VOTES),
                FACT_POST_VOTE,
                "user",
                "post",
                "community",
            ),
            label_outcomes(
                comment_votes, FACT_COMMENT_VOTE, "user", "post", "comment", "community"
            ),
            label_outcomes(posts_with_user_flag, FACT_POST_DAILY, "user", "community"),
        ]
    )


def warehouse_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows of the three fact tables by outcome: loaded, or the reason dropped.

    ``measure`` sums the vote values, or the stored post scores, to show the impact of dropped rows.
    """
    outcomes = classify_fact_source_rows(Forum(spark, source))
    return outcomes.groupBy("fact", "outcome").agg(
        count("*").alias("source_rows"), total("measure").alias("measure")
    )


def calendar_gaps(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count fact rows outside the calendar range, which date-based reports would silently drop."""
    loaded = classify_fact_source_rows(Forum(spark, source)).filter(
        "outcome = 'loaded'"
    )
    out_of_range = loaded.filter(~col("day").between(start, end))
    return out_of_range.groupBy("fact", date_key("day").alias("date_key")).agg(
        count("*").alias("fact_rows")
    )
