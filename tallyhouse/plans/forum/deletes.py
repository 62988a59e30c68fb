"""Delete posts, comments, flairs, communities and users, applying their referential actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.forum import (
    CALLS,
    COMMENT_VOTES,
    COMMENTS,
    COMMUNITIES,
    FLAIRS,
    FORUM,
    POST_VOTES,
    POSTS,
    SUBSCRIPTIONS,
    USERS,
)
from tallyhouse.model.spec import BIGINT, TEXT, Tables, TableSpec, fields
from tallyhouse.operators.deletes import DeleteResult, delete_cascade
from tallyhouse.operators.joins import flag_matches, prefilter_by_keys
from tallyhouse.operators.sets import union_by_name, union_and_sum
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.calls import SUBJECTS, filter_calls_by_op
from tallyhouse.plans.forum.votes import (
    VOTE_KINDS,
    VoteKind,
    aggregate_votes_for_changed_keys,
)
from tallyhouse.sources.forum import Forum, get_export_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    has_table,
    overwrite_table,
    overwrite_tables,
    scan_table,
    invalidate_table,
)
from tallyhouse.sources.targets import Source, writes_to_target

REJECTED_USER_DELETES = TableSpec(
    "refused_user_deletes",
    "Users who were not deleted, with the numbers of posts and comments that they still own.",
    fields(user_id=BIGINT, posts=BIGINT, comments=BIGINT),
    key=("user_id",),
)

DELETE_BLOCKERS = TableSpec(
    "user_delete_blockers",
    "The posts and comments that forbid deleting their authors.",
    fields(table_name=TEXT, post_id=BIGINT, seq=BIGINT, user_id=BIGINT),
)


def get_delete_requests(calls: DataFrame, *subjects: str) -> dict[TableSpec, DataFrame]:
    """Return the keys referenced by the ``delete_<subject>`` calls, per table."""
    foreign_keys = {subject: SUBJECTS[subject] for subject in subjects}
    return {
        fk.parent: filter_calls_by_op(calls, f"delete_{subject}").select(*fk.columns)
        for subject, fk in foreign_keys.items()
    }


@writes_to_target
def delete_posts_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Cascade-delete the requested posts and comments, and write the remaining rows.

    Returns one row per deleted post, comment or vote, with its author or voter.
    """
    forum = Forum(spark, source)
    result = delete_cascade(
        forum, FORUM, get_delete_requests(forum[CALLS], "post", "comment")
    )
    overwrite_tables(result.remaining, target)
    return _union_row_keys(result.deleted)


@writes_to_target
def delete_flairs_set_null(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested flairs and set ``flair_id`` to null on the posts that reference them.

    Returns every post with its resulting flair and a ``cleared`` flag.
    """
    forum = Forum(spark, source)
    result = delete_cascade(forum, FORUM, get_delete_requests(forum[CALLS], "flair"))
    overwrite_tables(result.remaining, target)
    posts = forum[POSTS].selectExpr("id AS post_id", "community_id", "flair_id")
    posts = flag_matches(
        posts, result.deleted[FLAIRS].selectExpr("id AS flair_id"), "cleared"
    )
    return posts.withColumn("flair_id", expr("if(cleared, NULL, flair_id)"))


@writes_to_target
def delete_communities_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested flairs, then each requested community with no remaining flairs.

    The delete cascades to subscriptions and posts, and from posts to their comments and votes.
    Returns each request's outcome (``deleted``, ``blocked`` or ``unknown``) and deleted row counts.
    """
    forum = Forum(spark, source)
    requests = get_delete_requests(forum[CALLS], "flair", "community")
    outcomes = materialize(_evaluate_community_deletes(forum, requests))
    requests[COMMUNITIES] = outcomes.filter("outcome = 'deleted'").select(
        "community_id"
    )
    result = delete_cascade(forum, FORUM, requests)
    overwrite_tables(result.remaining, target)
    return outcomes.join(
        _count_deletes_by_community(result.deleted), "community_id", "left"
    ).fillna(0)


@writes_to_target
def delete_users_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete requested users who have no posts or comments, cascading to subscriptions and votes.

    Requests to delete authors are rejected and written to ``refused_user_deletes``. Returns the
    posts and comments that lose votes, with the number of removed votes and the refreshed score.
    ``seq`` is null for posts.
    """
    forum = Forum(spark, source)
    content_counts = materialize(
        _count_user_content(get_delete_requests(forum[CALLS], "user")[USERS], forum)
    )
    overwrite_table(
        content_counts.filter("posts + comments > 0"), REJECTED_USER_DELETES, target
    )
    deletable = content_counts.filter("posts + comments = 0").select("user_id")
    return _apply_user_deletion(
        forum, delete_cascade(forum, FORUM, {USERS: deletable}), target
    )


@writes_to_target
def delete_users_restrict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete all requested users or none, and return the posts and comments that block the delete.

    Any blocking row rejects the whole request, and only ``user_delete_blockers`` is written.
    Output left in the target by an earlier successful request is invalidated.
    """
    if has_table(spark, DELETE_BLOCKERS, target):
        if scan_table(spark, DELETE_BLOCKERS, target).isEmpty():
            for table in (
                USERS,
                POSTS,
                COMMENTS,
                SUBSCRIPTIONS,
                POST_VOTES,
                COMMENT_VOTES,
            ):
                invalidate_table(spark, table, target)
    forum = Forum(spark, source)
    result = delete_cascade(forum, FORUM, get_delete_requests(forum[CALLS], "user"))
    blockers = overwrite_table(
        _union_row_keys(result.blockers), DELETE_BLOCKERS, target
    )
    if blockers.isEmpty():
        _apply_user_deletion(forum, result, target)
    return blockers


def _apply_user_deletion(forum: Forum, result: DeleteResult, target: str) -> DataFrame:
    """Write the rows remaining after a user deletion and return the refreshed scores."""
    written = overwrite_tables(result.remaining, target)

    def update_scores(kind: VoteKind) -> DataFrame:
        new_scores = aggregate_votes_for_changed_keys(
            written[kind.votes], [result.deleted[kind.votes]], kind
        )
        content = overwrite_table(
            kind.set_scores(forum[kind.rated], new_scores), kind.rated, target
        )
        return kind.keyed_like_votes(content).join(
            new_scores.drop("score"), kind.rated_key
        )

    rescored = union_by_name(
        run_in_parallel(forum.spark, VOTE_KINDS, update_scores).values()
    )
    return rescored.selectExpr("post_id", "seq", "changes AS removed_votes", "score")


def _union_row_keys(rows_by_table: Tables) -> DataFrame:
    """Union posts, comments and votes into the schema ``table_name, post_id, seq, user_id``."""
    labelled_dfs = (
        df.withColumn("table_name", lit(get_export_name(table)))
        for table, df in rows_by_table.items()
    )
    combined = union_by_name(
        df.withColumnRenamed("id", "post_id") for df in labelled_dfs
    )
    return combined.select(*DELETE_BLOCKERS.columns)


def _evaluate_community_deletes(forum: Tables, requests: Tables) -> DataFrame:
    """Return each requested community's ``outcome`` and its number of ``blocking_flairs``."""
    remaining_flairs = forum[FLAIRS].join(
        requests[FLAIRS].toDF("id").distinct(), "id", "left_anti"
    )
    existing = forum[COMMUNITIES].selectExpr("id AS community_id", "true AS known")
    existing = existing.join(
        remaining_flairs.groupBy("community_id").count(), "community_id", "left"
    )
    outcome_conditions = {"blocked": expr("count > 0"), "deleted": col("known")}
    requested = requests[COMMUNITIES].filter("community_id IS NOT NULL").distinct()
    return requested.join(existing, "community_id", "left").select(
        "community_id",
        first_matching_label(outcome_conditions, otherwise="unknown").alias("outcome"),
        expr("coalesce(count, 0) AS blocking_flairs"),
    )


def _count_deletes_by_community(deleted: Tables) -> DataFrame:
    """Count deleted rows per community, aggregating comments and votes by post before the join."""
    counts_by_post = union_and_sum(
        [
            deleted[COMMENTS].selectExpr("post_id", "1 AS deleted_comments"),
            deleted[POST_VOTES].selectExpr("post_id", "1 AS deleted_post_votes"),
            deleted[COMMENT_VOTES].selectExpr("post_id", "1 AS deleted_comment_votes"),
        ],
        by=["post_id"],
    )
    posts = deleted[POSTS].selectExpr(
        "id AS post_id", "community_id", "1 AS deleted_posts"
    )
    return union_and_sum(
        [
            deleted[SUBSCRIPTIONS].selectExpr(
                "community_id", "1 AS deleted_subscriptions"
            ),
            posts.join(counts_by_post, "post_id", "left").drop("post_id"),
        ],
        by=["community_id"],
    )


def _count_user_content(user_ids: DataFrame, forum: Tables) -> DataFrame:
    """Return the ``posts`` and ``comments`` counts for each existing user in ``user_ids``."""
    user_ids = materialize(user_ids.distinct())
    counts = union_and_sum(
        [
            user_ids.selectExpr("user_id", "1 AS requests"),
            prefilter_by_keys(
                forum[USERS].selectExpr("id AS user_id", "1 AS stored"), user_ids
            ),
            prefilter_by_keys(
                forum[POSTS].selectExpr("user_id", "1 AS posts"), user_ids
            ),
            prefilter_by_keys(
                forum[COMMENTS].selectExpr("user_id", "1 AS comments"), user_ids
            ),
        ],
        by=["user_id"],
    )
    return counts.filter("requests > 0 AND stored > 0").select(
        *REJECTED_USER_DELETES.columns
    )
