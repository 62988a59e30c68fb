"""Inserting posts and comments from the call log.

Each job records the calls it has applied in a ledger table and skips them when rerun on its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.forum import CALL_ORDER, CALLS, COMMENTS, POSTS
from tallyhouse.model.spec import TableSpec
from tallyhouse.operators.inserts import insert_rows, next_identity, with_defaults
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.plans.forum.calls import (
    REJECTED_CALLS,
    filter_calls_by_op,
    validate_calls,
)
from tallyhouse.plans.forum.ledgers import (
    APPLIED_COMMENT_CALLS,
    APPLIED_POST_CALLS,
    filter_unprocessed_calls,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

_LEDGERS = {POSTS: APPLIED_POST_CALLS, COMMENTS: APPLIED_COMMENT_CALLS}


def build_posts_from_calls(calls: DataFrame) -> DataFrame:
    """Convert ``add_post`` calls with an assigned ``id`` into text posts without a flair."""
    passthrough_cols = ("event_id", "id", "user_id", "community_id", "content")
    title_expr = f"left(title, {POSTS.field('title').max_length}) AS title"
    posts = calls.selectExpr(
        *passthrough_cols, title_expr, "'text' AS type", "called_at AS created_at"
    )
    return with_defaults(posts, POSTS).select("event_id", *POSTS.columns)


def build_comments_from_calls(calls: DataFrame) -> DataFrame:
    """Convert ``add_comment`` calls with an assigned ``seq`` into comments."""
    passthrough_cols = ("event_id", "post_id", "seq", "user_id", "content")
    comments = calls.selectExpr(*passthrough_cols, "called_at AS created_at")
    return with_defaults(comments, COMMENTS).select("event_id", *COMMENTS.columns)


def get_last_comment_seqs(comments: DataFrame) -> DataFrame:
    """Return the maximum ``seq`` for each post that has comments, as ``last_seq``."""
    return comments.groupBy("post_id").max("seq").toDF("post_id", "last_seq")


def assign_comment_seqs(calls: DataFrame, last_seqs: DataFrame) -> DataFrame:
    """Assign ``seq`` to distinct ``add_comment`` calls, starting after each post's ``last_seq``."""
    numbered = assign_sequential_ids(calls, "seq", CALL_ORDER, within=["post_id"])
    numbered = lookup_join(
        numbered, last_seqs, "post_id", "left", profile=calls
    ).fillna(0, "last_seq")
    return numbered.withColumn("seq", numbered.seq + numbered.last_seq).drop("last_seq")


@writes_to_target
def add_posts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the requested posts, and return them with the ``event_id`` of their call.

    IDs continue from the stored maximum in call order, and titles are truncated to the column
    length. A call without a known author and community is quarantined and does not consume an ID.
    """
    forum = Forum(spark, source)
    validated = _validate_pending_calls(forum, "add_post", "community")
    first_id = next_identity(forum[POSTS], POSTS)
    posts = build_posts_from_calls(
        assign_sequential_ids(accepted(validated), "id", CALL_ORDER, first_id)
    )
    return _append_rows(forum, POSTS, posts, get_rejected_rows(validated), target)


@writes_to_target
def add_comments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the requested comments, and return them with the ``event_id`` of their call.

    Within each post, ``seq`` continues from the stored maximum in call order. A call without a
    known author and post is quarantined and does not consume a sequence number.
    """
    forum = Forum(spark, source)
    validated = _validate_pending_calls(forum, "add_comment", "post")
    numbered = assign_comment_seqs(
        accepted(validated), get_last_comment_seqs(forum[COMMENTS])
    )
    return _append_rows(
        forum,
        COMMENTS,
        build_comments_from_calls(numbered),
        get_rejected_rows(validated),
        target,
    )


def _validate_pending_calls(forum: Forum, op: str, parent: str) -> DataFrame:
    """Validate the author and parent references of calls not applied by an earlier run."""
    validated = validate_calls(
        filter_calls_by_op(forum[CALLS], op), forum, "user", parent
    )
    return materialize(filter_unprocessed_calls(validated, forum))


def _append_rows(
    forum: Forum,
    table: TableSpec,
    new_rows: DataFrame,
    rejected_calls: DataFrame,
    target: str,
) -> DataFrame:
    """Append ``new_rows`` to the table and its ledger, write rejected calls and return the rows."""
    inserted = materialize(new_rows)
    ledger = _LEDGERS[table]
    overwrite_tables(
        {
            table: insert_rows(forum[table], inserted, table),
            ledger: insert_rows(forum.or_empty(ledger), inserted, ledger),
            REJECTED_CALLS: rejected_calls,
        },
        target,
    )
    return inserted
