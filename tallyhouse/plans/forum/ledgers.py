"""Ledger tables that track processed calls.

Votes, subscriptions and deletes are idempotent, but inserts are not. Jobs that insert rows
therefore record their calls, and each job skips calls that any of them has already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model.forum import CALLS, COMMENTS, POSTS
from tallyhouse.model.spec import TEXT, Field, TableSpec
from tallyhouse.operators.sets import union_by_name
from tallyhouse.sources.forum import Forum

APPLIED_POST_CALLS = TableSpec(
    "applied_post_calls",
    "The calls that have added a post, each with the post's id.",
    (*CALLS.pick("event_id"), *POSTS.pick(*POSTS.key)),
    key=("event_id",),
)

APPLIED_COMMENT_CALLS = TableSpec(
    "applied_comment_calls",
    "The calls that have added a comment, each with the comment's key.",
    (*CALLS.pick("event_id"), *COMMENTS.pick(*COMMENTS.key)),
    key=("event_id",),
)

CALL_JOURNAL = TableSpec(
    "call_journal",
    "Every replayed call with its outcome; an added post or comment shows the key that it got.",
    (
        *CALLS.pick("event_id", "op", "called_at"),
        Field("outcome", TEXT),
        *CALLS.pick("post_id", "seq"),
    ),
    key=("event_id",),
)


def filter_unprocessed_calls(calls: DataFrame, forum: Forum) -> DataFrame:
    """Return the calls not recorded in any ledger. ``calls`` must already be deduplicated."""
    ledgers = (APPLIED_POST_CALLS, APPLIED_COMMENT_CALLS, CALL_JOURNAL)
    processed = [
        forum[ledger].select("event_id") for ledger in ledgers if forum.newest(ledger)
    ]
    return (
        calls.join(union_by_name(processed), "event_id", "left_anti")
        if processed
        else calls
    )
