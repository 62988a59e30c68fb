"""Replay a log of mixed call types as if the calls had run sequentially.

Calls are not executed individually. Row :mod:`~tallyhouse.plans.forum.lifetimes` determine which
calls succeed, and those are then applied in bulk.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    min_by,
)

from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.forum import (
    CALL_ORDER,
    CALLS,
    COMMENTS,
    FORUM,
    POSTS,
    REQUIRED_ARGUMENTS,
    SUBSCRIPTIONS,
)
from tallyhouse.model.spec import Tables
from tallyhouse.operators.deletes import delete_cascade
from tallyhouse.operators.inserts import insert_rows
from tallyhouse.operators.joins import lookup_join, join_with_bitmap_filter
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.operators.sets import union_by_name
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.authoring import (
    build_comments_from_calls,
    build_posts_from_calls,
)
from tallyhouse.plans.forum.calls import (
    SUBJECTS,
    filter_calls_by_op,
    malformed_call_conditions,
    required_argument_conditions,
)
from tallyhouse.plans.forum.deletes import get_delete_requests
from tallyhouse.plans.forum.ledgers import CALL_JOURNAL, filter_unprocessed_calls
from tallyhouse.plans.forum.lifetimes import compute_lifetimes, with_lifetime_end
from tallyhouse.plans.forum.votes import (
    VOTE_KINDS,
    VoteKind,
    merge_votes,
    refresh_scores,
    extract_vote_changes,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target


def evaluate_calls(forum: Tables, calls: DataFrame) -> DataFrame:
    """Add each distinct call's ``step`` and ``outcome``, and the key of any row it inserts.

    The outcome is ``accepted``, ``unknown_op``, ``missing_argument``, ``bad_value``,
    ``unknown_<subject>`` if a referenced row doesn't exist at that step, or ``blocked`` for
    deleting a user who still owns content or a community that still has flairs.
    """
    steps = materialize(assign_sequential_ids(calls, "step", CALL_ORDER))
    lifetimes = compute_lifetimes(forum, steps)

    requires_arg = required_argument_conditions()
    targets_comment = expr(
        "op = 'delete_comment' OR op IN ('vote', 'unvote') AND seq IS NOT NULL"
    )
    subject_conditions = {
        "user": requires_arg["user_id"],
        "community": requires_arg["community_id"],
        "flair": requires_arg["flair_id"],
        "post": requires_arg["post_id"] & ~targets_comment,
        "comment": targets_comment,
    }
    reject_conditions = {
        "unknown_op": ~col("op").isin(*REQUIRED_ARGUMENTS),
        **malformed_call_conditions(),
    }
    rejections = union_by_name(
        _find_rejected_steps(subject, steps.filter(is_referenced), lifetimes[subject])
        for subject, is_referenced in subject_conditions.items()
    )
    rejections = rejections.groupBy("step").agg(
        collect_set("obstacle").alias("obstacles")
    )
    for reason in [
        *(f"unknown_{subject}" for subject in subject_conditions),
        "blocked",
    ]:
        reject_conditions[reason] = array_contains("obstacles", reason)

    inserted = union_by_name(
        lifetimes[subject].filter("born > 0") for subject in ("post", "comment")
    )
    new_keys = inserted.selectExpr(
        "born AS step", "post_id AS new_post_id", "seq AS new_seq"
    )
    step_results = materialize(rejections.join(new_keys, "step", "full"))
    joined = join_with_bitmap_filter(
        steps, step_results, "step", lambda df: df.join(step_results, "step", "left")
    )
    return (
        joined.withColumn(
            "outcome", first_matching_label(reject_conditions, otherwise="accepted")
        )
        .withColumns(
            {name: coalesce(f"new_{name}", name) for name in ("post_id", "seq")}
        )
        .select(*steps.columns, "outcome")
    )


def apply_calls(forum: Tables, calls: DataFrame, target: str) -> None:
    """Apply the calls accepted by :func:`evaluate_calls` and write the eight forum tables.

    Ids are not reused, so applying all inserts before all deletes is equivalent to processing the
    calls in order.
    """
    posts = build_posts_from_calls(
        filter_calls_by_op(calls, "add_post").withColumnRenamed("post_id", "id")
    )
    comments = build_comments_from_calls(filter_calls_by_op(calls, "add_comment"))
    updated = {
        POSTS: insert_rows(forum[POSTS], posts, POSTS),
        COMMENTS: insert_rows(forum[COMMENTS], comments, COMMENTS),
        SUBSCRIPTIONS: _replay_subscriptions(forum[SUBSCRIPTIONS], calls),
    }
    for kind in VOTE_KINDS:
        changes = extract_vote_changes(kind.calls_in(calls), kind.votes)
        updated[kind.votes] = merge_votes(forum[kind.votes], changes, kind.votes)

    delete_requests = get_delete_requests(calls, *SUBJECTS)
    tables = delete_cascade(ChainMap(updated, forum), FORUM, delete_requests).remaining
    content_by_kind = {kind: tables.pop(kind.rated) for kind in VOTE_KINDS}
    written = overwrite_tables(tables, target)

    def update_scores(kind: VoteKind) -> None:
        change_dfs = [
            kind.calls_in(calls),
            _find_content_with_deleted_voters(forum[kind.votes], calls, kind),
        ]
        rescored = refresh_scores(
            content_by_kind[kind], written[kind.votes], change_dfs, kind
        )
        overwrite_table(rescored, kind.rated, target)

    run_in_parallel(calls.sparkSession, VOTE_KINDS, update_scores)


@writes_to_target
def forum_replay_calls(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay all calls in event-time order, applying constraints, cascades and score updates.

    Unlike in the jobs for a single call type, each call sees the effects of all earlier ones: a
    vote can reference a newly inserted post, and a user can be deleted once their last post is.
    Writes the eight forum tables and ``call_journal``, and returns the journal. Previously
    processed calls are skipped.
    """
    forum = Forum(spark, source)
    calls = materialize(filter_unprocessed_calls(forum[CALLS].distinct(), forum))
    evaluated = materialize(evaluate_calls(forum, calls))
    apply_calls(forum, evaluated.filter("outcome = 'accepted'"), target)
    journal = insert_rows(forum.or_empty(CALL_JOURNAL), evaluated, CALL_JOURNAL)
    return overwrite_table(journal, CALL_JOURNAL, target)


def _find_rejected_steps(
    subject: str, calls: DataFrame, lifetimes: DataFrame
) -> DataFrame:
    """Return the steps at which the referenced subject doesn't exist or its delete is blocked."""
    joined = with_lifetime_end(
        subject, calls.select("step", "op", *SUBJECTS[subject].columns), lifetimes
    )
    reject_conditions = {
        f"unknown_{subject}": isnull(f"{subject}_end"),
        "blocked": expr(f"op = 'delete_{subject}' AND {subject}_end > step"),
    }
    return joined.select(
        "step", first_matching_label(reject_conditions).alias("obstacle")
    ).dropna()


def _find_content_with_deleted_voters(
    votes: DataFrame, calls: DataFrame, kind: VoteKind
) -> DataFrame:
    """Return the posts or comments that exist when a user with a stored vote on them is deleted."""
    key = kind.rated_key
    # Materialize for size statistics, so a small set of user deletes doesn't shuffle all votes.
    user_deletes = materialize(
        filter_calls_by_op(calls, "delete_user").select("user_id", "step")
    )
    last_removals = (
        lookup_join(votes, user_deletes, "user_id")
        .groupBy(*key)
        .agg(F.max("step").alias("lost"))
    )
    inserts = filter_calls_by_op(calls, f"add_{kind.subject}").select(*key, "step")
    return last_removals.join(inserts, key, "left").filter(
        "step IS NULL OR step < lost"
    )


def _replay_subscriptions(subscriptions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each key's earliest subscription, existing or new, with no later unsubscribe."""
    key = list(SUBSCRIPTIONS.key)
    existing = subscriptions.selectExpr(*key, "since", "0L AS step")
    subscribes = filter_calls_by_op(calls, "subscribe").selectExpr(
        *key, "called_at AS since", "step"
    )
    last_unsubscribes = (
        filter_calls_by_op(calls, "unsubscribe")
        .groupBy(*key)
        .agg(F.max("step").alias("ended"))
    )
    candidates = lookup_join(
        union_by_name([existing, subscribes]), last_unsubscribes, key, "left"
    )
    active = candidates.filter("ended IS NULL OR step > ended")
    return active.groupBy(*key).agg(min_by("since", "step").alias("since"))
