"""Compute the validity interval of each user, community, flair, post and comment over a call log.

Calls are numbered sequentially as steps. A row's lifetime runs from its insert step (``born``, 0
for existing rows) to its delete step (``died``). A call can succeed only if every row it references
exists at that step.

Lifetimes mostly propagate from parent to child. The only circular dependency involves users: a user
can be deleted only while they own no content, but which inserts succeed, and which ids they get,
depends on which users still exist. Since a call depends only on earlier calls, iterating on user
lifetimes until the set of rejected inserts reaches a fixed point is equivalent to processing the
calls sequentially. This converges in one iteration unless a deleted user tries to post or comment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tallyhouse.model.forum import (
    CALL_ORDER,
    COMMENTS,
    COMMUNITIES,
    FLAIRS,
    POSTS,
    REQUIRED_ARGUMENTS,
    USERS,
)
from tallyhouse.model.spec import Tables
from tallyhouse.operators.inserts import next_identity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids, with_running_total
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.forum.authoring import get_last_comment_seqs, assign_comment_seqs
from tallyhouse.plans.forum.calls import SUBJECTS, filter_calls_by_op
from tallyhouse.sizes import is_small_input
from tallyhouse.sources.scratch import materialize, release

MAX_STEP = 2**63 - 1

_STORED_LIFETIME_EXPRS = ("0L AS born", f"{MAX_STEP} AS died")


def compute_lifetimes(forum: Tables, steps: DataFrame) -> dict[str, DataFrame]:
    """Return each subject's keys with their insert (``born``) and delete (``died``) steps."""
    flairs = forum[FLAIRS].selectExpr(
        "id AS flair_id", "community_id", *_STORED_LIFETIME_EXPRS
    )
    flairs = _close_lifetimes_on_delete("flair", flairs, steps)
    communities = materialize(
        _compute_community_lifetimes(forum[COMMUNITIES], flairs, steps)
    )

    existing_posts = forum[POSTS].selectExpr(
        "id AS post_id", "user_id", "community_id", "0L AS step"
    )
    existing_posts = with_lifetime_end("community", existing_posts, communities)
    existing_posts = materialize(
        _compute_child_lifetimes("community", "post", existing_posts, steps)
    )
    existing_comments = forum[COMMENTS].selectExpr(
        "post_id", "seq", "user_id", "0L AS step"
    )
    first_post_id = next_identity(forum[POSTS], POSTS)
    commented_post_ids = (
        filter_calls_by_op(steps, "add_comment").select("post_id").distinct()
    )
    last_seqs = materialize(
        get_last_comment_seqs(forum[COMMENTS]).join(commented_post_ids, "post_id")
    )

    existing_users = forum[USERS].selectExpr("id AS user_id", "0L AS born")
    delete_requests = filter_calls_by_op(steps, "delete_user").select("user_id", "step")
    delete_requests = materialize(
        lookup_join(delete_requests, existing_users, "user_id", "left_semi")
    )
    delete_steps = existing_users.selectExpr("user_id", "born AS died").limit(0)

    # Only content authored by users with a delete request affects the next iteration.
    authored_posts = materialize(_filter_by_authors(delete_requests, existing_posts))
    authored_comments = materialize(
        _filter_by_authors(delete_requests, existing_comments)
    )

    while True:
        users = existing_users.join(delete_steps, "user_id", "left").fillna(
            MAX_STEP, "died"
        )
        inserts = _get_candidate_inserts(
            steps, "add_post", {"user": users, "community": communities}
        )
        inserts = assign_sequential_ids(inserts, "post_id", ["step"], first_post_id)
        new_posts = materialize(
            _compute_child_lifetimes("community", "post", inserts, steps)
        )
        posts = union_by_name([existing_posts, new_posts])
        inserts = _get_candidate_inserts(
            steps, "add_comment", {"user": users, "post": posts}
        )
        new_comments = materialize(assign_comment_seqs(inserts, last_seqs))

        comments = _compute_comment_lifetimes(
            authored_comments,
            _filter_by_authors(delete_requests, new_comments),
            posts,
            steps,
        )
        content = union_by_name(
            [authored_posts, _filter_by_authors(delete_requests, new_posts), comments]
        )
        prev_delete_steps = delete_steps
        delete_steps = materialize(_find_user_delete_steps(delete_requests, content))
        if _have_same_rows(
            _find_inserts_after_user_delete(steps, prev_delete_steps),
            _find_inserts_after_user_delete(steps, delete_steps),
        ):
            break
        release(prev_delete_steps, new_posts, new_comments)

    return {
        "user": existing_users.join(delete_steps, "user_id", "left").fillna(
            MAX_STEP, "died"
        ),
        "community": communities,
        "flair": flairs,
        "post": posts,
        "comment": materialize(
            _compute_comment_lifetimes(existing_comments, new_comments, posts, steps)
        ),
    }


def with_lifetime_end(
    subject: str, df: DataFrame, lifetimes: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``<subject>_end``: the subject's delete step, or null if absent at the row's step."""
    key = SUBJECTS[subject].columns
    joined = lookup_join(
        df, lifetimes.select(*key, "born", "died"), key, "left", profile
    )
    end_expr = f"if(step BETWEEN born AND died, died, NULL) AS {subject}_end"
    return joined.selectExpr(*df.columns, end_expr)


def _compute_community_lifetimes(
    communities: DataFrame, flairs: DataFrame, steps: DataFrame
) -> DataFrame:
    """Compute community lifetimes. A delete succeeds only after the last flair is deleted."""
    last_flair_end = flairs.groupBy("community_id").agg(
        F.max("died").alias("unblocked")
    )
    lifetimes = communities.selectExpr("id AS community_id", *_STORED_LIFETIME_EXPRS)
    lifetimes = lifetimes.join(last_flair_end, "community_id", "left").fillna(
        0, "unblocked"
    )
    return _close_lifetimes_on_delete(
        "community", lifetimes, steps, deletable_after="unblocked"
    )


def _compute_comment_lifetimes(
    existing: DataFrame, inserts: DataFrame, posts: DataFrame, steps: DataFrame
) -> DataFrame:
    """Compute comment lifetimes, cascading deletes from posts.

    The cascade also applies to an existing orphan comment whose post id is assigned to a new post.
    """
    existing = with_lifetime_end("post", existing, posts.withColumn("born", lit(0)))
    return _compute_child_lifetimes(
        "post", "comment", union_by_name([existing, inserts]), steps
    )


def _compute_child_lifetimes(
    parent: str, subject: str, df: DataFrame, steps: DataFrame
) -> DataFrame:
    """Compute post or comment lifetimes, from insertion until the row or its parent is deleted."""
    end_expr = f"coalesce({parent}_end, {MAX_STEP}) AS died"
    lifetimes = df.selectExpr(
        *SUBJECTS[subject].columns, "user_id", "step AS born", end_expr
    )
    return _close_lifetimes_on_delete(subject, lifetimes, steps)


def _close_lifetimes_on_delete(
    subject: str, lifetimes: DataFrame, steps: DataFrame, deletable_after: str = "born"
) -> DataFrame:
    """Close each lifetime at its first valid delete call, unless a cascade closes it earlier."""
    key = list(SUBJECTS[subject].columns)

    def materialize_for_join(df: DataFrame) -> DataFrame:
        """Materialize for size statistics, so a small ``df`` won't shuffle large ``lifetimes``."""
        return df if is_small_input(lifetimes) else materialize(df)

    deletes = materialize_for_join(
        filter_calls_by_op(steps, f"delete_{subject}").select(*key, "step")
    )
    deletes = lookup_join(deletes, lifetimes.select(*key, deletable_after), key)
    first_deletes = (
        deletes.filter(f"step > {deletable_after}")
        .groupBy(*key)
        .agg(F.min("step").alias("end"))
    )
    joined = lifetimes.join(materialize_for_join(first_deletes), key, "left")
    return joined.withColumn("died", least("died", "end")).drop("end")


def _get_candidate_inserts(
    steps: DataFrame, op: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``op`` calls whose parent rows all exist at the call's step."""
    calls = filter_calls_by_op(steps, op).select(
        "step", *CALL_ORDER, *REQUIRED_ARGUMENTS[op]
    )
    candidates = calls
    for subject, lifetimes in parents.items():
        candidates = with_lifetime_end(subject, candidates, lifetimes, calls).filter(
            f"{subject}_end IS NOT NULL"
        )
    return materialize(candidates)


def _filter_by_authors(users: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(df, users.select("user_id").distinct(), "user_id", "left_semi")


def _find_user_delete_steps(
    delete_requests: DataFrame, content: DataFrame
) -> DataFrame:
    """Return the step of each user's first delete request made while they own no content."""
    deltas = content.selectExpr(
        "user_id", "stack(2, born, 1, died, -1) AS (step, change)"
    )
    deltas = deltas.groupBy("user_id", "step").agg(F.sum("change").alias("change"))
    delete_events = delete_requests.selectExpr(
        "user_id", "step", "0L AS change", "true AS attempt"
    )
    timeline = materialize(union_by_name([deltas, delete_events]))
    timeline = with_running_total(
        timeline, "owns", col("change"), ["step"], within=["user_id"]
    )
    valid_deletes = timeline.filter("attempt AND owns = 0")
    return valid_deletes.groupBy("user_id").agg(F.min("step").alias("died"))


def _find_inserts_after_user_delete(
    steps: DataFrame, delete_steps: DataFrame
) -> DataFrame:
    """Return the steps of the insert calls made after their author was deleted."""
    inserts = filter_calls_by_op(steps, "add_post", "add_comment").select(
        "user_id", "step"
    )
    return (
        lookup_join(inserts, delete_steps, "user_id")
        .filter("step > died")
        .select("step")
    )


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows. Neither may contain duplicates."""
    return (
        union_by_name([left, right])
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
