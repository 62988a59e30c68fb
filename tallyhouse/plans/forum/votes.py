"""Merge vote calls into the existing votes and keep scores in sync.

Each user has at most one vote per post or comment, with last-write-wins semantics. Calls are
ordered by event time and id, not by arrival. An existing vote takes precedence only over strictly
older calls. The jobs that cast votes also record the latest call per vote, including tombstones for
withdrawals, so late or duplicate calls in later runs are handled safely.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyhouse.functions.values import total
from tallyhouse.model.forum import CALLS, COMMENT_VOTES, POST_VOTES, VOTES
from tallyhouse.model.spec import BIGINT, BOOLEAN, TableSpec, fields
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.joins import prefilter_by_keys, join_with_bitmap_filter
from tallyhouse.operators.sets import get_latest_per_key, union_by_name, union_and_sum
from tallyhouse.plans.forum.calls import (
    BAD_VOTE_VALUE,
    REJECTED_CALLS,
    SUBJECTS,
    filter_calls_by_op,
    validate_calls,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

WRITE_ORDER = ("voted_at", "event_id")
"""Columns that order the changes to a single vote."""

_UPSERT_CONDITION = "(change.voted_at >= coalesce(stored.voted_at, change.voted_at))"


@dataclass(frozen=True)
class VoteKind:
    """Post votes or comment votes, which differ only in the key of the content they reference."""

    subject: str
    votes: TableSpec

    @property
    def rated(self) -> TableSpec:
        """The parent table referenced by the votes."""
        return SUBJECTS[self.subject].parent

    @property
    def rated_key(self) -> list[str]:
        """The foreign key columns from a vote or call to its post or comment."""
        return list(SUBJECTS[self.subject].columns)

    @property
    def last_changes(self) -> TableSpec:
        """The table that stores the latest accepted call for each vote."""
        return TableSpec(
            f"last_{self.subject}_vote_changes",
            f"The last word of each member on each {self.subject}, which may be a withdrawal.",
            (*self.votes.fields, *fields(event_id=BIGINT, withdrawn=BOOLEAN)),
            key=self.votes.key,
        )

    def share_of(self, df: DataFrame) -> DataFrame:
        """Filter to rows of this kind, where a null ``seq`` identifies a post."""
        return df.filter(
            "seq IS NOT NULL" if "seq" in self.rated_key else "seq IS NULL"
        )

    def calls_in(self, calls: DataFrame) -> DataFrame:
        """Filter to the ``vote`` and ``unvote`` calls of this kind."""
        return self.share_of(filter_calls_by_op(calls, "vote", "unvote"))

    def keyed_like_votes(self, content: DataFrame) -> DataFrame:
        """Rename the post or comment key columns to match the vote table."""
        return content.withColumnsRenamed(dict(zip(self.rated.key, self.rated_key)))

    def set_scores(
        self, content: DataFrame, scores: DataFrame, column: str = "score"
    ) -> DataFrame:
        """Update the score of each matching post or comment from ``column`` in ``scores``."""
        key = list(self.rated.key)
        new_scores = scores.select(*self.rated_key, column).toDF(*key, "fresh_score")
        joined = join_with_bitmap_filter(
            content, new_scores, key, lambda df: df.join(new_scores, key, "left")
        )
        return joined.withColumn("score", coalesce("fresh_score", "score")).select(
            *content.columns
        )


POST_VOTE_KIND = VoteKind("post", POST_VOTES)
COMMENT_VOTE_KIND = VoteKind("comment", COMMENT_VOTES)
VOTE_KINDS = (POST_VOTE_KIND, COMMENT_VOTE_KIND)


def extract_vote_changes(calls: DataFrame, table: TableSpec) -> DataFrame:
    """Convert well-formed vote calls into change records for a vote table.

    Each record has the table's key, ``voted_at``, ``event_id``, ``value`` and ``withdrawn``.
    """
    well_formed = filter_calls_by_op(calls, "vote", "unvote").filter(
        f"user_id IS NOT NULL AND post_id IS NOT NULL AND NOT ({BAD_VOTE_VALUE})"
    )
    return well_formed.selectExpr(
        *table.key,
        "called_at AS voted_at",
        "event_id",
        "value",
        "op = 'unvote' AS withdrawn",
    )


def merge_votes(votes: DataFrame, changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the votes after applying the upserts and deletes in ``changes``.

    The changes only filter the existing votes, so a small batch is broadcast and the votes are not
    shuffled. A large batch shuffles only the votes it may match and those newer than its earliest
    change, since no others can take precedence over a change.
    """
    join_condition = " AND ".join(
        f"stored.{field.name} {'=' if field.required else '<=>'} change.{field.name}"
        for field in table.pick(*table.key)
    )
    existing = votes.select(*table.columns).alias("stored")
    latest = get_latest_per_key(changes, table.key, WRITE_ORDER).alias("change")

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.join(
            latest, expr(f"{join_condition} AND {_UPSERT_CONDITION}"), "left_anti"
        )

    unchanged = join_with_bitmap_filter(existing, changes, table.key, drop_superseded)
    recent = existing.filter(
        col("voted_at") > changes.select(F.min("voted_at")).scalar()
    )
    newer = recent.join(
        latest, expr(f"{join_condition} AND NOT {_UPSERT_CONDITION}"), "left_semi"
    )
    upserts = latest.filter("NOT withdrawn").join(
        newer, expr(join_condition), "left_anti"
    )
    return unchanged.unionByName(upserts.select(*table.columns))


def aggregate_votes(votes: DataFrame, kind: VoteKind) -> DataFrame:
    """Return ``score`` and ``vote_count`` (including null values) per voted-on post or comment."""
    return votes.groupBy(*kind.rated_key).agg(
        total("value").alias("score"), count("*").alias("vote_count")
    )


def aggregate_votes_with_changes(
    votes: DataFrame, change_dfs: Sequence[DataFrame], kind: VoteKind
) -> DataFrame:
    """Like :func:`aggregate_votes`, but also count ``change_dfs`` rows per key as ``changes``."""
    key = kind.rated_key
    changes = [df.selectExpr(*key, "1 AS changes") for df in change_dfs]
    return union_and_sum(
        [votes.selectExpr(*key, "value AS score", "1 AS vote_count"), *changes], key
    )


def aggregate_votes_for_changed_keys(
    votes: DataFrame, change_dfs: Sequence[DataFrame], kind: VoteKind
) -> DataFrame:
    """Materialize :func:`aggregate_votes_with_changes`, prefiltered to keys in ``change_dfs``."""
    keys = materialize(union_by_name(df.select(*kind.rated_key) for df in change_dfs))
    return materialize(
        aggregate_votes_with_changes(
            prefilter_by_keys(votes, keys), [keys], kind
        ).filter("changes > 0")
    )


def refresh_scores(
    content: DataFrame,
    votes: DataFrame,
    change_dfs: Sequence[DataFrame],
    kind: VoteKind,
) -> DataFrame:
    """Recompute the scores of the posts or comments referenced in any of ``change_dfs``.

    Each affected score becomes the sum of the row's ``votes``, or 0 if it has none. Other rows keep
    their stored score, even if stale. The new scores are materialized first so that a small set can
    be broadcast, avoiding a shuffle of the wide rows.
    """
    return kind.set_scores(
        content, aggregate_votes_for_changed_keys(votes, change_dfs, kind)
    )


def upsert_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the vote calls into the existing votes and return each user's current votes.

    Covers both posts and comments. Does not check that the voter, post or comment exists.
    """
    forum = Forum(spark, source)
    return merge_votes(forum[VOTES], extract_vote_changes(forum[CALLS], VOTES), VOTES)


@writes_to_target
def cast_post_votes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the vote calls on posts, and write the votes and the posts with refreshed scores.

    Calls with an invalid value or an unknown voter or post are rejected. Returns every post with
    its score, vote count and a ``touched`` flag, set if an accepted call references it.
    """
    return _apply_vote_calls(Forum(spark, source), target, POST_VOTE_KIND)


@writes_to_target
def cast_comment_votes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the vote calls on comments, and write the votes and the comments with refreshed scores.

    Calls with an invalid value or an unknown voter or comment are rejected. Returns every comment
    with its score, vote count and a ``touched`` flag, set if an accepted call references it.
    """
    return _apply_vote_calls(Forum(spark, source), target, COMMENT_VOTE_KIND)


def _apply_vote_calls(forum: Forum, target: str, kind: VoteKind) -> DataFrame:
    key = kind.rated_key
    validated = materialize(
        validate_calls(kind.calls_in(forum[CALLS]), forum, "user", kind.subject)
    )
    changes = extract_vote_changes(accepted(validated), kind.votes)
    all_changes = union_by_name(
        [forum.or_empty(kind.last_changes), changes.withColumn("new", lit(True))]
    )
    latest = get_latest_per_key(all_changes, kind.votes.key, [*WRITE_ORDER, "new"])
    tables = {
        kind.votes: merge_votes(forum[kind.votes], latest.filter("new"), kind.votes),
        kind.last_changes: latest,
        REJECTED_CALLS: get_rejected_rows(validated),
    }
    written = overwrite_tables(tables, target)

    vote_totals = materialize(
        aggregate_votes_with_changes(written[kind.votes], [changes], kind)
    )
    rescored = kind.set_scores(forum[kind.rated], vote_totals.filter("changes > 0"))
    return (
        kind.keyed_like_votes(overwrite_table(rescored, kind.rated, target))
        .join(vote_totals.drop("score"), key, "left")
        .fillna(0, ["changes", "vote_count"])
        .selectExpr(*key, "changes > 0 AS touched", "score", "vote_count")
    )
