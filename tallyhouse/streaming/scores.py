"""Incrementally maintain votes and scores from a stream of vote calls.

A vote can change at any time, so its state can never be evicted. Votes are therefore stored in a
table rather than in streaming state, with withdrawn votes kept as tombstones so that a late, older
call cannot overwrite newer state. The table is bucketed by post, so a batch reads only the buckets
that contain its posts. Scores are updated with per-batch deltas.
"""

from __future__ import annotations

from dataclasses import replace
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.model.forum import CALLS
from tallyhouse.model.spec import BIGINT, Tables, TableSpec, fields
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.sets import union_by_name, union_and_sum
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.calls import REJECTED_CALLS, validate_calls
from tallyhouse.plans.forum.votes import (
    COMMENT_VOTE_KIND,
    POST_VOTE_KIND,
    WRITE_ORDER,
    VoteKind,
    aggregate_votes,
    extract_vote_changes,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.targets import Source, writes_to_target
from tallyhouse.streaming.changelog import ChangeLog, BucketedChangeLog, TotalsLog
from tallyhouse.streaming.feeds import (
    DEFAULT_BATCH_MB,
    DEFAULT_BATCHES,
    run_available_now,
    foreach_batch_writer,
    read_table_stream,
)


class StreamingVoteTables:
    """The votes, scores and rejected calls tables in ``target`` for one kind of vote."""

    def __init__(self, spark: SparkSession, kind: VoteKind, target: str):
        self.spark, self.kind = spark, kind
        votes_spec = replace(kind.last_changes, name=f"live_{kind.subject}_votes")
        scores_spec = TableSpec(
            f"live_{kind.subject}_scores",
            f"What each batch adds to the score and the number of votes of a {kind.subject}.",
            (
                *kind.votes.pick(*kind.rated_key),
                *fields(score=BIGINT, vote_count=BIGINT, touches=BIGINT),
            ),
            key=tuple(kind.rated_key),
        )
        rejected_spec = replace(
            REJECTED_CALLS, name=f"live_{kind.subject}_calls_rejected", key=CALLS.key
        )
        self._votes = BucketedChangeLog(spark, votes_spec, target, by="post_id")
        self._scores = TotalsLog(spark, scores_spec, target)
        self._rejected = ChangeLog(spark, rejected_spec, target)

    def votes(self) -> DataFrame:
        """Return the current votes, excluding withdrawn ones."""
        return (
            self._votes.read().filter("NOT withdrawn").select(*self.kind.votes.columns)
        )

    def scores(self) -> DataFrame:
        """Return each ``score`` and ``vote_count``, and whether an accepted call ``touched`` it."""
        return (
            self._scores.read()
            .withColumn("touched", expr("touches > 0"))
            .drop("touches")
        )

    def rejected_calls(self) -> DataFrame:
        """Return the deduplicated rejected calls, each with its ``reason``."""
        return self._rejected.read()

    def start_from(self, stored_votes_df: DataFrame) -> None:
        """Write the stored votes and their aggregates as version 0, unless already initialized.

        Stored votes have a null event id, so a call with the same timestamp takes precedence.
        """
        votes_df = stored_votes_df.selectExpr(
            "*", "NULL AS event_id", "false AS withdrawn"
        )
        scores_df = aggregate_votes(stored_votes_df, self.kind).withColumn(
            "touches", lit(0)
        )
        writes = []
        if self._votes.last_version() is None:
            writes.append(lambda: self._votes.start(votes_df))
        if not self._scores.versions.finished():
            writes.append(lambda: self._scores.write(scores_df, 0))
        run_in_parallel(self.spark, writes, call)

    def apply(self, validated_calls_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of calls, advancing votes and scores to version ``batch_id + 1``."""
        with cached(validated_calls_df):
            # Finding the buckets also gives Spark the batch's size statistics, so a small batch is
            # broadcast in the join, which avoids shuffling the votes.
            changes_df = extract_vote_changes(
                accepted(validated_calls_df), self.kind.votes
            )
            buckets = self._votes.parts_of(changes_df, batch_id)
            with cached(
                self._moves(changes_df, self._votes.entries(batch_id, buckets))
            ) as transitions_df:
                votes_df = transitions_df.select(*self.kind.votes.key, "after.*")
                writes = [
                    lambda: self._rejected.write(
                        get_rejected_rows(validated_calls_df), batch_id
                    ),
                    lambda: self._votes.write(votes_df, batch_id + 1, buckets),
                    lambda: self._scores.write(
                        self._differences(transitions_df), batch_id + 1
                    ),
                ]
                run_in_parallel(self.spark, writes, call)

    def _moves(self, changes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        """Return each affected vote's state ``before`` (null if new) and ``after`` the changes."""
        key_cols = self.kind.votes.key
        existing_df = entries_df.join(
            changes_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
        )
        state = struct(*WRITE_ORDER, "value", "withdrawn")
        return (
            union_by_name([existing_df, changes_df])
            .groupBy(*key_cols)
            .agg(
                F.max(when(isnotnull("version"), state)).alias("before"),
                F.max(state).alias("after"),
            )
        )

    def _differences(self, transitions_df: DataFrame) -> DataFrame:
        """Aggregate vote transitions into score and vote count deltas per post or comment."""
        key_cols = self.kind.rated_key
        signed_votes_df = transitions_df.selectExpr(
            *key_cols, "stack(2, before, -1, after, 1) AS (vote, sign)"
        )
        deltas_df = signed_votes_df.selectExpr(
            *key_cols,
            "if(NOT vote.withdrawn, sign * vote.value, 0) AS score",
            "if(NOT vote.withdrawn, sign, 0) AS vote_count",
            "1 AS touches",
        )
        return union_and_sum([deltas_df], by=key_cols)


def vote_score_writer(
    calls_df: DataFrame, forum: Tables, kind: VoteKind, target: str
) -> DataStreamWriter:
    """Return a writer that applies streamed calls to :class:`StreamingVoteTables` in ``target``."""
    StreamingVoteTables(calls_df.sparkSession, kind, target).start_from(
        forum[kind.votes]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_calls_df = validate_calls(batch_df, forum, "user", kind.subject)
        StreamingVoteTables(batch_df.sparkSession, kind, target).apply(
            validated_calls_df, batch_id
        )

    return foreach_batch_writer(
        kind.calls_in(calls_df), target, f"{kind.subject}_scores", process_batch
    )


@writes_to_target
def stream_post_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Update post votes and scores as calls arrive, using the ``cast_post_votes`` rules.

    Returns the final score and vote count of each post referenced by an accepted call.
    """
    return _run_vote_score_stream(
        Forum(spark, source), target, batches, batch_mb, POST_VOTE_KIND
    )


@writes_to_target
def stream_comment_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Update comment votes and scores as calls arrive, using the ``cast_comment_votes`` rules.

    Returns the final score and vote count of each comment referenced by an accepted call.
    """
    return _run_vote_score_stream(
        Forum(spark, source), target, batches, batch_mb, COMMENT_VOTE_KIND
    )


def _run_vote_score_stream(
    forum: Forum, target: str, batches: int, batch_mb: float, kind: VoteKind
) -> DataFrame:
    calls_df = read_table_stream(forum, CALLS, target, batches, batch_mb)
    run_available_now(vote_score_writer(calls_df, forum, kind, target))
    return (
        StreamingVoteTables(forum.spark, kind, target)
        .scores()
        .filter("touched")
        .drop("touched")
    )
