"""Streaming aggregations of user activity: hourly vote counts and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import time_bucket_start
from tallyhouse.model.forum import CALL_ORDER, CALLS, POSTS
from tallyhouse.model.spec import BIGINT, DATE, TIMESTAMP, TableSpec, fields
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.sets import union_and_sum
from tallyhouse.plans.forum.calls import filter_calls_by_op
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source, writes_to_target
from tallyhouse.streaming.changelog import ChangeLog, add_to_totals, read_totals
from tallyhouse.streaming.feeds import (
    DEFAULT_BATCH_MB,
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)
from tallyhouse.streaming.redeliveries import deduplicating_batch_writer

SESSION_GAP_MINUTES = 30

HOURLY_VOTES = TableSpec(
    "hourly_votes",
    "Vote calls per community and clock hour, in one folder per day.",
    fields(
        community_id=BIGINT,
        hour_start=TIMESTAMP,
        calls=BIGINT,
        upvotes=BIGINT,
        downvotes=BIGINT,
        withdrawals=BIGINT,
        day=DATE,
    ),
    key=("day", "community_id", "hour_start"),
    partition_by=("day",),
)

USER_SESSIONS = TableSpec(
    "user_sessions",
    "Members' visits. One that was merged into an earlier visit remains with no calls.",
    fields(
        user_id=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        calls=BIGINT,
        vote_calls=BIGINT,
    ),
    key=("user_id", "session_start"),
)


def count_hourly_votes(calls: DataFrame, posts: DataFrame) -> DataFrame:
    """Count deduplicated vote calls by community and hour, aggregating per post before the join."""
    hour_start = time_bucket_start("called_at", 60).alias("hour_start")
    post_counts = calls.groupBy(
        "post_id", hour_start, to_date("called_at").alias("day")
    ).agg(
        expr("count(*) AS calls"),
        expr("count_if(op = 'vote' AND value = 1) AS upvotes"),
        expr("count_if(op = 'vote' AND value = -1) AS downvotes"),
        expr("count_if(op = 'unvote') AS withdrawals"),
    )
    posts = prefilter_by_keys(
        posts.selectExpr("id AS post_id", "community_id"), calls.select("post_id")
    )
    joined_df = post_counts.join(posts, "post_id")
    return union_and_sum([joined_df.drop("post_id")], by=HOURLY_VOTES.key)


def hourly_votes_writer(
    calls: DataFrame, posts: DataFrame, target: str
) -> DataStreamWriter:
    """Return a writer that incrementally updates the ``hourly_votes`` table in ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            count_hourly_votes(batch_df, posts), HOURLY_VOTES, target, batch_id
        )

    votes = filter_calls_by_op(calls, "vote", "unvote").select(
        *CALL_ORDER, "op", "post_id", "value"
    )
    return deduplicating_batch_writer(
        votes, "event_id", "called_at", target, HOURLY_VOTES.name, process_batch
    )


def compute_session_changes(
    sessions: DataFrame, calls: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated sessions, plus zero-call tombstones for those merged into another.

    Calls in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated
    per bucket. This bounds a user's window partition by the number of buckets, even under skew.
    """
    buckets = calls.groupBy("user_id", time_bucket_start("called_at", gap_minutes)).agg(
        expr("min(called_at) AS session_start"),
        expr("max(called_at) AS session_end"),
        expr("count(*) AS calls"),
        expr("count_if(op = 'vote') AS vote_calls"),
    )
    intervals = sessions.selectExpr("*", "false AS new")
    intervals = intervals.unionByName(
        buckets.selectExpr(*sessions.columns, "true AS new")
    )

    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("session_start") <= max_prev_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    intervals = intervals.withColumn(
        "opens", when(within_gap, None).otherwise(col("session_start"))
    )
    intervals = intervals.withColumn("joins", F.max("opens").over(user_window))

    # Each interval counts toward its merged session; an absorbed session also tombstones its key.
    keys_expr = (
        "if(new OR joins = session_start, array(joins), array(joins, session_start))"
    )
    return (
        intervals.withColumn("session_start", explode(expr(keys_expr)))
        .groupBy("user_id", "session_start")
        .agg(
            expr("max(session_end) AS session_end"),
            expr("sum(if(joins = session_start, calls, 0)) AS calls"),
            expr("sum(if(joins = session_start, vote_calls, 0)) AS vote_calls"),
            expr("any(new OR joins <> session_start) AS changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def user_sessions_writer(
    calls: DataFrame, target: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Return a writer that upserts sessions into ``target``; see :func:`read_sessions`."""
    changelog = ChangeLog(calls.sparkSession, USER_SESSIONS, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # session_end never decreases, so entries that end before the cutoff needn't be merged.
        cutoff = batch_df.agg(
            F.min("called_at") - make_dt_interval(mins=lit(gap_minutes))
        )
        recent_df = changelog.entries(batch_id - 1).filter(
            col("session_end") >= cutoff.scalar()
        )
        existing_df = lookup_join(
            recent_df, batch_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        existing_df = changelog.merge(existing_df).filter("calls > 0")
        changelog.write(
            compute_session_changes(existing_df, batch_df, gap_minutes), batch_id
        )

    # In a delete_user call, user_id is the deleted user rather than the caller.
    user_calls = calls.filter("user_id IS NOT NULL AND op <> 'delete_user'")
    user_calls = user_calls.select(*CALL_ORDER, "op", "user_id")
    return deduplicating_batch_writer(
        user_calls, "event_id", "called_at", target, USER_SESSIONS.name, process_batch
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return the sessions that a stream has written to ``target`` so far, including open ones."""
    return ChangeLog(spark, USER_SESSIONS, target).read().filter("calls > 0")


@writes_to_target
def stream_hourly_votes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Count vote calls per community and hour as they arrive, for a live chart.

    Every distinct call on an existing post is counted in its event-time hour, even if it arrives
    late or a later call supersedes it.
    """
    forum = Forum(spark, source)
    calls = read_table_stream(forum, CALLS, target, batches, batch_mb)
    run_available_now(hourly_votes_writer(calls, forum[POSTS], target))
    return read_totals(spark, HOURLY_VOTES, target)


@writes_to_target
def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each user's calls as they arrive, to track engagement and bursts of votes.

    A session ends after more than ``gap_minutes`` of inactivity. A late-arriving call can extend a
    session or merge two.
    """
    calls = read_table_stream(Forum(spark, source), CALLS, target, batches, batch_mb)
    run_available_now(user_sessions_writer(calls, target, gap_minutes))
    return read_sessions(spark, target)
