"""Structured Streaming versions of the jobs whose input arrives continuously.

Feeds have at-least-once delivery and can be days late, and no row may be dropped by a watermark.
Each stream's result is therefore independent of arrival order and micro-batch boundaries.

A ``*_writer`` function turns any streaming DataFrame into a writer that the caller starts with a
trigger of their choice. A ``stream_*`` job runs that writer until it has processed all available
files in a source folder; when rerun with the same target, it resumes from its checkpoint.
"""

from tallyhouse.streaming.activity import stream_hourly_votes, stream_user_sessions
from tallyhouse.streaming.banking import (
    stream_daily_turnover,
    stream_welcome_transactions,
)
from tallyhouse.streaming.scores import stream_comment_scores, stream_post_scores

__all__ = [
    "stream_comment_scores",
    "stream_daily_turnover",
    "stream_hourly_votes",
    "stream_post_scores",
    "stream_user_sessions",
    "stream_welcome_transactions",
]
