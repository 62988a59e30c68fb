"""Daily activity snapshots for each post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from tallyhouse.functions.dates import date_key
from tallyhouse.model.forum import COMMENTS, POST_VOTES, POSTS
from tallyhouse.model.spec import BIGINT, INT, TableSpec, fields
from tallyhouse.operators.sets import union_and_sum
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.tables import overwrite_table
from tallyhouse.sources.targets import Source, writes_to_target

POST_SNAPSHOT = TableSpec(
    "post_daily_snapshot",
    "One row per post and day with activity: that day's comments and votes, and the totals so far.",
    fields(
        post_id=BIGINT,
        date_key=INT,
        comment_count=BIGINT,
        vote_count=BIGINT,
        day_score=BIGINT,
        running_comments=BIGINT,
        running_score=BIGINT,
    ),
    key=("post_id", "date_key"),
)


def build_post_history(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return a row for each day on which a stored post was created, commented on or voted on."""

    def select_activity(df: DataFrame, timestamp_col: str, *measures: str) -> DataFrame:
        date_key_col = date_key(timestamp_col).alias("date_key")
        return df.filter(isnotnull(timestamp_col)).select(
            "post_id", date_key_col, *map(expr, measures)
        )

    posts = posts.withColumnRenamed("id", "post_id")
    daily_activity = union_and_sum(
        [
            select_activity(posts, "created_at"),
            select_activity(comments, "created_at", "1 AS comment_count"),
            select_activity(votes, "voted_at", "1 AS vote_count", "value AS day_score"),
        ],
        by=POST_SNAPSHOT.key,
    )
    # Pre-aggregating to one row per post and day limits window skew from hot posts.
    running_window = Window.partitionBy("post_id").orderBy("date_key")
    return daily_activity.join(posts, "post_id", "left_semi").withColumns(
        {
            "running_comments": F.sum("comment_count").over(running_window),
            "running_score": F.sum("day_score").over(running_window),
        }
    )


@writes_to_target
def post_daily_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each post's daily comment and vote counts, with running totals.

    Scores are derived from votes to show changes over time. Days without activity are omitted.
    """
    forum = Forum(spark, source)
    history = build_post_history(forum[POSTS], forum[COMMENTS], forum[POST_VOTES])
    return overwrite_table(history, POST_SNAPSHOT, target)
