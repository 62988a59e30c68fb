"""Daily user activity and cohort retention reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, date_add, datediff, expr, lead, least, lit

from tallyhouse.functions.dates import month_start, in_date_range
from tallyhouse.functions.values import sum_measures
from tallyhouse.model.forum import COMMENTS, POST_VOTES, POSTS, USERS, VOTES
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.reports.counted import filter_valid_votes
from tallyhouse.plans.warehouse.dimensions import CALENDAR_END, CALENDAR_START, dim_date
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source

_DAYS_PER_WEEK = 7


def report_votes_per_day(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count post votes and distinct voters per calendar day and over a trailing seven-day window.

    All counts are exact, and days without votes are filled with zeros.
    """
    forum = Forum(spark, source)
    votes = forum[POST_VOTES].filter(
        in_date_range("voted_at", start - timedelta(_DAYS_PER_WEEK - 1), end)
    )
    votes = votes.selectExpr("user_id", "post_id", "value", "to_date(voted_at) AS day")
    daily_user_votes = (
        filter_valid_votes(votes, forum)
        .groupBy("user_id", "day")
        .agg(
            expr("count(*) AS votes"),
            expr("count_if(value = 1) AS upvotes"),
            expr("count_if(value = -1) AS downvotes"),
        )
    )

    # Count each voter once per window, on their latest active day in it. An active day applies only
    # until their next one, so days can be pre-aggregated before exploding into rolling windows.
    next_vote_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = (
        daily_user_votes.withColumn(
            "span", least(datediff(next_vote_day, "day"), lit(_DAYS_PER_WEEK))
        )
        .groupBy("day", "span")
        .agg(*sum_measures("votes", "upvotes", "downvotes"), count("*").alias("voters"))
        .selectExpr("*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS age")
    )
    daily_measures = ("votes", "upvotes", "downvotes", "voters")
    daily_totals = spans.groupBy(date_add("day", "age").alias("date_value")).agg(
        *(
            expr(f"sum({measure}) FILTER (WHERE age = 0) AS {measure}")
            for measure in daily_measures
        ),
        expr("sum(votes) AS votes_7d"),
        expr("sum(voters) FILTER (WHERE age < span) AS voters_7d"),
    )
    calendar = dim_date(spark, start, end).select("date_value")
    return calendar.join(daily_totals, "date_value", "left").fillna(0)


def report_user_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention by signup cohort: the share who posted, commented or voted."""
    forum = Forum(spark, source)
    timestamp_cols = {POSTS: "created_at", COMMENTS: "created_at", VOTES: "voted_at"}
    monthly_active_users = union_by_name(
        forum[table].select("user_id", month_start(timestamp_col).alias("month"))
        for table, timestamp_col in timestamp_cols.items()
    ).distinct()
    user_cohorts = forum[USERS].select(
        col("id").alias("user_id"), month_start("created_at").alias("cohort_month")
    )
    retained = (
        monthly_active_users.join(user_cohorts, "user_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    return retained.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )
