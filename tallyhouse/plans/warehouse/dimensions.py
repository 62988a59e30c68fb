"""Builders for the six warehouse dimensions.

Surrogate keys are assigned sequentially from 1 in natural key order, so loads are deterministic.
Dimensions retain every source row, including orphans.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    to_date,
    year,
)

from tallyhouse.functions.dates import date_key
from tallyhouse.model.forum import COMMENTS, COMMUNITIES, FLAIRS, POSTS, USERS, VOTES
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_FLAIR,
    DIM_POST,
    DIM_SUB,
    DIM_USER,
)
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.operators.sets import union_by_name
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source

CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Maps each dimension to its source table and the warehouse names of that table's key columns.
_DIMENSION_SOURCES = {
    DIM_USER: (USERS, ("user_id",)),
    DIM_SUB: (COMMUNITIES, ("sub_id",)),
    DIM_FLAIR: (FLAIRS, ("flair_id",)),
    DIM_POST: (POSTS, ("post_id",)),
    DIM_COMMENT: (COMMENTS, ("post_id", "seq")),
}


def get_natural_key(dimension: TableSpec) -> list[str]:
    """Return the dimension's natural key columns."""
    return list(_DIMENSION_SOURCES[dimension][1])


def extract_dimension_members(dimension: TableSpec, forum: Tables) -> DataFrame:
    """Extract a non-date dimension's rows from its source table, without surrogate keys."""
    source_table, natural_key = _DIMENSION_SOURCES[dimension]
    column_mapping = {
        **dict(zip(source_table.key, natural_key)),
        "community_id": "sub_id",
    }
    df = forum[source_table].withColumnsRenamed(column_mapping)
    if "created_date_key" in dimension.columns:
        df = df.withColumn("created_date_key", date_key("created_at"))
    return df.select(*(name for name in dimension.columns if name not in dimension.key))


def assign_surrogate_keys(
    members: DataFrame, dimension: TableSpec, first_key: int = 1
) -> DataFrame:
    """Assign sequential surrogate keys in natural key order, starting at ``first_key``."""
    keyed = assign_sequential_ids(
        members, *dimension.key, get_natural_key(dimension), first_key
    )
    return keyed.select(*dimension.columns)


def build_dimension(
    dimension: TableSpec, forum: Tables, first_key: int = 1
) -> DataFrame:
    """Build a non-date dimension with surrogate keys starting at ``first_key``."""
    return assign_surrogate_keys(
        extract_dimension_members(dimension, forum), dimension, first_key
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(
            f"The calendar can't end on {end}, before its start on {start}."
        )
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return _build_date_attributes(
        offsets.select(date_add(lit(start), col("id").cast("int")))
    )


def build_date_dimension_from_bounds(
    df: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Build the date dimension between two aggregates of ``df``; empty if either bound is null."""
    return _build_date_attributes(
        df.agg(sequence(min_date, max_date).alias("days")).select(explode("days"))
    )


def dim_date_covering(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, extended to cover every post, comment and vote date.

    Facts are never filtered by date, so a fixed date range can leave orphaned date keys.
    """
    forum = Forum(spark, source)
    timestamp_cols = {POSTS: "created_at", COMMENTS: "created_at", VOTES: "voted_at"}
    activity_dates = union_by_name(
        forum[table].select(to_date(column).alias("day"))
        for table, column in timestamp_cols.items()
    )
    min_date = least(F.min("day"), lit(start))
    max_date = greatest(F.max("day"), lit(end))
    return build_date_dimension_from_bounds(activity_dates, min_date, max_date)


def dim_user(spark: SparkSession, source: Source) -> DataFrame:
    """Build the user dimension for all statuses, excluding email and password hash."""
    return build_dimension(DIM_USER, Forum(spark, source))


def dim_sub(spark: SparkSession, source: Source) -> DataFrame:
    """Build the community dimension, including private and empty communities."""
    return build_dimension(DIM_SUB, Forum(spark, source))


def dim_flair(spark: SparkSession, source: Source) -> DataFrame:
    """Build the flair dimension, including unused flairs."""
    return build_dimension(DIM_FLAIR, Forum(spark, source))


def dim_post(spark: SparkSession, source: Source) -> DataFrame:
    """Build the post dimension, referencing author, community and flair by natural key."""
    return build_dimension(DIM_POST, Forum(spark, source))


def dim_comment(spark: SparkSession, source: Source) -> DataFrame:
    """Build the comment dimension, with one surrogate key for each (post_id, seq)."""
    return build_dimension(DIM_COMMENT, Forum(spark, source))


def _build_date_attributes(dates: DataFrame) -> DataFrame:
    return dates.toDF("date_value").select(
        date_key("date_value").alias("date_key"),
        "date_value",
        year("date_value").alias("year"),
        month("date_value").alias("month"),
        dayofmonth("date_value").alias("day"),
    )
