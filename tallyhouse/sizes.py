"""Checks of a frame's size against ``spark.sql.autoBroadcastJoinThreshold``.

They use the estimates that ``explain("cost")`` shows, which come from file sizes, and run no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.session import get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for Spark to broadcast it in a join."""
    return _estimate_plan_bytes(df) <= _get_broadcast_threshold(df)


def max_broadcast_words(df: DataFrame) -> int:
    """Return the broadcast threshold in 64-bit words, or 0 if broadcasting is disabled."""
    return max(_get_broadcast_threshold(df), 0) // 8


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is small enough to ignore skew."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def choose_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count for ``df``, for cases where AQE must not choose it.

    The count starts at one per core and scales with input size, capped at
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    partitions_by_size = estimate_input_bytes(df) // max(
        _get_broadcast_threshold(df), 1
    )
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of all inputs to ``df``."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )


def _estimate_plan_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
