"""Apply subscribe and unsubscribe calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.model.forum import CALL_ORDER, CALLS, COMMUNITIES, SUBSCRIPTIONS
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.sets import get_latest_per_key, union_by_name
from tallyhouse.plans.forum.calls import (
    REJECTED_CALLS,
    filter_calls_by_op,
    validate_calls,
)
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target


def compute_subscription_changes(
    subscriptions: DataFrame, calls: DataFrame
) -> DataFrame:
    """Flag whether each subscription in either input exists ``before`` and ``after`` the calls.

    The latest call per key determines the final state. Existing subscriptions keep their ``since``;
    new ones use that call's timestamp. If the calls are small enough to broadcast, only the
    subscriptions they reference are shuffled.
    """
    key = list(SUBSCRIPTIONS.key)
    latest_calls = get_latest_per_key(
        calls.select(*key, *CALL_ORDER, "op"), key, CALL_ORDER
    )
    existing = subscriptions.withColumn("stored", lit(True)).join(
        latest_calls, key, "left"
    )
    new = latest_calls.join(
        prefilter_by_keys(subscriptions, calls.select(*key)), key, "left_anti"
    )
    return union_by_name([existing, new]).selectExpr(
        *key,
        "if(stored, since, called_at) AS since",
        "stored IS NOT NULL AS before",
        "op IS DISTINCT FROM 'unsubscribe' AS after",
    )


@writes_to_target
def merge_subscriptions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the subscription calls, and write the subscriptions and updated subscriber counts.

    Calls without a known user and community are rejected. Returns each community's ``joined``,
    ``departed`` and current subscriber counts.
    """
    forum = Forum(spark, source)
    calls = filter_calls_by_op(forum[CALLS], "subscribe", "unsubscribe")
    validated = materialize(validate_calls(calls, forum, "user", "community"))
    changes = materialize(
        compute_subscription_changes(forum[SUBSCRIPTIONS], accepted(validated))
    )

    counts = changes.groupBy(col("community_id").alias("id")).agg(
        expr("count_if(after AND NOT before) AS joined"),
        expr("count_if(before AND NOT after) AS departed"),
        expr("count_if(after) AS subscribers_count"),
    )
    count_columns = counts.columns[1:]
    communities = (
        forum[COMMUNITIES].drop("subscribers_count").join(counts, "id", "left")
    )
    communities = communities.fillna(0, count_columns)
    overwrite_tables(
        {
            SUBSCRIPTIONS: changes.filter("after"),
            COMMUNITIES: communities,
            REJECTED_CALLS: get_rejected_rows(validated),
        },
        target,
    )
    return communities.selectExpr("id AS community_id", *count_columns)
