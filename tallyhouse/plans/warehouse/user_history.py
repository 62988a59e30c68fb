"""SCD Type 2 history of usernames and statuses, and a call fact with point-in-time user keys.

Changes and calls can be heavily skewed toward one user, so no window is partitioned by user alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, max_by, struct, when

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.forum import CALLS, USER_CHANGES, USERS
from tallyhouse.model.warehouse import DIM_USER_HISTORY, FACT_USER_CALLS
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids, with_previous_values
from tallyhouse.operators.sets import union_by_name
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

TRACKED_COLUMNS = ("username", "status")


def get_latest_values(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest non-null value of each tracked column per group."""
    order = struct("changed_at", "change_id")
    agg_exprs = (
        max_by(name, when(isnotnull(name), order)).alias(name)
        for name in TRACKED_COLUMNS
    )
    return changes.groupBy(*group_cols).agg(*agg_exprs)


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``users`` updated with the latest username and status from ``changes``."""
    latest = get_latest_values(changes, "user_id").toDF(
        "id", *(f"new_{name}" for name in TRACKED_COLUMNS)
    )
    updated_cols = {name: coalesce(f"new_{name}", name) for name in TRACKED_COLUMNS}
    return (
        users.join(latest, "id", "left")
        .withColumns(updated_cols)
        .select(*users.columns)
    )


def build_user_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each user's initial version, plus one per timestamp where a tracked value changes."""
    initial_versions = users.selectExpr("id AS user_id", *TRACKED_COLUMNS)
    timeline = union_by_name(
        [initial_versions, get_latest_values(changes, "user_id", "changed_at")]
    )
    timeline = with_previous_values(
        materialize(timeline), TRACKED_COLUMNS, ["changed_at"], within=["user_id"]
    )
    change_conditions = (
        f"{name} IS NOT NULL AND {name} IS DISTINCT FROM previous_{name}"
        for name in TRACKED_COLUMNS
    )
    versions = timeline.filter(
        " OR ".join(["changed_at IS NULL", *change_conditions])
    ).selectExpr(
        "user_id",
        "changed_at AS valid_from",
        *(f"coalesce({name}, previous_{name}) AS {name}" for name in TRACKED_COLUMNS),
    )
    versions = assign_sequential_ids(
        materialize(versions), "version", ["valid_from"], within=["user_id"]
    )
    versions = materialize(versions)
    end_times = versions.selectExpr(
        "user_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    keyed = assign_sequential_ids(versions, "user_key", ["valid_from", "user_id"])
    history = keyed.join(
        end_times.filter("version > 0"), ["user_id", "version"], "left"
    )
    return history.withColumn("is_current", isnull("valid_to"))


def build_user_call_fact(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate calls and as-of join them to the user version in effect at call time.

    A change with the same timestamp as a call is applied first.
    """
    version_struct = struct("user_key", "status").alias("held")
    versions = history.select(
        "user_id", col("valid_from").alias("time"), version_struct
    )
    distinct_calls = calls.selectExpr(
        "user_id", "called_at AS time", "event_id", "op"
    ).distinct()
    timeline = materialize(union_by_name([versions, distinct_calls]))
    forward_filled = with_previous_values(
        timeline, ["held"], ["time", "event_id"], within=["user_id"]
    )
    current_statuses = history.filter("is_current").selectExpr(
        "user_id", "status AS current_status"
    )
    df = lookup_join(
        forward_filled.filter("event_id IS NOT NULL"),
        current_statuses,
        "user_id",
        profile=timeline,
    )
    return df.select("*", "previous_held.*", date_key("time").alias("date_key"))


@writes_to_target
def dim_user_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of usernames and statuses, with validity intervals.

    Initial versions use the stored values and have no start time. Changes are applied in timestamp
    and ID order, keeping only the final values at each timestamp. Changes for null or unknown users
    are quarantined. Surrogate keys are assigned to initial versions by user ID, then to the rest by
    timestamp, so later changes do not affect existing keys.
    """
    return _write_history(Forum(spark, source), target)


@writes_to_target
def fact_user_calls(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the user history and the call fact, to show activity by suspended or deleted users.

    Each distinct call by a known user gets both the ``status`` at call time and the current status.
    ``delete_user`` calls are excluded because their user is the target rather than the caller.
    """
    forum = Forum(spark, source)
    calls = forum[CALLS].filter("user_id IS NOT NULL AND op <> 'delete_user'")
    fact = build_user_call_fact(calls, _write_history(forum, target))
    return overwrite_table(fact, FACT_USER_CALLS, target)


def _write_history(forum: Forum, target: str) -> DataFrame:
    users, changes = forum[USERS], forum[USER_CHANGES]
    flagged = flag_matches(
        changes.distinct(), users.selectExpr("id AS user_id"), "known", changes
    )
    rejection_rules = {"missing_user": isnull("user_id"), "unknown_user": ~col("known")}
    validated = materialize(
        flagged.withColumn("reason", first_matching_label(rejection_rules))
    )
    tables = {
        DIM_USER_HISTORY: build_user_versions(users, accepted(validated)),
        USER_CHANGES.quarantine(): get_rejected_rows(validated),
    }
    return overwrite_tables(tables, target)[DIM_USER_HISTORY]
