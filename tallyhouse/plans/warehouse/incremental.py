"""Incremental warehouse loads that preserve existing surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.model.forum import CALLS, COMMENTS, POST_VOTES, POSTS, USERS
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_POST,
    DIM_SUB,
    DIM_USER,
    FACT_POST_VOTE,
)
from tallyhouse.operators.integrity import accepted, get_rejected_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import get_latest_per_key, union_by_name, union_and_sum
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.calls import REJECTED_CALLS, validate_calls
from tallyhouse.plans.forum.votes import (
    POST_VOTE_KIND,
    WRITE_ORDER,
    merge_votes,
    extract_vote_changes,
)
from tallyhouse.plans.warehouse.dimensions import build_dimension
from tallyhouse.plans.warehouse.facts import get_lookup_dimensions, build_post_vote_fact
from tallyhouse.plans.warehouse.load import (
    get_batched_comment_dimension,
    load_warehouse,
    partitioned_by_date,
)
from tallyhouse.plans.warehouse.members import find_new_members, get_next_surrogate_key
from tallyhouse.sources import files
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.partitions import PartitionedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    WrittenTables,
    conform_to_schema,
    table_path,
    write_table,
)
from tallyhouse.sources.targets import Source, writes_to_target

FIRST_LOAD_CUTOFF = date(2025, 12, 1)

_PARTITIONED_FACT = partitioned_by_date(FACT_POST_VOTE)


def update_post_vote_fact(forum: Tables, calls: DataFrame, folder: str) -> DataFrame:
    """Apply vote calls to the post-vote fact in ``folder``, rewriting only affected partitions.

    The fact has no timestamps, so calls are compared with the forum's stored votes and previously
    applied changes, which are saved alongside the fact. ``calls`` can therefore contain either new
    calls only or all calls since the full load. Calls that fail dimension lookups are quarantined.

    Returns:
        The deleted and inserted fact rows, distinguished by the ``added`` column.
    """
    spark = calls.sparkSession
    key = list(FACT_POST_VOTE.key)
    fact = PartitionedTable(spark, _PARTITIONED_FACT, folder)
    fact.finish_interrupted_update()
    applied_changes = BatchedTable(
        spark, POST_VOTE_KIND.last_changes, _state_folder(folder)
    )

    first_new_keys = _append_new_members(spark, forum, folder)
    dims = WrittenTables(spark, folder)
    validated = materialize(
        validate_calls(
            POST_VOTE_KIND.calls_in(calls),
            _get_resolvable_members(dims),
            "user",
            "post",
        )
    )
    write_table(get_rejected_rows(validated), REJECTED_CALLS, folder)
    changes = extract_vote_changes(accepted(validated), POST_VOTES)
    latest_changes = materialize(
        _get_latest_changes(
            changes, union_by_name([forum[POST_VOTES], applied_changes.read()])
        )
    )

    updates = build_post_vote_fact(latest_changes, dims, keep=["withdrawn"])
    if first_new_keys:
        # Backfill previously orphaned votes that now match a late-arriving dimension member.
        votes = build_post_vote_fact(
            merge_votes(forum[POST_VOTES], applied_changes.read(), POST_VOTES), dims
        )
        has_new_member = " OR ".join(
            f"{name} >= {first_key}" for name, first_key in first_new_keys.items()
        )
        updates = union_by_name(
            [updates, votes.filter(has_new_member).join(updates, key, "left_anti")]
        )
    updates = materialize(updates)

    removed = (
        fact.read().join(updates, key, "left_semi").withColumn("added", lit(False))
    )
    added = updates.filter("withdrawn IS NOT TRUE").drop("withdrawn")
    changelog = materialize(removed.unionByName(added.withColumn("added", lit(True))))
    affected_dates = [
        row.date_key for row in changelog.select("date_key").distinct().collect()
    ]
    unchanged = (
        fact.read().filter(fact.within(affected_dates)).join(updates, key, "left_anti")
    )
    fact.update(unchanged.unionByName(added), affected_dates)

    # Replacing rows by key is idempotent, so a failure before this point is safe to retry.
    applied_changes.write(latest_changes, applied_changes.finished().stop)
    for name in first_new_keys:
        files.write_text(spark, f"{_state_folder(folder)}/{name}", "")
    return changelog


@writes_to_target
def warehouse_incremental_votes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply new vote calls to the post-vote fact and summarize the changes by date.

    If the target has no post-vote fact, it is first loaded from the stored votes. Otherwise, new
    users, communities, flairs and posts are appended to its dimensions. An updated vote moves from
    its original date partition to that of the call, matching a full rebuild from the merged votes.
    Returns the ``removed`` and ``added`` row counts and the updated totals for each date.
    """
    forum = Forum(spark, source)
    _require_updatable(spark, FACT_POST_VOTE, target)
    if not files.is_complete(spark, table_path(target, FACT_POST_VOTE)):
        load_warehouse(spark, forum, target, facts=[FACT_POST_VOTE], updatable=True)

    changelog = update_post_vote_fact(forum, forum[CALLS], target)
    fact = PartitionedTable(spark, _PARTITIONED_FACT, target).read()
    return union_and_sum(
        [
            changelog.selectExpr(
                "date_key", "int(NOT added) AS removed", "int(added) AS added"
            ),
            fact.selectExpr(
                "date_key", "vote_count AS votes", "vote_value AS net_score"
            ),
        ],
        by=["date_key"],
    )


def append_comments(comments: DataFrame, dimension: BatchedTable) -> None:
    """Append new comments as the dimension's next batch, continuing its surrogate key sequence."""
    forum = {COMMENTS: comments}
    completed_batches = dimension.finished()
    if not completed_batches:
        dimension.write(build_dimension(DIM_COMMENT, forum), 1)
    elif new_members := find_new_members(
        dimension.read(completed_batches), DIM_COMMENT, forum, dimension.folder
    ):
        dimension.write(new_members, completed_batches.stop)


@writes_to_target
def dim_comment_append(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_load_before: date = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Append new comments to the comment dimension, preserving existing surrogate keys.

    An empty target is initialized with comments created before ``first_load_before``. Later loads
    append every comment not yet in the dimension, including late arrivals and those with null
    timestamps. Returns the dimension with the ``load_no`` that inserted each row.
    """
    _require_updatable(spark, DIM_COMMENT, target)
    comments = Forum(spark, source)[COMMENTS]
    dimension = get_batched_comment_dimension(spark, target)
    if not dimension.finished():
        append_comments(
            comments.filter(
                col("created_at") < timestamp_ntz_literal(first_load_before)
            ),
            dimension,
        )
    append_comments(comments, dimension)
    return dimension.read()


def _state_folder(folder: str) -> str:
    """Return the path of the post-vote fact's incremental state.

    Readers skip it because of the leading underscore, and a full load of the fact clears it.
    """
    return f"{table_path(folder, FACT_POST_VOTE)}/_state"


def _append_new_members(
    spark: SparkSession, forum: Tables, folder: str
) -> dict[str, int]:
    """Append new dimension members and return the first key awaiting backfill, per key column.

    Each key is checkpointed before the append and cleared only after the fact has been updated.
    """

    def append_to_dimension(dim: TableSpec) -> str:
        existing = WrittenTables(spark, folder)[dim]
        checkpoint_path = f"{_state_folder(folder)}/{dim.key[0]}"
        if new_members := find_new_members(existing, dim, forum, folder):
            if not files.read_text(spark, checkpoint_path):
                files.write_text(
                    spark,
                    checkpoint_path,
                    str(get_next_surrogate_key(existing, dim, folder)),
                )
            conform_to_schema(new_members, dim).write.parquet(
                table_path(folder, dim), mode="append"
            )
        return files.read_text(spark, checkpoint_path)

    checkpoints = run_in_parallel(
        spark, get_lookup_dimensions(FACT_POST_VOTE), append_to_dimension
    )
    return {
        dim.key[0]: int(first_key)
        for dim, first_key in checkpoints.items()
        if first_key
    }


def _get_resolvable_members(dims: Tables) -> Tables:
    """Return the user and post IDs a fact row can reference; a post's community must also exist."""
    posts = lookup_join(
        dims[DIM_POST].select("post_id", "sub_id"), dims[DIM_SUB], "sub_id", "left_semi"
    )
    users = dims[DIM_USER].selectExpr("user_id AS id")
    return {USERS: users, POSTS: posts.selectExpr("post_id AS id")}


def _get_latest_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest change per vote, if it is newer than all existing records for that vote."""
    key = list(POST_VOTES.key)
    matched = existing.join(changes.select(*key).distinct(), key, "left_semi")
    candidates = union_by_name([changes, matched.withColumn("known", lit(True))])
    latest = get_latest_per_key(candidates, key, [*WRITE_ORDER, "known"])
    return latest.filter("known IS NULL").drop("known")


def _require_updatable(spark: SparkSession, table: TableSpec, folder: str) -> None:
    if files.list_names(spark, table_path(folder, table), "*.parquet"):
        raise ValueError(f"The warehouse in {folder} was not loaded as updatable.")
