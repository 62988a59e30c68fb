"""Sync forum changes to an existing warehouse while preserving its surrogate keys.

Surrogate keys can't be recovered if a dimension is lost, and table overwrites are not atomic.
Tables are therefore fully staged in the warehouse's ``_sync`` directory, compared with the existing
tables, and published only if they differ. The next sync overwrites the staging directory.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, isnull, lit, struct

from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.forum import USER_CHANGES, USERS
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    WAREHOUSE,
)
from tallyhouse.operators.joins import join_table_versions
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.replay import forum_replay_calls
from tallyhouse.plans.warehouse.dimensions import (
    extract_dimension_members,
    get_natural_key,
)
from tallyhouse.plans.warehouse.facts import build_fact
from tallyhouse.plans.warehouse.load import (
    get_batched_comment_dimension,
    is_partitioned,
    load_warehouse,
    partitioned_by_date,
)
from tallyhouse.plans.warehouse.members import (
    save_key_high_water_mark,
    assign_next_surrogate_keys,
)
from tallyhouse.plans.warehouse.user_history import apply_user_changes
from tallyhouse.sources import files
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.partitions import PartitionedTable
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.tables import (
    WrittenTables,
    conform_to_schema,
    overwrite_table,
    table_path,
    write_table,
)
from tallyhouse.sources.targets import Source, writes_to_target

_CHANGE_CONDITIONS = {
    "inserted_rows": "before IS NULL",
    "deleted_rows": "after IS NULL",
    "updated_rows": "before <> after",
}
_COUNT_CONDITIONS = {**_CHANGE_CONDITIONS, "unchanged_rows": "before = after"}
_SURROGATE_KEY_DIMENSIONS = [dim for dim in DIMENSIONS if dim is not DIM_DATE]


def sync_warehouse(spark: SparkSession, forum: Tables, folder: str) -> DataFrame:
    """Sync the warehouse in ``folder`` to match a full load of ``forum``, except for its keys.

    Existing members retain their surrogate keys, new keys continue from the high-water mark, and
    deleted keys are never reused. Unchanged tables are skipped, and date-partitioned facts have
    only their changed partitions rewritten. Returns the change counts for each table.
    """
    _publish_staged_tables(spark, folder)
    existing = WrittenTables(spark, folder)
    staging_folder = _staging_folder(folder)
    partitioned_facts = {
        fact: PartitionedTable(spark, partitioned_by_date(fact), folder)
        for fact in FACTS
        if is_partitioned(spark, fact, folder)
    }
    for fact in partitioned_facts.values():
        fact.finish_interrupted_update()

    def stage_dimension(dim: TableSpec) -> Row:
        diff = materialize(_diff_dimension_members(existing[dim], dim, forum))
        retained = diff.filter("change IN ('updated_rows', 'unchanged_rows')").drop(
            "change"
        )
        inserts = diff.filter("change = 'inserted_rows'").drop("change", *dim.key)
        new_members = assign_next_surrogate_keys(inserts, existing[dim], dim, folder)
        staged = overwrite_table(
            retained.unionByName(new_members) if new_members else retained,
            dim,
            staging_folder,
        )
        counts = dict(diff.groupBy("change").count().collect())
        release(diff)
        (max_key,) = staged.agg(F.max(*dim.key)).first()
        return Row(
            **{name: counts.get(name, 0) for name in _COUNT_CONDITIONS}, max_key=max_key
        )

    def stage_fact(fact: TableSpec) -> Row:
        staged = overwrite_table(
            build_fact(fact, forum, staged_tables), fact, staging_folder
        )
        return _count_row_changes(existing[fact], staged, fact)

    staged_tables = WrittenTables(spark, staging_folder)
    metrics = {
        DIM_DATE: _count_row_changes(existing[DIM_DATE], existing[DIM_DATE], DIM_DATE)
    }
    metrics |= run_in_parallel(spark, _SURROGATE_KEY_DIMENSIONS, stage_dimension)
    metrics |= run_in_parallel(spark, FACTS, stage_fact)

    changed_tables = [
        table
        for table in WAREHOUSE
        if any(metrics[table][name] for name in _CHANGE_CONDITIONS)
    ]
    for dim in (dim for dim in _SURROGATE_KEY_DIMENSIONS if metrics[dim].deleted_rows):
        save_key_high_water_mark(existing[dim], dim, folder)
    pending_overwrites = " ".join(
        table.name for table in changed_tables if table not in partitioned_facts
    )
    files.write_text(spark, f"{staging_folder}/_PENDING", pending_overwrites)
    _publish_staged_tables(spark, folder)
    for fact in (table for table in changed_tables if table in partitioned_facts):
        affected_dates = [date for (date,) in metrics[fact].dates]
        partitioned_facts[fact].update(
            staged_tables[fact].filter(partitioned_facts[fact].within(affected_dates)),
            affected_dates,
        )

    metric_names = [*_COUNT_CONDITIONS, "max_key"]
    summary_structs = (
        struct(
            lit(table.name).alias("table_name"),
            *(
                lit(metrics[table][name]).cast("long").alias(name)
                for name in metric_names
            ),
        )
        for table in WAREHOUSE
    )
    return spark.tvf.inline(array(*summary_structs))


@writes_to_target
def warehouse_sync(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all calls and user changes to the warehouse, preserving its surrogate keys.

    If the target has no complete warehouse, it is first loaded from the stored forum. Returns the
    inserted, deleted, updated and unchanged row counts per table, and the maximum surrogate key
    per dimension.
    """
    source_forum = Forum(spark, source)
    _publish_staged_tables(spark, target)
    if not all(
        files.is_complete(spark, table_path(target, table)) for table in WAREHOUSE
    ):
        load_warehouse(spark, source_forum, target)

    replay_folder = f"{_staging_folder(target)}/forum"
    forum_replay_calls(spark, source, replay_folder)
    forum = Forum(spark, replay_folder)
    users = apply_user_changes(forum[USERS], source_forum[USER_CHANGES])
    return sync_warehouse(spark, ChainMap({USERS: users}, forum), target)


def _staging_folder(folder: str) -> str:
    return f"{folder}/_sync"


def _diff_dimension_members(
    existing: DataFrame, dim: TableSpec, forum: Tables
) -> DataFrame:
    """Compare existing and source members, labeling each with its change type in ``change``.

    A single full outer join looks up existing keys and detects inserts, deletes and updates.
    """
    (surrogate_key,), natural_key = dim.key, get_natural_key(dim)
    attribute_cols = [
        name for name in dim.columns if name not in (surrogate_key, *natural_key)
    ]
    members = conform_to_schema(
        extract_dimension_members(dim, forum).withColumn(surrogate_key, lit(None)), dim
    )
    members = members.drop(surrogate_key).withColumn("present", lit(True))
    previous = existing.withColumnsRenamed(
        {name: f"earlier_{name}" for name in attribute_cols}
    )
    change_conditions = {
        "inserted_rows": isnull(surrogate_key),
        "deleted_rows": isnull("present"),
        "unchanged_rows": expr(
            " AND ".join(f"{name} <=> earlier_{name}" for name in attribute_cols)
        ),
    }
    change_type = first_matching_label(
        change_conditions, otherwise="updated_rows"
    ).alias("change")
    return members.join(previous, natural_key, "full").select(*dim.columns, change_type)


def _count_row_changes(before: DataFrame, after: DataFrame, table: TableSpec) -> Row:
    """Count fact or date dimension rows by change type, and collect a fact's affected ``dates``."""
    agg_exprs = [
        f"count_if({condition}) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    agg_exprs.append("NULL AS max_key")
    if table in FACTS:
        date_exprs = (
            f"collect_set(struct({side}.date_key))"
            f" FILTER (WHERE {side} IS NOT NULL AND before IS DISTINCT FROM after)"
            for side in ("before", "after")
        )
        agg_exprs.append(f"array_union({', '.join(date_exprs)}) AS dates")
    return (
        join_table_versions(before, after, table.key).agg(*map(expr, agg_exprs)).first()
    )


def _publish_staged_tables(spark: SparkSession, folder: str) -> None:
    """Publish the fully staged tables listed in the ``_PENDING`` manifest, then clear it."""
    staged_tables = WrittenTables(spark, _staging_folder(folder))
    manifest_path = f"{staged_tables.folder}/_PENDING"

    def publish_table(table: TableSpec) -> None:
        if table is DIM_COMMENT and is_partitioned(spark, table, folder):
            get_batched_comment_dimension(spark, folder).start_over(
                staged_tables[table], 1
            )
        else:
            write_table(staged_tables[table], table, folder)

    if pending := files.read_text(spark, manifest_path).split():
        run_in_parallel(
            spark,
            (table for table in WAREHOUSE if table.name in pending),
            publish_table,
        )
        files.write_text(spark, manifest_path, "")
