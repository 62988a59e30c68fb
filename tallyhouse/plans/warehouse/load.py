"""Full refresh of the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    WAREHOUSE,
)
from tallyhouse.operators.sets import count_table_rows
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_dimension,
    dim_date,
)
from tallyhouse.plans.warehouse.facts import build_fact
from tallyhouse.plans.warehouse.members import reset_key_high_water_mark
from tallyhouse.sources import files
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.tables import WrittenTables, has_table, table_path, write_table
from tallyhouse.sources.targets import Source, writes_to_target


def partitioned_by_date(fact: TableSpec) -> TableSpec:
    """Return a copy of the fact's table spec, partitioned by ``date_key``."""
    return replace(fact, partition_by=("date_key",), sort_by=())


def get_batched_comment_dimension(spark: SparkSession, folder: str) -> BatchedTable:
    """Return the comment dimension as a batched table partitioned by ``load_no``."""
    return BatchedTable(spark, DIM_COMMENT, folder, counter="load_no")


def is_partitioned(spark: SparkSession, table: TableSpec, folder: str) -> bool:
    """Return whether a table has partition directories, as in an updatable warehouse."""
    return bool(files.list_names(spark, table_path(folder, table), "*=*"))


def load_warehouse(
    spark: SparkSession,
    forum: Tables,
    target: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    facts: Sequence[TableSpec] = FACTS,
    updatable: bool = False,
) -> Tables:
    """Write the dimensions that ``facts`` use, then the facts, and return the written tables.

    Each table is fully overwritten and depends only on the forum data, so the load is idempotent
    and safe to retry after any failure. Surrogate keys are reassigned, so any other facts already
    in the target are rebuilt too.
    """
    facts = [fact for fact in FACTS if fact in facts or has_table(spark, fact, target)]
    warehouse = WrittenTables(spark, target)

    def write_dimension(dim: TableSpec) -> None:
        df = (
            dim_date(spark, start, end)
            if dim is DIM_DATE
            else build_dimension(dim, forum)
        )
        if updatable and dim is DIM_COMMENT:
            get_batched_comment_dimension(spark, target).start_over(df, 1)
        else:
            write_table(df, dim, target)
        reset_key_high_water_mark(spark, dim, target)

    def write_fact(fact: TableSpec) -> None:
        output_spec = partitioned_by_date(fact) if updatable else fact
        write_table(build_fact(fact, forum, warehouse), output_spec, target)

    required_dims = [
        dim for dim in DIMENSIONS if any(dim.key[0] in fact.columns for fact in facts)
    ]
    run_in_parallel(spark, required_dims, write_dimension)
    run_in_parallel(spark, facts, write_fact)
    return warehouse


def count_warehouse_rows(warehouse: Tables) -> DataFrame:
    """Return all nine tables' row counts in one row, from ``date_rows`` to ``post_daily_rows``."""
    tables_by_entity = {table.name.partition("_")[2]: table for table in WAREHOUSE}
    return count_table_rows(
        {
            f"{entity}_rows": warehouse[table]
            for entity, table in tables_by_entity.items()
        }
    )


@writes_to_target
def warehouse_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    updatable: bool = False,
) -> DataFrame:
    """Rebuild the entire warehouse from the forum and return each table's row count.

    ``start`` and ``end`` bound the date dimension. If ``updatable`` is set, facts are partitioned
    by date and the comment dimension by load, as required by ``warehouse_incremental_votes`` and
    ``dim_comment_append``. This layout is efficient once each day has enough data to fill a file.
    """
    forum = Forum(spark, source)
    return count_warehouse_rows(
        load_warehouse(spark, forum, target, start, end, updatable=updatable)
    )
