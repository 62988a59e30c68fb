"""Validate and load a set of related tables, and report the resulting row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from tallyhouse.functions.values import total
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.operators.integrity import (
    REJECTION_REASONS,
    accepted,
    get_rejected_rows,
    validate_rows,
)
from tallyhouse.operators.sets import create_literal_df, union_by_name
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import WrittenTables, overwrite_tables

_COUNT_COLUMN = "_tally"


def validate_and_load(
    spark: SparkSession, input_tables: Tables, schema: Sequence[TableSpec], target: str
) -> tuple[Tables, Tables]:
    """Write each table's valid rows and quarantine the rejected ones.

    Each table is validated against its parents as written, so rejections cascade to child rows.
    Tables at the same dependency depth are loaded in parallel.

    Returns the loaded and rejected row counts for :func:`build_load_report`. The counts are
    observed during the writes to avoid reading the tables again.
    """
    written_tables = WrittenTables(spark, target)
    loaded_counts = {}
    rejected_counts = {}

    def load_table(table: TableSpec) -> None:
        loaded_obs = Observation()
        rejected_obs = Observation()
        reason_counts = (
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        )
        with cached(
            validate_rows(input_tables[table], table, written_tables)
        ) as validated_df:
            outputs = {
                table: accepted(validated_df).observe(
                    loaded_obs, count("*").alias("loaded")
                ),
                table.quarantine(): get_rejected_rows(validated_df).observe(
                    rejected_obs, *reason_counts
                ),
            }
            # Write sequentially: parallel writes would both miss the cache and run the final join.
            for output_table, df in outputs.items():
                overwrite_tables({output_table: df}, target)
        loaded_counts[table], rejected_counts[table] = _tally(
            spark, loaded_obs
        ), _tally(spark, rejected_obs)

    for depth in sorted({_dependency_depth(table) for table in schema}):
        run_in_parallel(
            spark,
            [table for table in schema if _dependency_depth(table) == depth],
            load_table,
        )
    return loaded_counts, rejected_counts


def build_load_report(
    spark: SparkSession,
    loaded_tables: Tables,
    rejected_tables: Tables,
    **conditions: str,
) -> DataFrame:
    """Count the written rows that meet each named SQL condition, grouped by ``table_name``.

    Conditions refer to ``outcome``, which is either ``loaded`` or a rejection reason. Each table
    can be passed as its rows or as the row counts from :func:`validate_and_load`.
    """
    outcome_dfs = [
        df.select(
            lit(table.name).alias("table_name"),
            expr(outcome).alias("outcome"),
            expr(_COUNT_COLUMN if _COUNT_COLUMN in df.columns else "1L").alias(
                "weight"
            ),
        )
        for tables, outcome in (
            (loaded_tables, "'loaded'"),
            (rejected_tables, "reason"),
        )
        for table, df in tables.items()
    ]
    # Add a placeholder row with a null outcome so that empty tables still appear in the report.
    table_names = explode(lit([table.name for table in loaded_tables])).alias(
        "table_name"
    )
    outcome_dfs.append(spark.range(0, 1, numPartitions=1).select(table_names))
    agg_exprs = (
        total(expr(f"if({condition}, weight, 0)")).alias(name)
        for name, condition in conditions.items()
    )
    return union_by_name(outcome_dfs).groupBy("table_name").agg(*agg_exprs)


def _tally(spark: SparkSession, observation: Observation) -> DataFrame:
    return create_literal_df(
        spark, observation.get.items(), reason="string", **{_COUNT_COLUMN: "bigint"}
    )


def _dependency_depth(table: TableSpec) -> int:
    return max(
        (_dependency_depth(fk.parent) + 1 for fk in table.foreign_keys), default=0
    )
