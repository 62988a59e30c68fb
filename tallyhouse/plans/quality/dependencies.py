"""Functional dependency profiling for the columns of a table."""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode

from tallyhouse.functions.text import folded
from tallyhouse.model.bank import BANK_ACCOUNTS
from tallyhouse.model.spec import TEXT
from tallyhouse.operators.sets import create_literal_df, union_and_sum
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source

_PAIR_COLUMNS = ["determinant", "dependent"]


def measure_functional_dependencies(df: DataFrame) -> DataFrame:
    """Compute exact functional dependency metrics for every ordered pair of columns.

    The first pass counts values per column, which resolves every pair involving a unique key.
    The second counts value combinations among non-key columns only, once for both directions.
    """
    spark, column_names = df.sparkSession, df.columns
    string_values = array(*(df[name].cast("string") for name in column_names))
    cells = materialize(df.select(string_values.alias("cells")))
    value_counts = cells.select(posexplode("cells")).groupBy("pos", "col").count()
    agg_exprs = ("count(*)", "count_if(count > 1)", "sum(count - 1)")
    totals = value_counts.groupBy("pos").agg(*map(expr, agg_exprs))
    stats = {index: (0, 0, 0) for index in range(len(column_names))}
    stats |= {index: tuple(counts) for index, *counts in totals.collect()}
    key_indices = {
        index for index, (_, duplicates, _) in stats.items() if not duplicates
    }

    # If the dependent is a unique key, all but one row of each group violate the dependency.
    base_rows = (
        (lhs, rhs, *(stats[lhs] if rhs in key_indices else (stats[lhs][0], 0, 0)))
        for lhs, rhs in permutations(stats, 2)
    )
    metrics = dict.fromkeys(
        ["group_count", "conflicting_groups", "conflicting_rows"], "long"
    )
    base_rows = create_literal_df(
        spark, base_rows, **dict.fromkeys(_PAIR_COLUMNS, "int"), **metrics
    )
    violations = _find_dependency_violations(
        cells, list(combinations(sorted(stats.keys() - key_indices), 2))
    )
    return union_and_sum([base_rows, violations], by=_PAIR_COLUMNS).select(
        *(lit(column_names)[col(side)].alias(side) for side in _PAIR_COLUMNS),
        *metrics,
        (col("conflicting_rows") == 0).alias("holds"),
        col("determinant").isin(list(key_indices)).alias("is_key"),
    )


def profile_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Profile functional dependencies in the account export to check its normalization.

    Accounts are grouped by determinant value. ``conflicting_rows`` counts those that differ from
    their group's most frequent dependent value; the dependency ``holds`` if there are none.
    Text comparisons ignore case and trailing spaces.
    """
    normalized = {
        field.name: folded(field.name)
        for field in BANK_ACCOUNTS.fields
        if field.type == TEXT
    }
    return measure_functional_dependencies(
        Bank(spark, source)[BANK_ACCOUNTS].distinct().withColumns(normalized)
    )


def _find_dependency_violations(
    cells: DataFrame, pairs: list[tuple[int, int]]
) -> DataFrame:
    pair_array = expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})")
    exploded = cells.select(
        "cells", inline(pair_array.cast("array<struct<one: int, other: int>>"))
    )
    grouped = exploded.groupBy(
        "one", "other", expr("cells[one] a"), expr("cells[other] b")
    )
    directed_counts = grouped.count().selectExpr(
        "stack(2, one, other, a, other, one, b) AS (determinant, dependent, value)",
        "count",
    )
    group_stats = directed_counts.groupBy(*_PAIR_COLUMNS, "value").agg(
        expr("bigint(count(*) > 1) AS conflicting_groups"),
        expr("sum(count) - max(count) AS conflicting_rows"),
    )
    return group_stats.drop("value")
