"""Helpers to union, count and rank rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct

from tallyhouse.functions.values import total


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a small literal DataFrame of numeric and string job arguments, without Python workers."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    columns = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    return spark.tvf.inline(from_json(lit(rows_json), f"array<struct<{columns}>>"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union ``dfs``, group on ``by`` and sum all other columns, with empty sums defaulting to 0.

    This combines measures from several tables in a single shuffle. Unlike a join, it cannot inflate
    a measure through row fan-out.
    """
    combined_df = union_by_name(dfs)
    measures = [name for name in combined_df.columns if name not in by]
    return combined_df.groupBy(*by).agg(*(total(name).alias(name) for name in measures))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count, in columns named by the keys of ``tables``."""
    tagged_df = union_by_name(
        df.selectExpr(f"{index} AS origin") for index, df in enumerate(tables.values())
    )
    count_exprs = (
        f"count_if(origin = {index}) AS `{name}`" for index, name in enumerate(tables)
    )
    return tagged_df.selectExpr(*count_exprs)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``place`` column.

    Spark applies the limit in each map task before the shuffle, for ``n`` up to 1,000 by default,
    so even a very large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Nulls sort lowest.

    This uses an aggregation, so the many versions of a hot key are reduced before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key else f"_latest.{name}" for name in df.columns)
    )
