"""Sequential IDs, running totals and forward fills that scale to large tables and skewed groups.

A standard window sorts each window partition in a single task. Here the rows are range partitioned
on sampled boundaries, so a large group spans many tasks. One pass aggregates each range, and a
window within each range adds the carry-over from earlier ranges. The boundaries and offsets are
literals in the plan, so results are deterministic across task retries, and rows are shuffled once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.sizes import choose_num_partitions

SAMPLES_PER_RANGE = 32

MAX_RANGES = 2**13
"""Limits the samples and totals collected to the driver, regardless of table or cluster size."""

_CUTS, _KEY, _RANGE = "_cuts", "_key", "_range"


def assign_sequential_ids(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    start: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint column of consecutive IDs from ``start``, in ascending ``order_by`` order.

    With ``within``, numbering restarts for each group. The IDs do not depend on input order or
    partitioning, provided that ``order_by`` is unique within a group.
    """
    return with_running_total(
        df, output_col, lit(1), order_by, within, opening=start - 1
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    opening: int = 0,
) -> DataFrame:
    """Add a column with ``opening`` plus the cumulative sum of ``amount``, including the current row.

    ``amount`` must be a non-null integer or decimal. The sort columns are read three times, so
    materialize ``df`` first if it is expensive to compute or nondeterministic.
    """
    keys_df = df.select(*within, *order_by)
    boundaries = _sample_range_boundaries(keys_df)
    ranged_df = _with_range_id(df, keys_df.schema, boundaries)

    # Only the group containing a boundary can continue into the next range. Check this inside the
    # sum, because a filter pushed below the binary search would triple in size with every step.
    carry_amount = when(_in_boundary_group(_RANGE, within), amount).otherwise(0)
    totals_df = ranged_df.groupBy(_RANGE).agg(F.sum(carry_amount))
    range_totals = dict(totals_df.collect())
    offsets = [0]
    for index, boundary in enumerate(boundaries):
        spans_range = (
            index > 0
            and boundaries[index - 1][: len(within)] == boundary[: len(within)]
        )
        offsets.append(range_totals.get(index, 0) + (offsets[-1] if spans_range else 0))

    by_range = _array_literal(
        [str(value) for value in offsets], "string", totals_df.schema[1].dataType
    )
    offset = when(
        _in_boundary_group(f"{_RANGE} - 1", within), get(by_range, _RANGE)
    ).otherwise(0)
    running_window = (
        Window.partitionBy(_RANGE, *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(amount).over(running_window) + offset + opening
    by_range = ranged_df.repartitionById(len(boundaries) + 1, _RANGE)
    return by_range.withColumn(output_col, running_total).drop(_CUTS, _KEY, _RANGE)


def with_previous_values(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` with the last non-null value from the group's preceding rows.

    ``order_by`` must be unique within a group. ``df`` is read three times, so materialize it first
    if it is expensive to compute.
    """
    keys_df = df.select(*within, *order_by)
    boundaries = _sample_range_boundaries(keys_df)
    ranged_df = _with_range_id(df, keys_df.schema, boundaries)

    # Carry a group's last non-null values into the next range as a synthetic first row.
    boundary_group = when(_in_boundary_group(_RANGE, within), struct(*within)).alias(
        "_group"
    )
    last_values = (
        max_by(name, when(isnotnull(name), col(_KEY))).alias(name) for name in columns
    )
    carry_window = Window.partitionBy("_group").orderBy(_RANGE)
    carry_df = (
        ranged_df.groupBy(_RANGE, boundary_group)
        .agg(*last_values)
        .select(
            inline(array_compact(array("_group"))),
            (col(_RANGE) + 1).alias(_RANGE),
            *(
                last(name, ignorenulls=True).over(carry_window).alias(name)
                for name in columns
            ),
        )
    )
    original_df = ranged_df.drop(_CUTS, _KEY).withColumn("_own", lit(True))
    combined_df = original_df.unionByName(
        carry_df, allowMissingColumns=True
    ).repartitionById(len(boundaries) + 1, _RANGE)

    range_window = Window.partitionBy(_RANGE, *within).orderBy("_own", *order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_cols = {
        f"previous_{name}": last(name, True).over(preceding_window) for name in columns
    }
    return combined_df.withColumns(previous_cols).filter("_own").drop("_own", _RANGE)


def _sample_range_boundaries(keys_df: DataFrame) -> list[Row]:
    """Return evenly spaced keys as strings, from a uniform sample of one key per hash bucket."""
    num_ranges = min(choose_num_partitions(keys_df), MAX_RANGES)
    num_buckets = num_ranges * SAMPLES_PER_RANGE
    key_hash = xxhash64(*keys_df.columns)
    sample_df = keys_df.groupBy(pmod(key_hash, lit(num_buckets))).agg(
        *(min_by(column, key_hash).alias(column) for column in keys_df.columns)
    )
    string_casts = (f"string(`{column}`) AS `{column}`" for column in keys_df.columns)
    sample = (
        sample_df.orderBy(*keys_df.columns)
        .limit(num_buckets)
        .selectExpr(*string_casts)
        .collect()
    )
    step = math.ceil(len(sample) / num_ranges) or 1
    return sample[step::step] or sample[:1]


def _with_range_id(
    df: DataFrame, key_schema: StructType, boundaries: list[Row]
) -> DataFrame:
    """Assign each row a range ID by binary search, unrolled so that it stays in generated code."""
    string_schema = (
        f"struct<{', '.join(f'`{name}`: string' for name in key_schema.names)}>"
    )
    boundary_array = _array_literal(
        [boundary.asDict() for boundary in boundaries],
        string_schema,
        key_schema.toNullable(),
    )
    ranged_df = df.withColumns(
        {_CUTS: boundary_array, _KEY: struct(*key_schema.names), _RANGE: lit(0)}
    )
    for power in reversed(range(len(boundaries).bit_length() or 1)):
        candidate = f"{_RANGE} + {2**power}"
        step_expr = (
            f"if(get({_CUTS}, {candidate} - 1) <= {_KEY}, {candidate}, {_RANGE})"
        )
        ranged_df = ranged_df.withColumn(_RANGE, expr(step_expr))
    return ranged_df


def _array_literal(values: list, json_type: str, data_type: DataType) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds."""
    parsed = from_json(lit(json.dumps(values)), f"array<{json_type}>")
    return parsed.cast(ArrayType(data_type))


def _in_boundary_group(boundary_index: str, within: Sequence[str]) -> Column:
    """Check whether the row is in the same group as the range boundary at ``boundary_index``."""
    conditions = (
        f"get({_CUTS}, {boundary_index}).`{column}` <=> `{column}`" for column in within
    )
    return expr(" AND ".join(conditions) or "true")
