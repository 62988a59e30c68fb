"""Surrogate key assignment for new members of an existing dimension.

Keys continue from the dimension's high-water mark since its last full load, so the keys of deleted
members are never reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.operators.inserts import next_identity
from tallyhouse.plans.warehouse.dimensions import (
    extract_dimension_members,
    get_natural_key,
    assign_surrogate_keys,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize_measuring


def find_new_members(
    existing: DataFrame, dimension: TableSpec, forum: Tables, folder: str
) -> DataFrame | None:
    """Return members not in ``existing`` with new surrogate keys, or None if there are none."""
    new_members = extract_dimension_members(dimension, forum).join(
        existing, get_natural_key(dimension), "left_anti"
    )
    return assign_next_surrogate_keys(new_members, existing, dimension, folder)


def assign_next_surrogate_keys(
    new_members: DataFrame, existing: DataFrame, dimension: TableSpec, folder: str
) -> DataFrame | None:
    """Assign the next surrogate keys to ``new_members``, or return None if it is empty."""
    new_members, count = materialize_measuring(new_members, F.count("*"))
    return (
        assign_surrogate_keys(
            new_members, dimension, get_next_surrogate_key(existing, dimension, folder)
        )
        if count
        else None
    )


def get_next_surrogate_key(
    existing: DataFrame, dimension: TableSpec, folder: str
) -> int:
    """Return the dimension's next unassigned surrogate key."""
    saved_next_key = int(
        files.read_text(existing.sparkSession, _record(dimension, folder)) or 1
    )
    return max(saved_next_key, next_identity(existing, dimension))


def save_key_high_water_mark(
    existing: DataFrame, dimension: TableSpec, folder: str
) -> None:
    """Save the next surrogate key. Call this before deleting members to prevent key reuse."""
    next_key = get_next_surrogate_key(existing, dimension, folder)
    files.write_text(existing.sparkSession, _record(dimension, folder), str(next_key))


def reset_key_high_water_mark(
    spark: SparkSession, dimension: TableSpec, folder: str
) -> None:
    """Clear the saved high-water mark after a dimension's surrogate keys have been reassigned."""
    if files.exists(spark, _record(dimension, folder)):
        files.write_text(spark, _record(dimension, folder), "")


def _record(dimension: TableSpec, folder: str) -> str:
    return f"{folder}/_next_keys/{dimension.name}"
