"""Helpers for numeric, aggregate and conditional expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

FIXED_POINT_SCALE = 1e9


def total(value: Column | str) -> Column:
    """Sum non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated measures, preserving column names."""
    return [F.sum(measure).alias(measure) for measure in measures]


def to_fixed_point(value: Column) -> Column:
    """Convert a double to an integer scaled by 1e9, so sums don't depend on row order."""
    return floor(value * FIXED_POINT_SCALE)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first condition that is true."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise).cast("string"))
