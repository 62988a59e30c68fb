"""Validate DataFrames against a table's declared constraints.

The ``check_*`` functions return constraint violations. :func:`validate_rows` labels every row
instead, so that a load can keep the valid rows and quarantine the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import folded, rtrimmed_length
from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.spec import TEXT, Field, ForeignKey, Tables, TableSpec
from tallyhouse.operators.joins import HotKeyProfile, flag_matches, lookup_join

REJECTION_REASONS = ("missing_value", "bad_domain", "duplicate", "orphan")
"""Rejection reasons assigned by :func:`validate_rows`, in order of precedence."""


def check_not_null(
    df: DataFrame, columns: Sequence[str], only_if: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per null in a required column, with the column's name in ``column_name``.

    A column in ``only_if`` is required only in the rows that meet its condition.
    """
    conditions = only_if or {}
    violations = (
        when(isnull(name) & conditions.get(name, True), lit(name)) for name in columns
    )
    return _explode_violations(df, violations, "column_name")


def check_domain(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per value that is not allowed or is too long. Nulls are ignored.

    ``column_name`` names the column and ``found`` holds the value or its length.
    """
    violation_type = "struct<column_name: string, found: bigint>"
    violations = (
        when(is_invalid, struct(lit(name), actual).cast(violation_type))
        for name, (actual, is_invalid) in _domain_rules(table).items()
    )
    typed_null = lit(None).cast(violation_type)
    return _explode_violations(df, [*violations, typed_null], "_found").select(
        *df.columns, "_found.*"
    )


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key`` with their ``row_count``.

    Strings are compared and returned in lower case, without trailing spaces.
    """
    normalized = {
        name: folded(name) for name in key if df.schema[name].dataType == TEXT
    }
    counts_df = (
        df.withColumns(normalized).groupBy(*key).agg(count("*").alias("row_count"))
    )
    return counts_df.filter("row_count > 1")


def check_foreign_key(df: DataFrame, parent_df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the orphan rows in ``df``. Rows with a null in any foreign key column are skipped."""
    non_null_df = df.filter(_is_key_complete(fk))
    return lookup_join(
        non_null_df, _parent_keys(fk, parent_df), fk.columns, "left_anti"
    )


def check_all_foreign_keys(
    df: DataFrame, table: TableSpec, parents: Tables
) -> DataFrame:
    """Return one row per foreign key violation, checking all foreign keys in a single scan.

    ``column_name`` is the key's last column and ``missing_id`` is its value.
    """
    flagged_df, orphan_conditions = _with_parent_flags(
        _deduplicate_redelivered(df, table), table, parents, sampled=df
    )
    violations = (
        when(is_orphan, _violation_struct(fk, col(fk.columns[-1]).alias("missing_id")))
        for fk, is_orphan in orphan_conditions.items()
    )
    return _explode_violations(flagged_df, violations, "_found").select(
        *df.columns, "_found.*"
    )


def check_parent_timestamps(
    df: DataFrame, table: TableSpec, parents: Tables
) -> DataFrame:
    """Return each row once per parent inserted after it, checking all parents in a single scan.

    ``column_name`` is the foreign key's last column and ``parent_time`` is the parent's insert time.
    """
    joined_df = _deduplicate_redelivered(df, table)
    profile = profile_foreign_keys(df, table)
    violations = []
    for index, fk in enumerate(timed_links(table)):
        parent = fk.parent
        time_col = f"_parent_time_{index}"
        times_df = _deduplicate_redelivered(
            parents[parent].select(*parent.key, parent.inserted_at), parent
        )
        joined_df = lookup_join(
            joined_df, times_df.toDF(*fk.columns, time_col), fk.columns, "left", profile
        )
        violation = _violation_struct(fk, col(time_col).alias("parent_time"))
        violations.append(when(col(table.inserted_at) < col(time_col), violation))
    return _explode_violations(joined_df, violations, "_found").select(
        *df.columns, "_found.*"
    )


def profile_foreign_keys(df: DataFrame, table: TableSpec) -> HotKeyProfile:
    """Return a hot key profile to share across all of a table's foreign key lookups."""
    return HotKeyProfile(df, *(fk.columns for fk in table.foreign_keys))


def timed_links(table: TableSpec) -> list[ForeignKey]:
    """Return the checked foreign keys where both child and parent have an insert timestamp."""
    return [
        fk for fk in checked_links(table) if table.inserted_at and fk.parent.inserted_at
    ]


def checked_links(table: TableSpec) -> list[ForeignKey]:
    """Return the foreign keys of ``table`` that are not implied by its other foreign keys."""
    return [fk for fk in table.foreign_keys if not fk.implied]


def validate_rows(df: DataFrame, table: TableSpec, parents: Tables) -> DataFrame:
    """Add a ``reason`` column with the first constraint each row violates, or null if it is valid.

    The reasons, in order, are ``missing_value``, ``bad_domain``, ``duplicate`` (a row with valid
    values and a lower key has the same text in a unique column) and ``orphan`` (no matching row in
    ``parents``). Redelivered rows are deduplicated.
    """
    has_missing = _any_true(isnull(name) for name in table.required)
    has_bad_domain = _any_true(
        is_invalid for _, is_invalid in _domain_rules(table).values()
    )
    flagged_df = _deduplicate_redelivered(df, table)

    duplicate_conditions = []
    for name in table.unique:
        (key,), normalized_col, min_key_col = table.key, f"_{name}", f"_first_{name}"
        grouped = df.filter(~has_missing & ~has_bad_domain).groupBy(
            folded(name).alias(normalized_col)
        )
        duplicates_df = grouped.agg(
            F.min(key).alias(min_key_col), count("*").alias("_owners")
        )
        duplicates_df = duplicates_df.filter("_owners > 1").drop("_owners")
        flagged_df = lookup_join(
            flagged_df.withColumn(normalized_col, folded(name)),
            duplicates_df,
            normalized_col,
            "left",
        )
        duplicate_conditions.append(col(key) > col(min_key_col))

    flagged_df, orphan_conditions = _with_parent_flags(
        flagged_df, table, parents, sampled=df
    )
    conditions = (
        has_missing,
        has_bad_domain,
        _any_true(duplicate_conditions),
        _any_true(orphan_conditions.values()),
    )
    reason = first_matching_label(dict(zip(REJECTION_REASONS, conditions, strict=True)))
    return flagged_df.select(*df.columns, reason.alias("reason"))


def accepted(screened: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return screened.filter("reason IS NULL").drop("reason")


def get_rejected_rows(screened: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection ``reason``."""
    return screened.filter("reason IS NOT NULL")


def _deduplicate_redelivered(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.distinct() if table.redelivered else df


def _with_parent_flags(
    df: DataFrame, table: TableSpec, parents: Tables, sampled: DataFrame
) -> tuple[DataFrame, dict[ForeignKey, Column]]:
    """Return ``df`` with a match flag per parent, and the orphan condition for each foreign key."""
    profile = profile_foreign_keys(sampled, table)
    orphan_conditions = {}
    for index, fk in enumerate(checked_links(table)):
        flag_col = f"_has_parent_{index}"
        df = flag_matches(df, _parent_keys(fk, parents[fk.parent]), flag_col, profile)
        orphan_conditions[fk] = _is_key_complete(fk) & ~col(flag_col)
    return df, orphan_conditions


def _violation_struct(fk: ForeignKey, detail: Column) -> Column:
    return struct(lit(fk.columns[-1]).alias("column_name"), detail)


def _domain_rules(table: TableSpec) -> dict[str, tuple[Column, Column]]:
    """Map each constrained column to the expression being checked and its violation condition."""
    constrained = (
        field for field in table.fields if field.allowed or field.max_length is not None
    )
    return {field.name: _domain_rule(field) for field in constrained}


def _domain_rule(field: Field) -> tuple[Column, Column]:
    if field.allowed:
        value = col(field.name)
        return value, ~value.isin(*field.allowed)
    length = rtrimmed_length(field.name)
    return length, length > field.max_length


def _explode_violations(
    df: DataFrame, violations: Iterable[Column], output_col: str
) -> DataFrame:
    """Emit one row per non-null violation. Valid rows are filtered out before the array is built."""
    violations = list(violations)
    invalid_df = df.filter(coalesce(*violations).isNotNull())
    return invalid_df.withColumn(output_col, explode(array(*violations))).filter(
        isnotnull(output_col)
    )


def _parent_keys(fk: ForeignKey, parent_df: DataFrame) -> DataFrame:
    return _deduplicate_redelivered(fk.keys_in(parent_df), fk.parent)


def _is_key_complete(fk: ForeignKey) -> Column:
    return ~_any_true(isnull(name) for name in fk.columns)


def _any_true(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. Nulls count as false, so the result is safe to negate."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)
