"""Row deletion that applies foreign key ON DELETE actions: CASCADE, SET NULL and RESTRICT."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.model.spec import ForeignKey, OnDelete, Tables, TableSpec
from tallyhouse.operators.joins import HotKeyProfile, flag_matches
from tallyhouse.sources.scratch import materialize

_MATCHED_COL = "_hit"


class DeleteRestrictedError(Exception):
    """A RESTRICT constraint rejected the whole delete. ``blockers`` maps tables to blocking rows."""

    def __init__(self, message: str, blockers: Tables):
        super().__init__(message)
        self.blockers = blockers


@dataclass
class DeleteResult:
    """The result of a delete for each affected table.

    Attributes:
        deleted: The deleted rows.
        remaining: The new contents of each table with deleted rows or nulled foreign keys.
        blockers: Remaining rows that would be orphaned and therefore block the delete.
    """

    deleted: dict[TableSpec, DataFrame] = field(default_factory=dict)
    remaining: dict[TableSpec, DataFrame] = field(default_factory=dict)
    blockers: dict[TableSpec, DataFrame] = field(default_factory=dict)

    def require_unblocked(self) -> DeleteResult:
        """Return this result, or raise :class:`DeleteRestrictedError` if it has blocking rows."""
        for table, blocking_df in self.blockers.items():
            if not blocking_df.isEmpty():
                message = f"Nothing was deleted: rows of {table.name} depend on the requested rows."
                raise DeleteRestrictedError(message, self.blockers)
        return self


def delete_cascade(
    tables: Tables, schema: Sequence[TableSpec], requests: Tables
) -> DeleteResult:
    """Compute the effect of deleting the requested rows on every table in a schema.

    RESTRICT violations are recorded but not raised. Use :func:`delete_restrict` unless referenced
    rows have already been filtered out of the requests. Each parent's deleted keys are materialized
    once. There are usually few, so child tables are filtered by a broadcast join with no shuffle.

    Args:
        schema: The table specs, parents first.
        requests: The keys to delete from each table, as a DataFrame of only its key columns,
            matched by position. Null, unknown and duplicate keys are ignored.
    """
    parents = {fk.parent for table in schema for fk in table.foreign_keys}
    deleted_keys: dict[TableSpec, DataFrame] = {}
    result = DeleteResult()

    def get_deleted_parent_keys(
        table: TableSpec, action: OnDelete
    ) -> dict[ForeignKey, DataFrame]:
        fks = (fk for fk in table.foreign_keys if fk.on_delete is action)
        return {
            fk: fk.keys_in(deleted_keys[fk.parent])
            for fk in fks
            if fk.parent in deleted_keys
        }

    def get_remaining_rows(table: TableSpec) -> DataFrame:
        return result.remaining[table] if table in result.remaining else tables[table]

    for table in schema:
        key_sets = list(get_deleted_parent_keys(table, OnDelete.CASCADE).values())
        if table in requests:
            key_sets.append(requests[table].toDF(*table.key).distinct())
        if key_sets:
            deleted_df, remaining_df = _split_by_keys(tables[table], key_sets)
            if table in parents:
                deleted_keys[table] = materialize(deleted_df.select(*table.key))
                deleted_df, remaining_df = (
                    tables[table]
                    .join(deleted_keys[table], list(table.key), how)
                    .select(*deleted_df.columns)
                    for how in ("left_semi", "left_anti")
                )
            result.deleted[table], result.remaining[table] = deleted_df, remaining_df
        for fk, keys in get_deleted_parent_keys(table, OnDelete.SET_NULL).items():
            result.remaining[table] = delete_set_null(
                get_remaining_rows(table), fk.columns, keys
            )
        if restrict_key_sets := list(
            get_deleted_parent_keys(table, OnDelete.RESTRICT).values()
        ):
            result.blockers[table] = _split_by_keys(
                get_remaining_rows(table), restrict_key_sets
            )[0]
    return result


def delete_restrict(
    tables: Tables, schema: Sequence[TableSpec], requests: Tables
) -> DeleteResult:
    """Delete atomically, failing if any remaining row still references a deleted row.

    Raises:
        DeleteRestrictedError: If a RESTRICT constraint is violated. Includes the blocking rows.
    """
    return delete_cascade(tables, schema, requests).require_unblocked()


def delete_set_null(
    df: DataFrame, columns: Sequence[str], deleted_keys: DataFrame
) -> DataFrame:
    """Set ``columns`` to null where they match the distinct ``deleted_keys``, keeping all rows."""
    flagged_df = flag_matches(df, deleted_keys.toDF(*columns), _MATCHED_COL)
    nulled_columns = {name: when(~col(_MATCHED_COL), col(name)) for name in columns}
    return flagged_df.withColumns(nulled_columns).drop(_MATCHED_COL)


def _split_by_keys(
    df: DataFrame, key_sets: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match any of the key sets and rows that match none."""
    flags = [f"{_MATCHED_COL}_{i}" for i in range(len(key_sets))]
    flagged_df = df
    profile = HotKeyProfile(df, *(keys.columns for keys in key_sets))
    for flag, keys in zip(flags, key_sets):
        flagged_df = flag_matches(flagged_df, keys, flag, profile)
    is_matched = expr(" OR ".join(flags))
    return flagged_df.filter(is_matched).drop(*flags), flagged_df.filter(
        ~is_matched
    ).drop(*flags)
