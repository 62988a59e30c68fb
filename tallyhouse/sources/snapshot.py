"""A snapshot of a job's input tables.

Jobs never modify their input. Each writes the tables it changes to a target folder, and the next
job reads ``[that target, the earlier source]``, resolving each table to the first folder that
contains it. A failed job therefore leaves its input intact and can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.spec import TableSpec
from tallyhouse.sources.tables import empty_table, has_table, load_table
from tallyhouse.sources.targets import Source, resolve_source_folders


class Snapshot(dict[TableSpec, DataFrame]):
    """Maps table specs to DataFrames, loading each table lazily on first access."""

    def __init__(self, spark: SparkSession, source: Source):
        super().__init__()
        self.spark = spark
        self.folders = resolve_source_folders(spark, source)

    def __missing__(self, table: TableSpec) -> DataFrame:
        self[table] = self.open(table)
        return self[table]

    def open(self, table: TableSpec) -> DataFrame:
        return load_table(self.spark, table, self.folder_of(table))

    def newest(self, *tables: TableSpec) -> TableSpec | None:
        """Return whichever alternative table is in the newest folder, or None if none exists."""
        return self._find(tables)[0]

    def folder_of(self, table: TableSpec) -> str:
        """Return the newest folder that contains ``table``."""
        folder = self._find([table])[1]
        if folder is None:
            raise FileNotFoundError(
                f"No table {table.name} in {', '.join(self.folders)}"
            )
        return folder

    def or_empty(self, table: TableSpec) -> DataFrame:
        """Return a table written by a previous run, or an empty DataFrame if there is none yet."""
        return self[table] if self.newest(table) else empty_table(self.spark, table)

    def _find(
        self, tables: Sequence[TableSpec]
    ) -> tuple[TableSpec, str] | tuple[None, None]:
        for folder in self.folders:
            for table in tables:
                if has_table(self.spark, table, folder):
                    return table, folder
        return None, None
