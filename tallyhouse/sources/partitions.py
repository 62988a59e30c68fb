"""Staged partition overwrites, for updates that read from the partitions they replace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, explode, lit

from tallyhouse.model.spec import BOOLEAN, Field, TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.tables import (
    empty_table,
    refresh_partitions,
    overwrite_table,
    scan_table,
    table_path,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a single numeric or date column.

    Overwriting a partition is not atomic, so a failure midway would lose rows that should be kept.
    Each update is therefore written in full to a staging folder, then copied into the partitions.
    """

    spark: SparkSession
    table: TableSpec
    folder: str

    def read(self) -> DataFrame:
        """Read the entire table."""
        return scan_table(self.spark, self.table, self.folder)

    def within(self, partition_values: Sequence) -> Column:
        """Return a predicate matching the given partition values, which may include None."""
        column = col(self._column)
        predicate = column.isin(
            [value for value in partition_values if value is not None]
        )
        return predicate | column.isNull() if None in partition_values else predicate

    def update(self, df: DataFrame, partition_values: Sequence) -> None:
        """Overwrite the given partitions with ``df``."""
        # Stage one placeholder row per partition to track the partitions that end up empty.
        value_type = self.table.field(self._column).type.simpleString()
        placeholders_df = self.spark.range(0, 1, numPartitions=1).select(
            explode(lit(list(partition_values)).cast(f"array<{value_type}>")).alias(
                self._column
            ),
            lit(True).alias("placeholder"),
        )
        staged_df = df.withColumn("placeholder", lit(False))
        staged_df = staged_df.unionByName(placeholders_df, allowMissingColumns=True)
        overwrite_table(staged_df, self._staged, self._staging_folder)
        self.finish_interrupted_update()

    def finish_interrupted_update(self) -> None:
        """Apply the staged update if it is fully written and has not been applied yet."""
        staging_path = table_path(self._staging_folder, self._staged)
        done_marker = f"{staging_path}/_DONE"
        if not files.is_complete(self.spark, staging_path) or files.exists(
            self.spark, done_marker
        ):
            return
        staged_df = scan_table(self.spark, self._staged, self._staging_folder)
        refresh_partitions(staged_df.filter("NOT placeholder"), self.table, self.folder)

        partitions_df = staged_df.groupBy(self._column).agg(
            every("placeholder").alias("empty")
        )
        self.clear([value for value, _ in partitions_df.filter("empty").collect()])
        files.write_text(self.spark, done_marker, "")

    def clear(self, partition_values: Sequence) -> None:
        """Truncate the given partitions."""
        empty_df = empty_table(self.spark, self.table).drop(self._column)
        for value in partition_values:
            partition_name = (
                f"{self._column}={_NULL_PARTITION if value is None else value}"
            )
            empty_df.write.mode("overwrite").parquet(f"{self._path}/{partition_name}")

    @property
    def _column(self) -> str:
        (column,) = self.table.partition_by
        return column

    @property
    def _path(self) -> str:
        return table_path(self.folder, self.table)

    @property
    def _staging_folder(self) -> str:
        """Staging path, hidden from readers by its underscore and cleared by a full refresh."""
        return f"{self._path}/_update"

    @property
    def _staged(self) -> TableSpec:
        fields = (*self.table.fields, Field("placeholder", BOOLEAN))
        return replace(self.table, fields=fields, partition_by=())
