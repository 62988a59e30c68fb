"""Tables appended in numbered batches, which makes retried writes idempotent."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.model.spec import INT, TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.tables import empty_table, apply_write_layout, table_path

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class BatchedTable:
    """A Parquet table partitioned by batch ID; ``counter`` names the partition column."""

    spark: SparkSession
    table: TableSpec
    folder: str
    counter: str = "batch"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        writer = files.writer_with_success_marker(apply_write_layout(df, self.table))
        writer = writer.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.parquet(
            self.path(batch_id), partitionBy=list(self.table.partition_by) or None
        )
        _written_in_this_run.add(self.path(batch_id))

    def expire(self, batch_id: int, partition: str = "") -> None:
        """Delete a superseded batch, or one of its partitions, only if the current run wrote it."""
        if self.path(batch_id) in _written_in_this_run:
            files.remove(self.spark, f"{self.path(batch_id)}/{partition}")

    def start_over(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with a single batch."""
        writer = (
            self.read([])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(table_path(self.folder, self.table), partitionBy=self.counter)
        self.write(df, batch_id)

    def finished(self) -> range:
        """Return the range of completed batch IDs, which are contiguous."""
        names = files.list_names(
            self.spark, table_path(self.folder, self.table), f"{self.counter}=*"
        )
        started_ids = [int(name.partition("=")[2]) for name in names]
        if not started_ids:
            return range(0)
        last_id = max(started_ids)
        return range(
            min(started_ids),
            last_id + files.is_complete(self.spark, self.path(last_id)),
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        return self.read_folders(
            map(self.path, self.finished() if batch_ids is None else batch_ids)
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given batch folders, or partition folders within batches."""
        paths = list(folders)
        if not paths:
            return empty_table(self.spark, self.table).withColumn(self.counter, lit(0))
        reader = self.spark.read.schema(self.table.schema.add(self.counter, INT))
        return reader.option("basePath", table_path(self.folder, self.table)).parquet(
            *paths
        )

    def path(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{table_path(self.folder, self.table)}/{self.counter}={batch_id}"
