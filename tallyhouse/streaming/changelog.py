"""Keyed tables that a stream updates incrementally by writing only each batch's changes."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tallyhouse.model.spec import INT, Field, TableSpec
from tallyhouse.operators.sets import get_latest_per_key, union_and_sum
from tallyhouse.sources import files
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.tables import (
    conform_to_schema,
    empty_table,
    refresh_partitions,
    scan_table,
    table_path,
)

SNAPSHOT_EVERY = 30

ROWS_PER_BUCKET = 2**24
MIN_PARTS, MAX_PARTS = 8, 2**14


class ChangeLog:
    """A versioned table with last-write-wins semantics per key.

    Version ``n`` depends only on earlier versions, so rewriting it after a restart is idempotent.
    Every ``SNAPSHOT_EVERY``-th version, starting with 0, is a full snapshot from which reads start.
    A running stream expires the versions it wrote before the second most recent snapshot. Older
    directories from previous runs are never read and must be cleaned up manually.
    """

    def __init__(self, spark: SparkSession, table: TableSpec, folder: str):
        self.table = table
        self.versions = BatchedTable(spark, table, folder, counter="version")

    def entries(self, version: int) -> DataFrame:
        """Return the log entries that make up a version, unmerged to allow predicate pushdown."""
        return self.versions.read(
            range(max(version - version % SNAPSHOT_EVERY, 0), version + 1)
        )

    def merge(self, entries_df: DataFrame) -> DataFrame:
        """Return the latest entry for each key."""
        return conform_to_schema(
            get_latest_per_key(entries_df, self.table.key, ["version"]), self.table
        )

    def read(self) -> DataFrame:
        """Return the table as of the latest committed version."""
        return self.merge(self.entries(self.versions.finished().stop - 1))

    def write(self, changes_df: DataFrame, version: int) -> None:
        """Write the inserted and updated rows, one per key, as the given version."""
        if version and version % SNAPSHOT_EVERY == 0:
            entries_df = conform_to_schema(changes_df, self.table).withColumn(
                "version", lit(version)
            )
            changes_df = self.merge(self.entries(version - 1).unionByName(entries_df))
            for old_version in range(
                version - 2 * SNAPSHOT_EVERY, version - SNAPSHOT_EVERY
            ):
                self.versions.expire(old_version)
        self.versions.write(changes_df, version)


class TotalsLog(ChangeLog):
    """A change log of additive deltas, so a batch does not need to read the current totals."""

    def merge(self, entries_df: DataFrame) -> DataFrame:
        """Sum the entries for each key."""
        return conform_to_schema(
            union_and_sum([entries_df.drop("version")], by=self.table.key), self.table
        )


class BucketedChangeLog:
    """A change log hash-bucketed on the column ``by``, for tables too large to scan in full.

    A batch reads only the buckets it affects, and compacts such a bucket once it spans
    ``SNAPSHOT_EVERY`` versions. Each version is committed with a manifest listing the versions that
    make up every bucket. The bucket count is derived from the size of the first version.
    """

    def __init__(self, spark: SparkSession, table: TableSpec, folder: str, by: str):
        self.spark, self.table, self.by = spark, table, by
        fields = (*table.fields, Field("part", INT))
        bucketed_spec = replace(
            table, fields=fields, partition_by=("part",), sort_by=(by,)
        )
        self.versions = BatchedTable(spark, bucketed_spec, folder, counter="version")

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(self._layout, reversed(self.versions.finished())), None)

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0."""
        num_buckets = min(max(df.count() // ROWS_PER_BUCKET, MIN_PARTS), MAX_PARTS)
        self._write(df, 0, [[] for _ in range(num_buckets)])

    def parts_of(self, df: DataFrame, version: int) -> list[int]:
        """Return the buckets that the rows of ``df`` hash to."""
        return df.agg(collect_set(self._part(self._layout(version)))).first()[0]

    def entries(self, version: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return the unmerged log entries of a version, optionally limited to ``buckets``."""
        manifest = self._layout(version)
        return self.versions.read_folders(
            f"{self.versions.path(bucket_version)}/part={bucket}"
            for bucket in (range(len(manifest)) if buckets is None else buckets)
            for bucket_version in manifest[bucket]
        )

    def read(self) -> DataFrame:
        """Return the table as of the latest committed version."""
        return self._merge(self.entries(self.last_version() or 0))

    def write(
        self, changes_df: DataFrame, version: int, buckets: Sequence[int]
    ) -> None:
        """Write the upserted rows, one per key and all within ``buckets``, as the given version."""
        manifest = self._layout(version - 1)
        for bucket, previous_versions in enumerate(self._layout(version - 2)):
            for superseded_version in set(previous_versions) - set(manifest[bucket]):
                self.versions.expire(superseded_version, f"part={bucket}")

        if to_compact := {
            bucket for bucket in buckets if len(manifest[bucket]) >= SNAPSHOT_EVERY
        }:
            entries_df = conform_to_schema(changes_df, self.table).withColumn(
                "version", lit(version)
            )
            changes_df = self._merge(
                self.entries(version - 1, to_compact)
                .drop("part")
                .unionByName(entries_df)
            )
        self._write(
            changes_df,
            version,
            [
                [] if bucket in to_compact else versions
                for bucket, versions in enumerate(manifest)
            ],
        )

    def _write(self, df: DataFrame, version: int, manifest: list[list[int]]) -> None:
        self.versions.write(df.withColumn("part", self._part(manifest)), version)
        for dir_name in files.list_names(
            self.spark, self.versions.path(version), "part=*"
        ):
            manifest[int(dir_name.removeprefix("part="))].append(version)
        files.write_text(self.spark, self._note(version), json.dumps(manifest))

    def _merge(self, entries_df: DataFrame) -> DataFrame:
        return conform_to_schema(
            get_latest_per_key(entries_df, self.table.key, ["version"]), self.table
        )

    def _part(self, manifest: list[list[int]]) -> Column:
        return pmod(xxhash64(self.by), lit(len(manifest))).cast("int")

    def _layout(self, version: int) -> list[list[int]]:
        return json.loads(files.read_text(self.spark, self._note(version)) or "[]")

    def _note(self, version: int) -> str:
        return f"{self.versions.path(version)}/_PARTS"


def add_to_totals(
    deltas_df: DataFrame, table: TableSpec, target: str, batch_id: int
) -> None:
    """Add a batch's deltas, one row per key, to an unversioned totals table partitioned by period.

    The deltas go to a write-ahead log first. The affected partitions are then rebuilt from the
    log, so an interrupted overwrite loses no data.
    """
    (period_col,) = table.partition_by
    totals_log = TotalsLog(deltas_df.sparkSession, table, f"{target}/_state")
    totals_log.write(deltas_df, batch_id)
    (affected_periods,) = (
        totals_log.versions.read([batch_id]).agg(collect_set(period_col)).first()
    )
    totals_df = totals_log.merge(
        totals_log.entries(batch_id).filter(col(period_col).isin(affected_periods))
    )
    refresh_partitions(totals_df, table, target)


def read_totals(spark: SparkSession, table: TableSpec, target: str) -> DataFrame:
    """Read the :func:`add_to_totals` table without its period column; empty before any batch."""
    table_exists = files.exists(spark, table_path(target, table))
    totals_df = (
        scan_table(spark, table, target) if table_exists else empty_table(spark, table)
    )
    return totals_df.drop(*table.partition_by)
