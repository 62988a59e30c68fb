"""Stream deduplication: process each row once, however late or often it is delivered.

Spark's ``dropDuplicates`` needs a watermark to evict state, and shuffles all duplicates of a row to
one task. Here each batch is partially deduplicated before the shuffle, and seen keys are stored in
a table. Duplicates share the same event time, so only the batch's month partitions are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import timestamp_ntz_literal, month_key
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.sources import files
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.feeds import BatchAction, foreach_batch_writer


@dataclass(frozen=True)
class DeduplicationState:
    """The ``key`` and non-null ``time`` of all processed rows, partitioned by month."""

    path: str
    key: str
    time: str

    def new_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct rows whose keys were not seen in an earlier batch."""
        spark = batch_df.sparkSession
        partitions = files.list_names(spark, self.path, "month=*")
        months_df = batch_df.groupBy(self._month).agg(F.min(self.time))
        min_time_by_month = dict(months_df.collect()) if partitions else {}
        paths = [
            f"{self.path}/month={month}"
            for month in min_time_by_month
            if f"month={month}" in partitions
        ]
        if not paths:
            return batch_df.distinct()

        seen_df = spark.read.schema(self._entries(batch_df, batch_id).schema).parquet(
            *paths
        )
        in_time_range = col(self.time) >= timestamp_ntz_literal(
            min(min_time_by_month.values())
        )
        seen_df = seen_df.filter(in_time_range & (col("batch") < batch_id)).select(
            self.key
        )
        return batch_df.distinct().join(
            prefilter_by_keys(seen_df, batch_df.select(self.key)), self.key, "left_anti"
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Record a batch's keys as seen. A replayed batch ignores its own earlier entries."""
        entries_df = self._entries(df, batch_id).withColumn("month", self._month)
        entries_df.write.mode("append").parquet(self.path, partitionBy="month")

    @property
    def _month(self) -> Column:
        return month_key(self.time)

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(self.key, self.time, f"{batch_id}L AS batch")


def deduplicating_batch_writer(
    stream_df: DataFrame,
    key_col: str,
    time_col: str,
    target: str,
    name: str,
    process_batch: BatchAction,
) -> DataStreamWriter:
    """Like :func:`foreach_batch_writer`, but skip rows with a null time or an already seen key."""
    state = DeduplicationState(f"{target}/_state/{name}_seen", key_col, time_col)

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(state.new_in(batch_df, batch_id)) as new_df:
            process_batch(new_df, batch_id)
            # Update the state last: writing to a table invalidates cached DataFrames read from it.
            state.add(new_df, batch_id)

    return foreach_batch_writer(
        stream_df.filter(isnotnull(time_col)), target, name, process_new_rows
    )
