"""Helpers to read a table's files as a stream and process all available data."""

from __future__ import annotations

import json
import logging
import math
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhouse.model.spec import TableSpec
from tallyhouse.sizes import estimate_input_bytes
from tallyhouse.sources import files
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.tables import table_path

BatchAction = Callable[[DataFrame, int], None]

DEFAULT_BATCHES = 3
DEFAULT_BATCH_MB = 256

MAX_CHUNK_ROWS = 100_000
"""Row limit per chunk, so that a batch from a split file can be read by many parallel tasks."""

OVERSIZE_FACTOR = 1.5
"""A file is split if it is larger than this multiple of the batch size."""

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_URI_SCHEME_PATTERN = "^[^/]*/+"

_log = logging.getLogger(__name__)


def read_table_stream(
    source: Snapshot,
    table: TableSpec,
    target: str,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Stream a table with its declared schema, picking up files that are added to it later.

    Data added since the last run is read in about ``batches`` micro-batches, or more if each would
    exceed ``batch_mb`` of input. The file source can't split a file across batches, so oversized
    files are staged as chunks under ``target`` and read from there.
    """
    if batches < 1 or batch_mb <= 0:
        raise ValueError("A feed needs at least one batch, of a positive size.")
    spark = source.spark
    path = table_path(source.folder_of(table), table)
    is_folder = files.is_folder(spark, path)
    staging_path = table_path(f"{target}/_feeds", table)

    # Maps each file seen by a previous run to whether it was split.
    seen_files = (
        json.loads(files.read_text(spark, f"{staging_path}/_seen") or "{}")
        if is_folder
        else {}
    )
    new_files = (uri for uri in source[table].inputFiles() if uri not in seen_files)
    file_sizes = {uri: files.get_file_size(spark, unquote(uri)) for uri in new_files}
    max_batch_bytes = batch_mb * 2**20
    batch_bytes = min(
        sum(file_sizes.values()) / batches or max_batch_bytes, max_batch_bytes
    )

    chunk_batch_limits = []
    for uri, size in file_sizes.items():
        seen_files[uri] = size > OVERSIZE_FACTOR * batch_bytes or not is_folder
        if seen_files[uri]:
            read_options = {"basePath": path} if is_folder else {}
            file_df = (
                spark.read.schema(table.schema)
                .options(**read_options)
                .parquet(unquote(uri))
            )
            chunk_dir = f"{staging_path}/{files.get_file_version(spark, unquote(uri))}"
            chunk_batch_limits.append(
                _split_into_chunks(file_df, chunk_dir, round(size / batch_bytes, 6))
            )
    files.write_text(spark, f"{staging_path}/_seen", json.dumps(seen_files))

    chunk_batch_bytes = min([*chunk_batch_limits, max_batch_bytes])
    chunks_df = _build_stream_reader(spark, table, chunk_batch_bytes).parquet(
        staging_path, recursiveFileLookup=True
    )
    if not is_folder:
        return chunks_df
    split_paths = [
        re.sub(_URI_SCHEME_PATTERN, "", uri)
        for uri, is_split in seen_files.items()
        if is_split
    ]
    is_unsplit = ~regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "").isin(
        split_paths
    )
    return chunks_df.unionByName(
        _build_stream_reader(spark, table, batch_bytes).parquet(path).filter(is_unsplit)
    )


def foreach_batch_writer(
    stream_df: DataFrame, target: str, name: str, process_batch: BatchAction
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(df, batch_id)`` and checkpoints under ``target``.

    A restart can replay the last batch with the same id, so ``process_batch`` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This session is private to the stream. Without this setting, a cached batch of any size
        # would be written as one file per shuffle partition.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_CONF, "true")
        process_batch(batch_df, batch_id)
        _log.info("Applied batch %d of %s", batch_id, name)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/_checkpoints/{name}"
    )
    return writer.foreachBatch(handle_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _split_into_chunks(df: DataFrame, chunk_dir: str, batches: float) -> float:
    """Stage a file as chunks unless already staged, and return the chunk bytes per batch."""
    spark = df.sparkSession
    if not files.is_complete(spark, chunk_dir):
        rows_per_chunk = min(math.ceil(df.count() / batches), MAX_CHUNK_ROWS)
        writer = files.writer_with_success_marker(df).option(
            "maxRecordsPerFile", rows_per_chunk
        )
        writer.parquet(chunk_dir, mode="append")
    return (
        estimate_input_bytes(spark.read.schema(df.schema).parquet(chunk_dir)) / batches
    )


def _build_stream_reader(
    spark: SparkSession, table: TableSpec, batch_bytes: float
) -> DataStreamReader:
    # The default maxFileAge would skip files that arrive with a timestamp over a week old.
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        maxBytesPerTrigger=math.ceil(batch_bytes), maxFileAge="36500d"
    )
