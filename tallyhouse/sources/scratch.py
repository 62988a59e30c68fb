"""Materialization and caching of intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import files

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str | None:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may name none, and then uses temporary folders.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return folder and folder.rstrip("/")


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for tables that outlive the application."""
    return _new_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame backed by the written files.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result supports column
    pruning and has accurate size statistics, so later joins broadcast it exactly when it is small.
    The files are deleted by :func:`release` or on application exit.
    """
    spark = rows.sparkSession
    path = f"{_get_intermediate_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed.

    Other DataFrames are ignored, so only the current run's intermediate results can be deleted.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            files.remove(df.sparkSession, path)


def materialize_measuring(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with an aggregate observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@lru_cache(maxsize=8)
def _get_intermediate_folder(spark: SparkSession) -> str:
    folder = _new_folder(spark, "steps")
    files.make_temp_folder(spark, folder)
    return folder


def _new_folder(spark: SparkSession, prefix: str) -> str:
    if shared_folder := get_shared_folder(spark):
        return f"{shared_folder}/tallyhouse/{prefix}-{uuid.uuid4().hex}"
    return tempfile.mkdtemp(prefix=f"tallyhouse-{prefix}-")
