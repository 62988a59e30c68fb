"""The folders that jobs write to.

A job's tables can't be replaced atomically as a set. Each job therefore keeps a file under its
target's ``_jobs``, which is empty while it writes and describes the run once it has finished.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_output_folder

Source = str | Sequence[str]
"""A folder of tables, or several with the newest first."""

JOB_RECORDS_FOLDER = "_jobs"

_log = logging.getLogger(__name__)


class UnfinishedTargetError(RuntimeError):
    """A folder is being written by a job, or was left behind by one that failed."""


def resolve_source_folders(spark: SparkSession, source: Source) -> list[str]:
    """Return the folders of a source, none of which may be the target of an unfinished job."""
    named = [source] if isinstance(source, (str, os.PathLike)) else source
    for folder in named:
        for job in files.list_names(spark, f"{folder}/{JOB_RECORDS_FOLDER}", "*"):
            if not files.get_file_size(spark, f"{folder}/{JOB_RECORDS_FOLDER}/{job}"):
                raise UnfinishedTargetError(f"{job} has not finished writing {folder}.")
    return [str(folder) for folder in named]


def writes_to_target(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hand a job of ``(spark, source, target)`` a checked target, and record when it is finished.

    Without a target the job gets a new folder under ``spark.checkpoint.dir``. A target that is a
    source, or holds tables that no job wrote, raises ``ValueError``. So a job can replace only
    earlier output, never original data.
    """

    @wraps(job)
    def run(
        spark: SparkSession, source: Source, target: str | None = None, *args, **options
    ):
        target = new_output_folder(spark) if target is None else str(target)
        _check_target(spark, source, target)
        record = f"{target}/{JOB_RECORDS_FOLDER}/{job.__name__}"
        files.write_text(spark, record, "")
        result = job(spark, source, target, *args, **options)
        files.write_text(
            spark, record, f"Read {source}; finished {datetime.now(timezone.utc)}\n"
        )
        _log.info("%s has finished writing %s", job.__name__, target)
        return result

    return run


def _check_target(spark: SparkSession, source: Source, target: str) -> None:
    sources = {
        files.qualify_path(spark, folder)
        for folder in resolve_source_folders(spark, source)
    }
    if files.qualify_path(spark, target) in sources:
        raise ValueError(
            f"The target {target} is also a source, which a job never changes."
        )
    is_output = files.exists(spark, f"{target}/{JOB_RECORDS_FOLDER}")
    if not is_output and files.list_names(spark, target, "*.parquet"):
        raise ValueError(f"The target {target} holds tables that no job wrote.")
