"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even where that is off by default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a :func:`writer_with_success_marker` write to ``folder`` has completed."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file's path, size and modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    version_key = f"{status.getPath().toString()}#{status.getLen()}-{status.getModificationTime()}"
    return uuid.uuid5(uuid.NAMESPACE_URL, version_key).hex


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names directly under ``folder`` that match a glob, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. ``path`` must be unique to this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the current run created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_parquet_column_names(df: DataFrame) -> set[str] | None:
    """Return the lowercase column names in a Parquet scan's first file, or None if it has no files.

    This reads a single footer, like Spark's schema inference, but without launching a Spark job.
    """
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return None
    uri = paths[0]
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(uri)
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(_get_hadoop_conf(spark), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    data_columns = {
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    }
    partition_columns = {
        segment.partition("=")[0] for segment in uri.split("/") if "=" in segment
    }
    return {name.lower() for name in data_columns | partition_columns}


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
