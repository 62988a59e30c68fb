"""Table readers and writers. Table ``name`` is the file or folder ``<folder>/<name>.parquet``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.spec import Field, Tables, TableSpec
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sizes import is_small_input, choose_num_partitions
from tallyhouse.sources import files

DESCRIPTION_FILE = "_DESCRIPTION"
TOMBSTONE_FILE = "_WITHDRAWN"

_log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A file is missing columns declared in its table's schema."""


class WrittenTables(dict[TableSpec, DataFrame]):
    """A job's output tables in a folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark, self.folder = spark, folder

    def __missing__(self, table: TableSpec) -> DataFrame:
        return self.setdefault(table, scan_table(self.spark, table, self.folder))


def table_path(folder: str, table: TableSpec) -> str:
    """Return the path of ``table`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, table: TableSpec, folder: str) -> bool:
    """Return whether the table exists in ``folder`` and has no tombstone."""
    path = table_path(folder, table)
    if not files.exists(spark, path):
        return False
    return not (
        files.is_folder(spark, path) and files.exists(spark, f"{path}/{TOMBSTONE_FILE}")
    )


def invalidate_table(spark: SparkSession, table: TableSpec, folder: str) -> None:
    """Add a tombstone to a previous run's table so that jobs skip it until it is rewritten."""
    if has_table(spark, table, folder):
        files.write_text(spark, f"{table_path(folder, table)}/{TOMBSTONE_FILE}", "")


def scan_table(spark: SparkSession, table: TableSpec, folder: str) -> DataFrame:
    """Read a table with its declared schema, resolving columns by name."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def load_table(spark: SparkSession, table: TableSpec, folder: str) -> DataFrame:
    """Read a table written upstream, validating that it has the declared columns.

    Raises:
        MissingColumnsError: If a declared column is missing; Spark would read it as all nulls.
    """
    path = table_path(folder, table)
    df = scan_table(spark, table, folder)
    file_columns = files.read_parquet_column_names(df)
    if file_columns is not None and (
        missing := [name for name in table.columns if name not in file_columns]
    ):
        raise MissingColumnsError(
            f"{path} lacks the declared columns {', '.join(missing)}"
        )
    return df


def empty_table(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(*(_cast_expr("NULL", field) for field in table.fields))
    )


def conform_to_schema(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(_cast_expr(f"`{field.name}`", field) for field in table.fields)
    )


def write_table(rows: DataFrame, table: TableSpec, folder: str) -> None:
    """Overwrite an entire table and write its description file."""
    _write(rows, table, folder, "static")


def overwrite_table(rows: DataFrame, table: TableSpec, folder: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    write_table(rows, table, folder)
    return scan_table(rows.sparkSession, table, folder)


def overwrite_tables(tables: Tables, folder: str) -> WrittenTables:
    """Overwrite several tables in parallel and return a lazy mapping of the folder's tables."""
    spark = next(iter(tables.values())).sparkSession
    run_in_parallel(
        spark, tables, lambda table: write_table(tables[table], table, folder)
    )
    return WrittenTables(spark, folder)


def refresh_partitions(rows: DataFrame, table: TableSpec, folder: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _write(rows, table, folder, "dynamic")


def apply_write_layout(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Conform ``rows`` to the schema, then repartition and sort them as the table specifies."""
    rows = conform_to_schema(rows, table)
    if table.partition_by:
        rows = _repartition_for_write(rows, table.partition_by)
    if table.sort_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
    return rows


def _write(rows: DataFrame, table: TableSpec, folder: str, overwrite_mode: str) -> None:
    rows = apply_write_layout(rows, table)
    path = table_path(folder, table)
    writer = files.writer_with_success_marker(rows).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(table.partition_by) or None)
    files.write_text(
        rows.sparkSession, f"{path}/{DESCRIPTION_FILE}", table.description + "\n"
    )
    _log.info("Wrote %s", path)


def _repartition_for_write(
    rows: DataFrame, partition_columns: tuple[str, ...]
) -> DataFrame:
    """Repartition so that small partitions get one file and large ones are split across tasks."""
    if is_small_input(rows):
        # Rebalancing would leave a single task to write every partition folder.
        return rows.repartition(choose_num_partitions(rows), *partition_columns)
    return rows.hint("rebalance", *partition_columns)


def _cast_expr(expr: str, field: Field) -> str:
    return f"CAST({expr} AS {field.type.simpleString()}) AS `{field.name}`"
