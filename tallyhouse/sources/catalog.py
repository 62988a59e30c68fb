"""Catalog registration that exposes output tables to SQL users and dashboards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse.model.spec import TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.tables import table_path


def register_tables(
    spark: SparkSession, tables: Iterable[TableSpec], folder: str, database: str
) -> None:
    """Register the tables in ``folder`` as external catalog tables with their descriptions.

    Call this again after a reload so that the catalog picks up new files and partitions.

    Raises:
        ValueError: If the database already has a table of the same name at a different location.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in tables:
        name = f"{database}.{table.name}"
        path = files.qualify_path(spark, table_path(folder, table))
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, path, "parquet", description=table.description
            )
        elif _get_table_location(spark, name) != path:
            raise ValueError(
                f"{name} is already registered for {_get_table_location(spark, name)}"
            )
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
        spark.catalog.refreshTable(name)


def _get_table_location(spark: SparkSession, table_name: str) -> str:
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    )
    return files.qualify_path(
        spark, metadata_df.filter("col_name = 'Location'").first()["data_type"]
    )
