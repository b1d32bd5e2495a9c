"""Locate and read query input tables in a folder of `<table>.parquet` or in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.parquet import read_paths
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory in a plain data folder."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return a table's data paths, using the latest release if `data_dir` is a warehouse."""
    release = Warehouse(spark, data_dir).current()
    if not release.number:
        return [table_path(data_dir, table)]
    release.require(table)
    return release.folders(table)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`. Raises if the table does not exist."""
    return read_paths(spark, table_paths(spark, data_dir, table), table.schema)
