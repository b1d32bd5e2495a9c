"""Isolated scratch warehouses for queries that write, so the data folder is never modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.sources.data_folder import table_paths
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

# Default batch timestamp, fixed so that query results are reproducible.
BATCH_TIME = datetime(2025, 10, 1)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded with `tables` from the data folder."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.adopt({table: table_paths(spark, data_dir, table) for table in tables})
    return warehouse
