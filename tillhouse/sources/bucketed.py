"""Read and write Parquet data bucketed by a join key, so that joins can avoid shuffling it.

Spark only tracks bucketing through a catalog table, so each read and write temporarily registers
an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Unless this option is disabled, the catalog treats a table's location as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new path. Partition `df` by bucket first for one file each."""
    with _temp_table_name(df.sparkSession) as name:
        writer = df.write.bucketBy(num_buckets, key).option(_GLOB_PATHS_OPTION, False)
        writer.saveAsTable(name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`. The key and bucket count must match the write."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' false) "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
