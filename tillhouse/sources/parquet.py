"""Build DataFrames from Parquet files or local data, always with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import literal_path


def read_paths(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet files or directories. Return an empty DataFrame if `paths` is empty."""
    if not paths:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*map(literal_path, paths))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    Using Arrow produces a local relation of known size and avoids running a Python task.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
