"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order_by`.

    Spark applies a `row_number() = 1` filter both before and after the shuffle, so each input
    partition shuffles only one row per key, even for hot keys.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    ranked = df.withColumn("_rank", row_number().over(latest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")
