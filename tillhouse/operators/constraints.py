"""Aggregate checks for database-style constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.amounts import sum_counts
from tillhouse.operators.reshape import stack


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows checked and the rows where each rule is false, in a single scan."""
    counts = df.agg(
        count("*").alias("checked_cnt"),
        *[count_if(~rule).alias(name) for name, rule in rules.items()],
    )
    entries = {
        name: {"checked_cnt": col("checked_cnt"), "violation_cnt": col(name)}
        for name in rules
    }
    return stack(counts, [], "rule_name", entries)


def check_key(df: DataFrame, key: Column) -> DataFrame:
    """Check that `key` is non-null and unique, returning one row of null and duplicate counts."""
    is_not_null = col("key").isNotNull()
    row_cnt = col("count")
    return (
        df.groupBy(key.alias("key"))
        .count()
        .agg(
            sum_counts(row_cnt).alias("row_cnt"),
            sum_counts(when(~is_not_null, row_cnt)).alias("null_cnt"),
            count_if(is_not_null & (row_cnt > 1)).alias("repeated_key_cnt"),
            sum_counts(when(is_not_null, row_cnt - 1)).alias("surplus_cnt"),
        )
        .withColumn("passed", (col("null_cnt") == 0) & (col("repeated_key_cnt") == 0))
    )
