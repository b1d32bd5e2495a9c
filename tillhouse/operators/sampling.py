"""Exact-size stratified sampling that does not depend on row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample the ceil(n / one_in) rows with the lowest key hash from each stratum of n rows.

    `key` must be unique. Adds `stratum_cnt` (n) and `weight`, the number of rows that each sampled
    row represents.

    To avoid sorting a whole stratum, row counts per hash bucket locate the cutoff bucket. Lower
    buckets are included in full, and only the cutoff bucket is filtered by rank. A large stratum's
    cutoff is near `1 / one_in` of the hash range, so hashes above twice that can share one bucket.
    """
    bucket = shiftrightunsigned("_hash", 63 - _BUCKET_BITS)
    hashed = df.withColumn(
        "_hash", shiftrightunsigned(xxhash64(lit(seed), key), 1)
    ).withColumn("_bucket", least(bucket, lit(2 * 2**_BUCKET_BITS // one_in + 1)))
    window = Window.partitionBy(stratum)
    stratum_cnt = F.sum("count").over(window)
    running_cnt = F.sum("count").over(window.orderBy("_bucket"))
    sample_size = ceil(col("stratum_cnt") / one_in)
    remaining = sample_size - col("_through") + col("count")
    cutoffs = (
        hashed.groupBy(stratum, "_bucket")
        .count()
        .withColumns({"stratum_cnt": stratum_cnt, "_through": running_cnt})
        .filter(remaining.between(1, col("count")))
        .select(
            stratum,
            "stratum_cnt",
            col("_bucket").alias("_last"),
            remaining.alias("_wanted"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_hash", key)
    )
    return (
        join_lookup(hashed, materialize(cutoffs), [stratum])
        .filter(col("_bucket") <= col("_last"))
        .withColumn("_rank", rank)
        .filter((col("_bucket") < col("_last")) | (col("_rank") <= col("_wanted")))
        .select(
            *df.columns,
            "stratum_cnt",
            (col("stratum_cnt") / sample_size).alias("weight"),
        )
    )
