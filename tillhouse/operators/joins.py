"""Skew-aware joins that check a table's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.functions.amounts import sum_counts
from tillhouse.sources.scratch import materialize

# Session settings: the maximum broadcast size in bytes, and the row count at which a key is hot.
BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastLimitBytes"
SKEW_THRESHOLD_SETTING = "spark.tillhouse.hotKeyRows"
_DEFAULTS = {BROADCAST_LIMIT_SETTING: 32 * 1024 * 1024, SKEW_THRESHOLD_SETTING: 50_000}

# Keys outside the top MAX_HOT_KEYS are shuffled; each has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_HOT_BYTES = 32 * 1024 * 1024

# Up to this many keys are pushed down as a filter, so the scan can skip files and row groups.
MAX_PUSHDOWN_KEYS = 500

# Per-value overhead in a broadcast table, excluding string and binary content.
BYTES_PER_VALUE = 16

# Flags for the join sides a row belongs to, and the salt columns that split a skewed key.
SIDE_COLUMNS = ("_is_left", "_is_right")
SALT_COLUMNS = ("_left_slice", "_right_slice")


class Size(NamedTuple):
    """A table's row count and estimated uncompressed in-memory size in bytes."""

    rows: int
    bytes: int


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes. Nested columns are not supported."""
    total = lit(BYTES_PER_VALUE * len(df.schema)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            total = total + coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return total


def measure(df: DataFrame) -> Size:
    """Measure a flat DataFrame. This runs a scan unless it is local, so materialize it first."""
    if df.isLocal():
        sizes = [size for (size,) in df.select(estimate_row_bytes(df)).collect()]
        return Size(len(sizes), sum(sizes))
    return Size(*df.agg(count("*"), sum_counts(estimate_row_bytes(df))).first())


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return _get_setting(spark, BROADCAST_LIMIT_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the broadcast limit."""
    return measure(df).bytes <= get_broadcast_limit(df.sparkSession)


def filter_by_keys(
    df: DataFrame, other: DataFrame, key: str, size: Size | None = None
) -> DataFrame:
    """Keep the rows whose key occurs in `other`, without a shuffle if its keys fit a broadcast.

    `size` is an optional upper bound on the size of `other`, which can avoid measuring it.
    """
    keys = other.select(key)
    size = _estimate_keys_size(keys, size)
    if size.bytes > get_broadcast_limit(df.sparkSession):
        return _semi_join(df, keys)
    if size.rows <= MAX_PUSHDOWN_KEYS:
        return df.filter(col(key).isin([value for (value,) in keys.collect()]))
    return _semi_join(df, broadcast(keys))


def prefilter(
    df: DataFrame, other: DataFrame, key: str, size: Size | None = None
) -> DataFrame:
    """Drop unmatched rows before a join with `other`, if a broadcast semi join is possible.

    A batch's keys often fit a broadcast when its full rows do not. See `filter_by_keys` for `size`.
    """
    keys = other.select(key)
    can_broadcast = _estimate_keys_size(keys, size).bytes <= get_broadcast_limit(
        df.sparkSession
    )
    return _semi_join(df, broadcast(keys)) if can_broadcast else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table using null-safe key equality.

    `lookup` must have at most one row per key, and `how` is "inner" or "left". The lookup is read
    more than once, so `materialize` it if it is expensive to compute. A small lookup is broadcast.
    Otherwise the hot keys of `df` use a broadcast join and only the remaining rows are shuffled.
    If even the hot keys' lookup rows are too large, adaptive query execution handles the skew.
    """
    if fits_broadcast(lookup):
        return _join_null_safe(df, broadcast(lookup), on, how)

    key_hash = xxhash64(*on)
    hot_keys = materialize(
        df.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(col("count") >= _get_setting(df.sparkSession, SKEW_THRESHOLD_SETTING))
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot")
    )
    if hot_keys.isEmpty():
        return _join_null_safe(df, lookup, on, how)

    hot_keys = broadcast(hot_keys)
    is_hot = key_hash == col("_hot")
    hot_lookup = materialize(lookup.join(hot_keys, is_hot, "left_semi"))
    if measure(hot_lookup).bytes > MAX_HOT_BYTES:
        return _join_null_safe(df, lookup, on, how)
    hot_rows = df.join(hot_keys, is_hot, "left_semi")
    broadcast_joined = _join_null_safe(hot_rows, broadcast(hot_lookup), on, how)
    shuffle_joined = _join_null_safe(
        df.join(hot_keys, is_hot, "left_anti"), lookup, on, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def join_salted(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Inner join with salting for keys that may be skewed on both sides. All matches are kept.

    Each side of a skewed key is split into salt buckets of about `tile_rows` rows. Every pair of
    buckets (a tile) gets its own join key, which spreads the key's matches over many tasks.
    """
    sides = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    skewed_keys = materialize(
        sides.groupBy(key)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_slices"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_slices"),
        )
        .filter(greatest("_left_slices", "_right_slices") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, key)

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        flagged = df.withColumns({name: lit(name == side) for name in SIDE_COLUMNS})
        salted = salt_skewed_keys(flagged, key, skewed_keys).drop(*SIDE_COLUMNS)
        # Repartition explicitly so AQE does not coalesce partitions that the join will expand.
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), key, *SALT_COLUMNS
        )

    return (
        add_salt(left, "_is_left")
        .join(add_salt(right, "_is_right"), [key, *SALT_COLUMNS])
        .drop(*SALT_COLUMNS)
    )


def salt_skewed_keys(df: DataFrame, key: str, skewed_keys: DataFrame) -> DataFrame:
    """Add `SALT_COLUMNS`, replicating rows so each matching pair shares exactly one salted key.

    `df` must have `SIDE_COLUMNS`. `skewed_keys` provides the bucket counts `_left_slices` and
    `_right_slices` for keys that need more than one bucket.
    """
    salted = join_lookup(df, skewed_keys, [key], "left").withColumn(
        "_lot", xxhash64(*df.columns)
    )
    for salt_col, side, other_side in zip(
        SALT_COLUMNS, SIDE_COLUMNS, reversed(SIDE_COLUMNS), strict=True
    ):
        bucket_cnt = greatest(f"{salt_col}s", lit(1))
        row_salt = pmod("_lot", bucket_cnt)
        all_salts = when(col(other_side), sequence(lit(0), bucket_cnt - 1))
        salted = salted.withColumn(
            salt_col, explode(all_salts.otherwise(array(row_salt)))
        )
        salted = salted.withColumn(side, col(side) & (col(salt_col) == row_salt))
    return salted.select(*df.columns, *SALT_COLUMNS)


def _estimate_keys_size(keys: DataFrame, max_size: Size | None) -> Size:
    is_small = max_size is not None and max_size.bytes <= get_broadcast_limit(
        keys.sparkSession
    )
    return max_size if is_small else measure(keys)


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_semi").select(df.columns)


def _join_null_safe(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
