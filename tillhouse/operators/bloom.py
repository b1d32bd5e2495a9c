"""A split-block Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each of
its words (Putze, Sanders and Singler, 2007). Building the filter takes one aggregation, and
probing it takes one lookup join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.logic import all_true
from tillhouse.operators.joins import BYTES_PER_VALUE, join_lookup

# Gives a false positive rate of about 0.4%.
BITS_PER_KEY = 12

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))

SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS))
BYTES_PER_BLOCK = BYTES_PER_VALUE * (1 + len(_WORD_COLUMNS))


def required_block_count(n_keys: int) -> int:
    """Return the number of blocks needed for a filter of `n_keys` keys."""
    return max(1, math.ceil(n_keys * BITS_PER_KEY / (64 * len(_WORD_COLUMNS))))


def build(df: DataFrame, key_col: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter from the values of `key_col`."""
    words = [bit_or(mask).alias(name) for name, mask in _bit_masks(key_col).items()]
    return df.groupBy(_block(key_col, n_blocks).alias("block")).agg(*words)


def probe(
    df: DataFrame, key_col: str, blocks: DataFrame, n_blocks: int, output_col: str
) -> DataFrame:
    """Add `output_col`, which is false only if the row's key is definitely not in the filter."""
    joined = join_lookup(
        df.withColumn("block", _block(key_col, n_blocks)), blocks, ["block"], "left"
    )
    might_contain = all_true(
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key_col).items()
    )
    return joined.select(*df.columns, might_contain.alias(output_col))


def _block(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> dict[str, Column]:
    digest = xxhash64(lit(1), key_col)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft", one, shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
