"""Running aggregates over groups of any size.

A plain window sends a whole group to one task. Here each group is split into blocks by the high
bits of an integer position. Each block runs its own window and combines the result with the
aggregate of all preceding blocks, computed recursively on one row per block. Positions are unique
within a group, so a block of `b` bits has at most `2 ** b` rows, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hll_union,
    hll_union_agg,
    lit,
    shiftright,
    zeroifnull,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate function and a function that combines two nullable partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
MAX = RunningAggregate(F.max, greatest)
SKETCH_UNION = RunningAggregate(
    hll_union_agg,
    lambda left, right: coalesce(hll_union(left, right, True), left, right),
)


def with_running_aggregate(
    df: DataFrame,
    aggregator: RunningAggregate,
    value: Column,
    *,
    by: Sequence[str],
    position: Column,
    name: str,
    block_bits: Sequence[int] = (16,),
) -> DataFrame:
    """Add column `name`, aggregating `value` over the group's rows at strictly lower positions.

    `by` and `position` must be non-null. Pass multiple `block_bits` levels if positions are so
    sparse that one row per block would still be too many for one task.
    """
    prepared = df.withColumns({"_position": position, "_value": value})
    accumulated = _accumulate(prepared, aggregator, by, block_bits)
    return accumulated.select(*df.columns, col("_before").alias(name))


def with_row_number(
    df: DataFrame, *, by: Sequence[str], position: Column, name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group, ordered by `position`."""
    counted = with_running_aggregate(
        df, SUM, lit(1), by=by, position=position, name=name
    )
    return counted.withColumn(name, col(name) + 1)


def _accumulate(
    df: DataFrame,
    aggregator: RunningAggregate,
    by: Sequence[str],
    block_bits: Sequence[int],
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_position")
        return aggregator.aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if not block_bits:
        return df.withColumn("_before", aggregate_preceding(*by))

    with_block = df.withColumn("_block", shiftright("_position", block_bits[0]))
    block_aggregates = with_block.groupBy(*by, col("_block").alias("_position")).agg(
        aggregator.aggregate("_value").alias("_value")
    )
    prefix_aggregates = _accumulate(
        block_aggregates, aggregator, by, block_bits[1:]
    ).select(*by, col("_position").alias("_block"), col("_before").alias("_carried"))
    return (
        with_block.withColumn("_within", aggregate_preceding(*by, "_block"))
        .join(prefix_aggregates, [*by, "_block"])
        .withColumn("_before", aggregator.combine(col("_carried"), col("_within")))
    )
