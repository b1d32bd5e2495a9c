"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.running import SUM, with_running_aggregate


def histogram_median(
    histogram: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's lower median (position ceil(n/2) in ascending order) as `output_col`.

    `histogram` must have one row per group and non-null decimal `value_col`, with its `count`.
    """
    scale = histogram.schema[value_col].dataType.scale
    position = (col(value_col) * 10**scale).cast("bigint")
    group_sizes = histogram.groupBy(*by).agg(F.sum("count").alias("_size"))
    preceding_cnt = col("_below")
    count = col("count")
    group_size = col("_size")
    return (
        with_running_aggregate(
            histogram, SUM, count, by=by, position=position, name="_below"
        )
        .join(group_sizes, list(by))
        .filter(
            (2 * preceding_cnt < group_size)
            & (2 * (preceding_cnt + count) >= group_size)
        )
        .select(*by, col(value_col).alias(output_col))
    )
