"""Incremental maintenance of count and sum aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def update_summary(
    summary: DataFrame,
    *,
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
    count: str,
) -> DataFrame:
    """Subtract the `removed` aggregates from `summary` and add the `added` aggregates.

    All three DataFrames must have the same columns: `keys` and additive measures. Groups whose
    `count` falls to zero are dropped.
    """
    measures = [field for field in summary.schema if field.name not in keys]
    retractions = removed.withColumns(
        {field.name: -col(field.name) for field in measures}
    )
    return (
        summary.unionByName(retractions)
        .unionByName(added)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ]
        )
        .filter(col(count) > 0)
    )
