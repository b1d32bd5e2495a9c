"""Upserts and row comparisons between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, min_by, struct, when

from tillhouse.operators import bloom
from tillhouse.operators.joins import Size, get_broadcast_limit
from tillhouse.sources.scratch import materialize

# Bloom filtering scans the target twice, so it only pays off from this target-to-source row ratio.
PREFILTER_RATIO = 8


def old(name: str) -> Column:
    """Return a column from the existing side of `join_old_and_new`."""
    return col(f"old.{name}")


def new(name: str) -> Column:
    """Return a column from the incoming side of `join_old_and_new`."""
    return col(f"new.{name}")


def column_changed(name: str) -> Column:
    """Check whether a column differs between the sides of `join_old_and_new` (null-safe)."""
    return ~old(name).eqNullSafe(new(name))


def join_old_and_new(
    existing: DataFrame, incoming: DataFrame, key: str, how: str
) -> DataFrame:
    """Join two tables on a non-null key, aliasing them for use with `old` and `new`."""
    return existing.alias("old").join(incoming.alias("new"), old(key) == new(key), how)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_columns: Sequence[str],
    source_size: Size | None = None,
) -> DataFrame:
    """Return `target` with new keys from `source` inserted and matching keys updated.

    Matched rows take `update_columns` from the source and keep their other columns, even when
    the chosen value is null. The key must be non-null, and unique in the source.

    By default both sides are shuffled once, evenly, by key. Passing `source_size` can avoid
    shuffling the whole target: a small source is broadcast, and for a medium-sized source a
    broadcast Bloom filter selects the few target rows that need to be shuffled.
    """
    in_target = old(key).isNotNull()
    in_source = new(key).isNotNull()

    def merge_column(name: str) -> Column:
        use_source = in_source if name in update_columns else ~in_target
        return when(use_source, new(name)).otherwise(old(name)).alias(name)

    def merge_rows(existing: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
        return join_old_and_new(existing, incoming, key, how).select(
            [*map(merge_column, target.columns)]
        )

    if source_size is None:
        return merge_rows(target, source, "full_outer")

    broadcast_limit = get_broadcast_limit(target.sparkSession)
    if source_size.bytes <= broadcast_limit:
        matched_keys = target.select(key).join(
            broadcast(source.select(key)), key, "left_semi"
        )
        inserted = source.join(broadcast(matched_keys.distinct()), key, "left_anti")
        updated = merge_rows(target, broadcast(source), "left")
        return updated.unionByName(inserted.select(target.columns))

    block_cnt = bloom.required_block_count(source_size.rows)
    filter_fits = block_cnt * bloom.BYTES_PER_BLOCK <= broadcast_limit
    if not filter_fits or target.count() < PREFILTER_RATIO * source_size.rows:
        return merge_rows(target, source, "full_outer")

    bloom_filter = materialize(bloom.build(source, key, block_cnt))
    probed = bloom.probe(target, key, bloom_filter, block_cnt, "_may_match")
    unmatched = probed.filter(~col("_may_match")).select(target.columns)
    return unmatched.unionByName(
        merge_rows(probed.filter("_may_match"), source, "full_outer")
    )


def collapse_upserts(
    sources: DataFrame, key: str, order_by: str, update_columns: Sequence[str]
) -> DataFrame:
    """Collapse a sequence of upsert sources, ordered by `order_by`, into one equivalent source.

    Each key takes `update_columns` from its last source and the other columns from its first.
    """
    insert_only = [
        name for name in sources.columns if name not in (key, order_by, *update_columns)
    ]
    return (
        sources.groupBy(key)
        .agg(
            min_by(struct(*insert_only), order_by).alias("first"),
            max_by(struct(*update_columns), order_by).alias("last"),
        )
        .select(key, "first.*", "last.*")
    )
