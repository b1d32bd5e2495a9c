"""Merge staged batches into the fact table, and roll merges back.

Multiple batches are merged in a single pass. Each merge records its base snapshot and the
batches it applied, which is all that `restore_fact` needs for a point-in-time restore.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import invoice
from tillhouse.functions.moments import timestamp_literal, utc_now
from tillhouse.jobs import summary
from tillhouse.jobs.gate import inherit_validation
from tillhouse.jobs.layouts import get_layout, record_layout
from tillhouse.operators.joins import Size, join_lookup, measure
from tillhouse.plans.merging import collapse_batches
from tillhouse.sources.bucketed import read_bucketed
from tillhouse.sources.parquet import create_local_df, read_paths
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Draft, Release, Warehouse
from tillhouse.tables import FACT, STAGING, Table

# Staging candidates from the most recently cleaned loads.
STAGED_LOADS = Table(
    "etl",
    "staged_loads",
    f"load_id bigint, raw_id bigint, {STAGING.schema}, fault string",
)

_MERGE_METADATA_KEY = f"{FACT}.last_merge"
_BATCH_METADATA_SCHEMA = "load_id bigint, load_order int, loaded_at timestamp_ntz"


@dataclass(frozen=True)
class StagedBatch:
    """Location and timestamp of a staged batch. `load_id` identifies its rows in shared folders.

    If `buckets` is set, the batch has a single dedicated folder, bucketed by invoice id.
    """

    folders: Sequence[str]
    batch_time: datetime
    load_id: int | None = None
    buckets: int | None = None


def merge_staging(warehouse: Warehouse, batch_time: datetime | None = None) -> None:
    """Merge the staging table into the fact table, creating the fact table if needed."""
    with warehouse.draft() as txn:
        txn.require(STAGING)
        merge_batches(txn, [StagedBatch(txn.folders(STAGING), batch_time or utc_now())])


def merge_batches(
    txn: Draft, batches: Sequence[StagedBatch], size: Size | None = None
) -> None:
    """Merge the batches into the fact table, with the same result as merging them sequentially.

    `size` is the combined size of the batches, and is measured if omitted.
    """
    txn.create(FACT)
    _apply_batches(txn, batches, size)
    has_merged = txn.notes.get(_MERGE_METADATA_KEY) != txn.base.notes.get(
        _MERGE_METADATA_KEY
    )
    _record_merge(
        txn, txn.base, [*(_get_recorded_batches(txn) if has_merged else []), *batches]
    )


def restore_fact(warehouse: Warehouse, as_of: datetime) -> None:
    """Restore the fact table to exclude all batches with a batch time after `as_of`.

    Rolls back to the latest snapshot without such batches, then replays any subsequently merged
    batches dated at or before `as_of`. If there are none to replay, no fact data is rewritten.
    """
    with warehouse.draft() as txn:
        base: Release = txn
        batches_to_replay: list[StagedBatch] = []
        while _get_latest_batch_time(base) > as_of:
            batches_to_replay[:0] = [
                batch
                for batch in _get_recorded_batches(base)
                if batch.batch_time <= as_of
            ]
            base = warehouse.release(base.notes[_MERGE_METADATA_KEY]["base"])
        if base is txn:
            return
        txn.point(FACT, base.folders(FACT))
        record_layout(txn, get_layout(base))
        inherit_validation(txn, base)
        if txn.has(summary.DAILY_REVENUE):
            summary.rebuild_summary(txn)
        if batches_to_replay:
            _apply_batches(txn, batches_to_replay)
        _record_merge(txn, base, batches_to_replay)


def read_batches(spark: SparkSession, batches: Sequence[StagedBatch]) -> DataFrame:
    """Union the batches' rows, adding `load_order` (1-based batch position) and `loaded_at`."""
    dfs = []
    metadata_by_folders: dict[tuple[str, ...], list[tuple[int, int, datetime]]] = (
        defaultdict(list)
    )
    for load_order, batch in enumerate(batches, 1):
        if batch.load_id is None:
            metadata_columns = {
                "load_order": lit(load_order),
                "loaded_at": timestamp_literal(batch.batch_time),
            }
            dfs.append(
                _read_valid_rows(spark, batch.folders, batch.buckets).withColumns(
                    metadata_columns
                )
            )
        else:
            metadata_by_folders[tuple(batch.folders)].append(
                (batch.load_id, load_order, batch.batch_time)
            )
    for folders, metadata_rows in metadata_by_folders.items():
        metadata_df = create_local_df(spark, metadata_rows, _BATCH_METADATA_SCHEMA)
        dfs.append(
            join_lookup(_read_valid_rows(spark, folders), metadata_df, ["load_id"])
        )
    columns = ["load_order", *invoice.COLUMNS, "loaded_at"]
    return reduce(DataFrame.unionByName, [df.select(columns) for df in dfs])


def _read_valid_rows(
    spark: SparkSession, folders: Sequence[str], bucket_cnt: int | None = None
) -> DataFrame:
    if bucket_cnt:
        df = read_bucketed(
            spark, folders[0], STAGED_LOADS.schema, "invoice_id", bucket_cnt
        )
    else:
        df = read_paths(spark, folders, STAGED_LOADS.schema)
    return df.filter(col("fault").isNull())


def _apply_batches(
    txn: Draft, batches: Sequence[StagedBatch], size: Size | None = None
) -> None:
    staged_df = read_batches(txn.spark, batches)
    batch_df = (
        materialize(collapse_batches(staged_df)) if len(batches) > 1 else staged_df
    )
    if txn.has(summary.DAILY_REVENUE):
        summary.refresh_summary(txn, batch_df)
    get_layout(txn).merge(txn, batch_df, size or measure(staged_df))


def _record_merge(txn: Draft, base: Release, batches: Sequence[StagedBatch]) -> None:
    high_watermark = max(
        [_get_latest_batch_time(base), *[batch.batch_time for batch in batches]]
    )
    txn.notes[_MERGE_METADATA_KEY] = {
        "base": base.number,
        "loaded_until": high_watermark.isoformat(),
        "batches": [
            [
                [*map(txn.warehouse.relative, batch.folders)],
                str(batch.batch_time),
                batch.load_id,
            ]
            for batch in batches
        ],
    }


def _get_recorded_batches(snapshot: Release) -> list[StagedBatch]:
    to_absolute_path = snapshot.warehouse.absolute
    return [
        StagedBatch(
            [*map(to_absolute_path, folders)],
            datetime.fromisoformat(batch_time),
            load_id,
        )
        for folders, batch_time, load_id in snapshot.notes[_MERGE_METADATA_KEY][
            "batches"
        ]
    ]


def _get_latest_batch_time(snapshot: Release) -> datetime:
    """Return the latest batch time across all merges into the snapshot's fact table."""
    metadata = snapshot.notes.get(_MERGE_METADATA_KEY)
    return (
        datetime.fromisoformat(metadata["loaded_until"]) if metadata else datetime.min
    )
