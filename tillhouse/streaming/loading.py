"""Streaming versions of the ingest and transform steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.logic import first_true_name
from tillhouse.jobs.backfill import iter_load_groups
from tillhouse.jobs.transform import apply_loads
from tillhouse.operators.joins import join_lookup
from tillhouse.plans import deliveries
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.runner import publish_stream
from tillhouse.tables import (
    BACKLOG_LOADS,
    CSV_FILES,
    CSV_LINES,
    FACT,
    RAW_COLUMNS_DDL,
    Table,
)

RAW_LINES = Table(
    "raw", "raw_lines", f"file_id bigint, line_no bigint, {RAW_COLUMNS_DDL}"
)
LINE_QUARANTINE = Table("raw", "line_quarantine", f"{CSV_LINES.schema}, reason string")


def ingest_lines(
    lines: DataFrame,
    files_path: str,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of CSV records using each file's header and append them to `RAW_LINES`.

    A record that cannot be mapped to columns goes to `LINE_QUARANTINE` instead of failing its
    file. The file metadata table at `files_path` is reloaded for each micro-batch; register a
    file there before its lines arrive.
    """
    warehouse.create(RAW_LINES, LINE_QUARANTINE)
    reject_reason = first_true_name(
        {
            "unlisted_file": col("header_cnt").isNull(),
            "missing_header": col("missing_headers") != "",
            "unreadable": col("field_cnt").isNull(),
            "too_many_fields": col("field_cnt") > col("header_cnt"),
        }
    )

    def append_batch(txn: Draft, batch_df: DataFrame) -> None:
        headers_df = deliveries.parse_headers(
            read_paths(txn.spark, [files_path], CSV_FILES.schema)
        )
        records_df = join_lookup(
            deliveries.records(batch_df), headers_df, ["file_id"], "left"
        )
        # Write both tables in a single pass; each reads its own columns from its own partition.
        is_valid = col("reason").isNull()
        target = (
            when(is_valid, RAW_LINES.name)
            .otherwise(LINE_QUARANTINE.name)
            .alias("table")
        )
        rejected_text = when(~is_valid, col("line_text")).alias("line_text")
        extra_cols = [target, "file_id", "line_no", rejected_text, "reason"]
        df = deliveries.extract_raw_rows(
            records_df.withColumn("reason", reject_reason), extra_cols
        )
        partition_paths = warehouse.write_split(RAW_LINES, df, "table")
        for table in (RAW_LINES, LINE_QUARANTINE):
            if table.name in partition_paths:
                txn.accrue(table, partition_paths[table.name])

    return publish_stream(
        lines, warehouse, "ingest_lines", append_batch, interval=interval
    )


def merge_loads(
    raw: DataFrame,
    loads_path: str,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean, validate, merge and log loads as they arrive. A failed load does not stop the stream.

    Every micro-batch of `raw` must contain complete loads, in arrival order: move a load's files
    into the source directory atomically, and do not limit the micro-batch size. The load metadata
    table at `loads_path` is reloaded for each micro-batch; rows of unregistered loads are ignored.
    """
    warehouse.create(FACT)

    def merge_batch(txn: Draft, batch_df: DataFrame) -> None:
        loads_df = read_paths(txn.spark, [loads_path], BACKLOG_LOADS.schema)
        arrived_df = loads_df.join(
            batch_df.select("load_id").distinct(), "load_id", "left_semi"
        )
        for load_group, _ in iter_load_groups(arrived_df):
            apply_loads(txn, load_group, batch_df)

    return publish_stream(raw, warehouse, "merge_loads", merge_batch, interval=interval)
