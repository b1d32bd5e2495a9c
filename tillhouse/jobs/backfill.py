"""Backfill pending loads from the backlog."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse import invoice
from tillhouse.functions.moments import timestamp_literal
from tillhouse.jobs import audit
from tillhouse.jobs.transform import QualityGate, LoadOutcome, apply_loads
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans import backlog
from tillhouse.sources.parquet import create_local_df
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    FACT,
    FAILED_LOADS,
    FAILED_RAW,
    Load,
    Table,
    typed_ddl,
)

# A job keeps a few metrics per load in memory, so a larger backlog is split across several merges.
LOADS_PER_MERGE = 10_000

INVOICE_HISTORY = Table(
    "dw",
    "invoice_history",
    "invoice_id string, version_no int, load_id bigint, valid_from timestamp_ntz, "
    f"valid_to timestamp_ntz, {typed_ddl(invoice.UPDATABLE_COLUMNS)}",
)


def backfill(
    warehouse: Warehouse,
    *,
    quarantine: bool = False,
    gates: Sequence[QualityGate] = (),
    loads_per_merge: int = LOADS_PER_MERGE,
) -> list[LoadOutcome]:
    """Apply pending loads in arrival order; see `apply_loads`.

    Loads are dequeued in the transaction that applies them, so rerunning after an interruption
    never skips a load or logs one twice. Rows whose load is not in `BACKLOG_LOADS` stay queued.

    Failed loads move to `FAILED_LOADS` and `FAILED_RAW`. A backfill with `quarantine` retries them
    once. Like any late-arriving load, they then overwrite values merged in the meantime.
    """
    if quarantine:
        _requeue_failed_loads(warehouse)
    snapshot = warehouse.current()
    if not snapshot.folders(BACKLOG_LOADS):
        return []
    pending_df = snapshot.read(BACKLOG_LOADS)
    outcomes = []
    for loads, is_last in iter_load_groups(pending_df, loads_per_merge):
        with audit.audited_draft(warehouse, audit.PIPELINE, loads) as txn:
            group_outcomes = apply_loads(
                txn, loads, txn.read(BACKLOG_RAW), quarantine=quarantine
            )
            _dequeue_rows(txn, group_outcomes, quarantine)
            outcomes += group_outcomes
            if is_last:
                txn.point(BACKLOG_LOADS, [])
            else:
                txn.replace(BACKLOG_LOADS, pending_df.filter(_arrived_after(loads[-1])))
            for gate in gates:
                gate(txn)
    return outcomes


def iter_load_groups(
    loads_df: DataFrame, size: int = LOADS_PER_MERGE
) -> Iterator[tuple[list[Load], bool]]:
    """Yield `(group, is_last)` pairs with up to `size` loads per group, in arrival order."""
    remaining_df = loads_df.select(*Load._fields)
    while page := remaining_df.orderBy("arrived_at", "load_id").take(size + 1):
        group = [Load(*row) for row in page[:size]]
        is_last = len(page) <= size
        yield group, is_last
        if is_last:
            return
        remaining_df = loads_df.select(*Load._fields).filter(_arrived_after(group[-1]))


def store_invoice_history(warehouse: Warehouse) -> None:
    """Store the invoice version history (SCD Type 2) that results from applying the backlog.

    Run this before `backfill`, which overwrites earlier versions in the fact table.
    """
    with warehouse.draft() as txn:
        batches_df = backlog.staged_batches(
            txn.read(BACKLOG_LOADS), txn.read(BACKLOG_RAW), invoice.UPDATABLE_COLUMNS
        )
        txn.replace(
            INVOICE_HISTORY, backlog.invoice_history(txn.read(FACT), batches_df)
        )


def _requeue_failed_loads(warehouse: Warehouse) -> None:
    """Requeue loads that failed strict validation, unless they are already in the backlog."""
    with warehouse.draft() as txn:
        strict_failures_df = txn.read_or_empty(FAILED_LOADS).filter(~col("was_lenient"))
        retry_df = strict_failures_df.join(
            txn.read_or_empty(BACKLOG_LOADS), "load_id", "left_anti"
        )
        if not retry_df.isEmpty():
            requeued_df = txn.append(BACKLOG_LOADS, retry_df.select(*Load._fields))
            txn.append(
                BACKLOG_RAW,
                filter_by_keys(txn.read(FAILED_RAW), requeued_df, "load_id"),
            )


def _dequeue_rows(
    txn: Draft, outcomes: Sequence[LoadOutcome], was_lenient: bool
) -> None:
    """Remove the processed loads' rows from the backlog, moving failed loads to the failure tables.

    A new outcome supersedes any earlier failure with the same load id.
    """
    is_processed = col("load_id").isin([outcome.load.load_id for outcome in outcomes])
    if not txn.read_or_empty(FAILED_LOADS).filter(is_processed).isEmpty():
        for table in (FAILED_LOADS, FAILED_RAW):
            txn.replace(table, txn.read(table).filter(~is_processed))

    failures = [outcome for outcome in outcomes if outcome.error]
    has_failed = col("load_id").isin([outcome.load.load_id for outcome in failures])
    target_table = when(has_failed, FAILED_RAW.name).otherwise(BACKLOG_RAW.name)
    retained_df = (
        txn.read(BACKLOG_RAW)
        .filter(has_failed | ~is_processed)
        .withColumn("table", target_table)
    )
    table_dirs = txn.warehouse.write_split(BACKLOG_RAW, retained_df, "table")
    txn.point(
        BACKLOG_RAW,
        [table_dirs[BACKLOG_RAW.name]] if BACKLOG_RAW.name in table_dirs else [],
    )
    if failures:
        failure_rows = [
            (*outcome.load, outcome.verdict, was_lenient) for outcome in failures
        ]
        failed_loads_df = create_local_df(
            txn.spark, failure_rows, FAILED_LOADS.schema
        ).coalesce(1)
        txn.accrue(FAILED_LOADS, txn.warehouse.write(FAILED_LOADS, failed_loads_df))
        txn.extend(
            FAILED_RAW,
            [table_dirs[FAILED_RAW.name]] if FAILED_RAW.name in table_dirs else [],
        )


def _arrived_after(load: Load) -> Column:
    arrived_at = col("arrived_at")
    cutoff = timestamp_literal(load.arrived_at)
    return (arrived_at > cutoff) | (
        (arrived_at == cutoff) & (col("load_id") > load.load_id)
    )
