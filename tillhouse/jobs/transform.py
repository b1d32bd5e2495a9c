"""Transform step: clean, validate and merge raw batches, then run the quality gates.

Staging, the fact table and the step's audit log rows are committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse import invoice
from tillhouse.errors import ValidationError
from tillhouse.functions.moments import utc_now
from tillhouse.jobs import audit
from tillhouse.jobs.gate import FactTotals, validate_fact_table
from tillhouse.jobs.layouts import get_layout
from tillhouse.jobs.merge import STAGED_LOADS, StagedBatch, merge_batches, read_batches
from tillhouse.operators.joins import Size, join_lookup, estimate_row_bytes
from tillhouse.plans import backlog, cleaning
from tillhouse.sources.bucketed import write_bucketed
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import FACT, LOG, RAW, STAGING, RAW_COLUMNS_DDL, Load, Table

# Rows quarantined by a lenient backfill.
LOAD_QUARANTINE = Table(
    "etl",
    "load_quarantine",
    f"load_id bigint, raw_id bigint, reason string, {RAW_COLUMNS_DDL}",
)

# A user-defined data quality check. It can read uncommitted tables and raises to abort the run.
QualityGate = Callable[[Draft], None]


@dataclass(frozen=True)
class LoadOutcome:
    """Result of transforming one load. On success, `totals` holds the fact totals right after it."""

    load: Load
    verdict: str
    staging_cnt: int
    totals: FactTotals | None
    run_id: str

    @property
    def error(self) -> str | None:
        """The failure reason, or None if the load passed validation."""
        return cleaning.FAILURE_REASONS.get(self.verdict)

    def events(self) -> list[audit.AuditEvent]:
        """Return the audit log events for this load."""
        arrived_at = self.load.arrived_at
        if self.error:
            return [
                audit.failure_event(self.run_id, audit.PIPELINE, arrived_at, self.error)
            ]
        details = {"staging_cnt": self.staging_cnt, "dw_cnt": self.totals.dw_cnt}
        return audit.success_events(
            self.run_id, audit.TRANSFORM_EVENTS, arrived_at, **details
        )


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create the raw, staging, fact and audit log tables if they do not exist."""
    warehouse.create(RAW, STAGING, FACT, LOG)


def rebuild_staging(warehouse: Warehouse) -> int:
    """Overwrite staging with the cleaned raw table, without merging, and return its row count.

    Raises `ValidationError` and leaves staging unchanged if the batch fails validation.
    """
    with warehouse.draft() as txn:
        candidates_df = txn.replace(
            STAGED_LOADS, cleaning.staging_candidates(txn.read(RAW))
        )
        status, staging_cnt = cleaning.validate_batches(candidates_df).first()
        if status not in (cleaning.PASS, cleaning.NO_VALID_ROWS):
            raise ValidationError(cleaning.FAILURE_REASONS[status])
        txn.point(STAGING, txn.folders(STAGED_LOADS))
    return staging_cnt


def transform_load(
    warehouse: Warehouse,
    batch_time: datetime | None = None,
    *,
    gates: Sequence[QualityGate] = (),
) -> LoadOutcome:
    """Clean the raw table into staging and merge it into the fact table.

    On any failure, one FAIL row is logged, no other table changes, and the error is raised.
    Invalid data raises `ValidationError`.
    """
    load = Load(0, str(RAW), batch_time or utc_now())
    with audit.audited_draft(warehouse, audit.PIPELINE, [load]) as txn:
        raw_df = txn.read(RAW).withColumn("load_id", lit(load.load_id).cast("bigint"))
        (outcome,) = apply_loads(txn, [load], raw_df)
        if outcome.error:
            raise ValidationError(outcome.error)
        for gate in gates:
            gate(txn)
    return outcome


def apply_loads(
    txn: Draft, loads: Sequence[Load], raw_df: DataFrame, *, quarantine: bool = False
) -> list[LoadOutcome]:
    """Apply the loads to the transaction as if they were transformed sequentially, in order.

    Regardless of the number of loads, `raw_df` is cleaned in one pass and merged once. An invalid
    load is logged and skipped. With `quarantine`, only its invalid invoices are excluded, and
    their rows go to `LOAD_QUARANTINE`. Only a few metrics per load are collected to the driver.
    """
    txn.create(STAGING, FACT)
    selected_df = raw_df.filter(col("load_id").isin([load.load_id for load in loads]))
    is_single_strict_load = len(loads) == 1 and not quarantine
    bucket_cnt = (
        get_layout(txn).batch_buckets(txn.spark) if is_single_strict_load else None
    )
    if bucket_cnt:
        candidates_df = _stage_in_buckets(txn, selected_df, loads[0], bucket_cnt)
    else:
        candidates_df = _stage_rows(txn, selected_df, quarantine)
    estimated_bytes = F.sum(estimate_row_bytes(candidates_df)).alias("bytes")
    validation_rows = cleaning.validate_batches(
        candidates_df, ["load_id"], estimated_bytes
    ).collect()
    validation_results = {
        row.load_id: (row.verdict, row.staging_cnt) for row in validation_rows
    }
    sizes = {
        row.load_id: Size(row.staging_cnt, row.bytes)
        for row in validation_rows
        if row.staging_cnt
    }
    valid_loads = [load for load in loads if load.load_id in sizes]

    totals: dict[Load, FactTotals] = {}
    if valid_loads:
        folders = txn.folders(STAGED_LOADS)
        if is_single_strict_load:
            # Reuse a single valid load's candidates as the staging table to avoid a copy.
            txn.point(STAGING, folders)
            batches = [StagedBatch(folders, loads[0].arrived_at, buckets=bucket_cnt)]
        else:
            last_load_df = candidates_df.filter(
                col("load_id") == valid_loads[-1].load_id
            )
            txn.replace(STAGING, last_load_df.select(*invoice.COLUMNS))
            batches = [
                StagedBatch(folders, load.arrived_at, load.load_id)
                for load in valid_loads
            ]
        total_size = Size(*map(sum, zip(*sizes.values(), strict=True)))
        totals = dict(
            zip(valid_loads, _merge_and_validate(txn, batches, total_size), strict=True)
        )

    empty_result = (cleaning.NO_VALID_ROWS, 0)
    outcomes = [
        LoadOutcome(
            load,
            *validation_results.get(load.load_id, empty_result),
            totals.get(load),
            run_id,
        )
        for load, run_id in zip(
            loads, audit.generate_run_ids(txn, len(loads)), strict=True
        )
    ]
    audit.append_events(
        txn, [event for outcome in outcomes for event in outcome.events()]
    )
    return outcomes


def _stage_rows(txn: Draft, raw_df: DataFrame, quarantine: bool) -> DataFrame:
    if not quarantine:
        return txn.replace(
            STAGED_LOADS, cleaning.staging_candidates(raw_df, ["load_id"])
        )
    candidates_df = txn.replace(
        STAGED_LOADS, cleaning.lenient_candidates(raw_df, ["load_id"])
    )
    is_valid = col("fault").isNull()
    invalid_df = candidates_df.filter(~is_valid).select(
        "load_id", "raw_id", col("fault").alias("reason")
    )
    quarantined_df = join_lookup(raw_df, invalid_df, ["load_id", "raw_id"])
    txn.append(LOAD_QUARANTINE, quarantined_df)
    return candidates_df.filter(is_valid)


def _stage_in_buckets(
    txn: Draft, raw_df: DataFrame, load: Load, bucket_cnt: int
) -> DataFrame:
    """Stage one load bucketed by id, reusing the cleaning shuffle to avoid another in the merge."""
    load_id = lit(load.load_id).cast("bigint").alias("load_id")
    candidates_df = cleaning.staging_candidates(raw_df).select(load_id, "*")
    folder = txn.warehouse.new_folder(STAGED_LOADS)
    write_bucketed(candidates_df, folder, "invoice_id", bucket_cnt)
    txn.point(STAGED_LOADS, [folder])
    return txn.read(STAGED_LOADS)


def _merge_and_validate(
    txn: Draft, batches: Sequence[StagedBatch], size: Size
) -> list[FactTotals]:
    """Merge the batches, validate the fact table's key, and return its totals after each batch.

    Only the final totals are measured. Earlier ones are derived by subtracting later batch deltas.
    """
    pre_merge_snapshot = txn.snapshot()
    merge_batches(txn, batches, size)
    totals = [validate_fact_table(pre_merge_snapshot, txn)]
    if len(batches) > 1:
        rows = read_batches(txn.spark, batches)
        load_deltas = backlog.count_load_changes(
            pre_merge_snapshot.read(FACT), rows, size
        ).collect()
        for delta in sorted(load_deltas, key=lambda row: row.load_order, reverse=True)[
            :-1
        ]:
            rows, revenue = totals[-1]
            revenue_delta = delta.inserted_revenue + delta.correction_revenue
            totals.append(
                FactTotals(rows - delta.inserted_cnt, revenue - revenue_delta)
            )
    return totals[::-1]
