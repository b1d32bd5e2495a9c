"""End-to-end pipeline: ingest, transform-load and report for one or more delivered files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.errors import ValidationError
from tillhouse.jobs.backfill import backfill, iter_load_groups
from tillhouse.jobs.ingest import IngestOutcome, queue_files
from tillhouse.jobs.retry import DEFAULT_RETRY, RetryPolicy
from tillhouse.jobs.transform import QualityGate, LoadOutcome, initialize_warehouse
from tillhouse.plans.revenue import layer_report
from tillhouse.sources.warehouse import Release, Warehouse
from tillhouse.tables import BACKLOG_LOADS, BACKLOG_RAW, FACT, RAW, STAGING, Load

logger = logging.getLogger(__name__)


class LayerStats(NamedTuple):
    """Row counts per layer and total revenue.

    Raw and staging hold one batch while the fact table is cumulative, so counts may differ.
    """

    raw_cnt: int
    staging_cnt: int
    dw_cnt: int
    total_revenue: Decimal

    def __str__(self) -> str:
        return " ".join(f"{name}={value}" for name, value in self._asdict().items())


@dataclass(frozen=True)
class RunReport:
    """Outcome of one delivery's run, with the layer statistics immediately after it.

    `outcome` is 'loaded', 'ingest_failed' or 'transform_failed'. `run_ids` identify its log rows.
    """

    load: Load
    outcome: str
    error: str | None
    layers: LayerStats
    run_ids: tuple[str, ...]

    def __str__(self) -> str:
        reason = f" ({self.error})" if self.error else ""
        return f"{self.load.file_name}: {self.outcome}{reason} {self.layers}"


def build_layer_report(snapshot: Release) -> DataFrame:
    """Return the snapshot's `LayerStats` as a single row. Raises if raw or fact is missing."""
    staging_df = snapshot.read_or_empty(STAGING)
    return layer_report(snapshot.read(FACT), raw=snapshot.read(RAW), staging=staging_df)


def report(warehouse: Warehouse) -> LayerStats:
    """Compute the current layer statistics without validating or modifying any table."""
    return LayerStats(*build_layer_report(warehouse.current()).first())


def process_deliveries(
    warehouse: Warehouse,
    loads: Sequence[Load],
    *,
    retry: RetryPolicy = DEFAULT_RETRY,
    gates: Sequence[QualityGate] = (),
) -> list[RunReport]:
    """Load delivered files into the fact table, with the same result as loading them sequentially.

    The ingest step queues the files, and the transform step then merges the queue in a single
    pass. A corrupt or invalid file skips its remaining steps without blocking the others. A step
    that fails unexpectedly is retried. If the run still fails, calling this function again
    resumes at that step: queued files are not re-read.
    """
    initialize_warehouse(warehouse)
    initial_stats = report(warehouse)
    queued_counts, orphan_ids = _inspect_backlog(warehouse.current())
    new_loads = [load for load in loads if load not in queued_counts]
    load_ids = [*orphan_ids, *[load.load_id for load in (*queued_counts, *new_loads)]]
    if len(set(load_ids)) < len(load_ids):
        raise ValidationError("different deliveries share a load id")

    ingest_outcomes = (
        retry.run(lambda: queue_files(warehouse, new_loads)) if new_loads else []
    )
    transform_outcomes = retry.run(lambda: backfill(warehouse, gates=gates))
    reports = list(
        _build_run_reports(
            initial_stats, queued_counts, ingest_outcomes, transform_outcomes
        )
    )
    for run_report in reports:
        logger.info("%s", run_report)
    return reports


def _inspect_backlog(snapshot: Release) -> tuple[dict[Load, int], list[int]]:
    """Return raw row counts per queued load, and orphan load ids found only in the raw rows."""
    if not (snapshot.folders(BACKLOG_LOADS) or snapshot.folders(BACKLOG_RAW)):
        return {}, []
    row_counts = dict(
        snapshot.read_or_empty(BACKLOG_RAW).groupBy("load_id").count().collect()
    )
    groups = iter_load_groups(snapshot.read_or_empty(BACKLOG_LOADS))
    queued_counts = {
        load: row_counts.pop(load.load_id, 0) for group, _ in groups for load in group
    }
    return queued_counts, list(row_counts)


def _build_run_reports(
    stats: LayerStats,
    queued_counts: Mapping[Load, int],
    ingest_outcomes: Sequence[IngestOutcome],
    transform_outcomes: Sequence[LoadOutcome],
) -> Iterator[RunReport]:
    """Yield a report per load with running layer statistics. Failed steps leave them unchanged."""
    ingest_by_load = {outcome.load: outcome for outcome in ingest_outcomes}
    transform_by_load = {outcome.load: outcome for outcome in transform_outcomes}
    for load in sorted(
        {*ingest_by_load, *transform_by_load}, key=lambda load: load.arrival
    ):
        ingest, transform = ingest_by_load.get(load), transform_by_load.get(load)
        run_ids = tuple(step.run_id for step in (ingest, transform) if step)
        raw_cnt = ingest.raw_cnt if ingest else queued_counts[load]
        if transform is None:
            yield RunReport(load, "ingest_failed", ingest.error, stats, run_ids)
        elif transform.error:
            stats = stats._replace(raw_cnt=raw_cnt)
            yield RunReport(load, "transform_failed", transform.error, stats, run_ids)
        else:
            stats = LayerStats(raw_cnt, transform.staging_cnt, *transform.totals)
            yield RunReport(load, "loaded", None, stats, run_ids)
