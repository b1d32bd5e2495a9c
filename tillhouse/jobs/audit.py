"""Audit logging.

A step's events are committed in the same transaction as its tables, so the log never records work
that was rolled back. A failed step writes only a single FAIL row.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import col

from tillhouse.sources.parquet import create_local_df, read_paths
from tillhouse.sources.warehouse import Draft, Release, Warehouse
from tillhouse.tables import LOG, LOG_ARCHIVE, Load

logger = logging.getLogger(__name__)

INGEST = "INGEST"
PIPELINE = "PIPELINE"

# Event templates (step, status, message) for a successful ingest and a successful transform.
INGEST_EVENTS = (
    (INGEST, "START", "Loading CSV: {path} rows={raw_cnt}"),
    (INGEST, "SUCCESS", "Inserted rows={raw_cnt}"),
)
TRANSFORM_EVENTS = (
    (PIPELINE, "START", "Transform + Load sales"),
    ("TRANSFORM", "START", "Build staging"),
    ("TRANSFORM", "SUCCESS", "Staging built"),
    ("LOAD", "START", "Upsert to DW"),
    ("LOAD", "SUCCESS", "Upsert done"),
    ("VALIDATE", "START", "Check duplicates + counts"),
    ("VALIDATE", "SUCCESS", "staging_cnt={staging_cnt}, dw_cnt={dw_cnt}"),
    (PIPELINE, "SUCCESS", "ETL finished"),
)


class AuditEvent(NamedTuple):
    """One row of the audit log."""

    run_id: str
    step_name: str
    status: str
    message: str
    log_time: datetime


def generate_run_ids(snapshot: Release, count: int) -> list[str]:
    """Generate `count` unique run ids that are not already in the log or the archive.

    Ids have only 32 bits, so random collisions become likely within tens of thousands of runs.
    """
    log_dirs = [*snapshot.folders(LOG), *snapshot.folders(LOG_ARCHIVE)]
    run_ids: set[str] = set()
    while len(run_ids) < count:
        candidate_ids = {
            f"RUN_{secrets.token_hex(4)}" for _ in range(count - len(run_ids))
        }
        if log_dirs:
            existing_df = read_paths(snapshot.spark, log_dirs, "run_id string")
            collisions_df = existing_df.filter(
                col("run_id").isin(list(candidate_ids))
            ).distinct()
            candidate_ids -= {row.run_id for row in collisions_df.collect()}
        run_ids |= candidate_ids
    return list(run_ids)


def success_events(
    run_id: str,
    templates: Iterable[tuple[str, str, str]],
    at: datetime,
    **format_args: object,
) -> list[AuditEvent]:
    """Build the events for a successful step, formatting each message with `format_args`."""
    return [
        AuditEvent(run_id, step, status, message.format(**format_args), at)
        for step, status, message in templates
    ]


def failure_event(run_id: str, step: str, at: datetime, message: str) -> AuditEvent:
    """Build the FAIL event for a failed step."""
    return AuditEvent(run_id, step, "FAIL", message, at)


def append_events(txn: Draft, events: Iterable[AuditEvent]) -> None:
    """Append events to the log, creating it if it does not exist."""
    events_df = create_local_df(txn.spark, events, LOG.schema).coalesce(1)
    txn.accrue(LOG, txn.warehouse.write(LOG, events_df))


def write_events_by_run(
    warehouse: Warehouse, runs: Sequence[Iterable[AuditEvent]]
) -> list[str]:
    """Write events partitioned by run in one job, and return each run's directory for `accrue`."""
    indexed_events = [
        (index, *event) for index, events in enumerate(runs) for event in events
    ]
    events_df = create_local_df(
        warehouse.spark, indexed_events, f"run int, {LOG.schema}"
    )
    partition_dirs = warehouse.write_split(LOG, events_df, "run")
    return [partition_dirs[str(index)] for index in range(len(runs))]


@contextmanager
def failure_logged(
    warehouse: Warehouse, step: str, loads: Sequence[Load]
) -> Iterator[None]:
    """If the block raises, commit a FAIL row for each load and re-raise the error."""
    try:
        yield
    except (Exception, KeyboardInterrupt) as error:
        message = f"{type(error).__name__}: {error}"
        try:
            with warehouse.draft() as txn:
                events = [
                    failure_event(run_id, step, load.arrived_at, message)
                    for run_id, load in zip(
                        generate_run_ids(txn, len(loads)), loads, strict=True
                    )
                ]
                append_events(txn, events)
        except Exception:
            logger.exception(
                "The failure of %s could not be written to the audit log.", step
            )
        raise


@contextmanager
def audited_draft(
    warehouse: Warehouse, step: str, loads: Sequence[Load]
) -> Iterator[Draft]:
    """Open a transaction that commits on success and logs the step's FAIL rows on error."""
    with failure_logged(warehouse, step, loads), warehouse.draft() as txn:
        yield txn
