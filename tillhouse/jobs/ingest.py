"""Ingest step: load delivered CSV files into the raw table as numbered rows of strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillhouse.errors import ValidationError
from tillhouse.functions.moments import utc_now
from tillhouse.jobs import audit
from tillhouse.operators.joins import join_lookup
from tillhouse.plans import deliveries
from tillhouse.sources import csv_files
from tillhouse.sources.files import plain_path
from tillhouse.sources.parquet import create_local_df, read_paths
from tillhouse.sources.scratch import temporary_results
from tillhouse.sources.text_lines import parse_unreadable_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BACKLOG_LOADS, BACKLOG_RAW, FAILED_LOADS, LOG, RAW, Load


@dataclass(frozen=True)
class IngestOutcome:
    """Result of ingesting one delivery. On success, `error` is None and `folders` hold its rows."""

    load: Load
    error: str | None
    raw_cnt: int
    folders: tuple[str, ...] = ()
    run_id: str | None = None

    def events(self) -> list[audit.AuditEvent]:
        """Return the audit log events for this delivery."""
        arrived_at = self.load.arrived_at
        if self.error:
            return [
                audit.failure_event(self.run_id, audit.INGEST, arrived_at, self.error)
            ]
        details = {"path": self.load.file_name, "raw_cnt": self.raw_cnt}
        return audit.success_events(
            self.run_id, audit.INGEST_EVENTS, arrived_at, **details
        )


def create_loads(
    warehouse: Warehouse, paths: Sequence[str], arrival_time: datetime | None = None
) -> list[Load]:
    """Create one load per path, in order, with a shared arrival time and unused load ids."""
    snapshot = warehouse.current()
    tables = (BACKLOG_LOADS, BACKLOG_RAW, FAILED_LOADS)
    folders = [folder for table in tables for folder in snapshot.folders(table)]
    existing_ids_df = read_paths(warehouse.spark, folders, "load_id bigint")
    first_id = (
        existing_ids_df.agg(zeroifnull(F.max("load_id"))).first()[0] + 1
        if folders
        else 1
    )
    arrived_at = arrival_time or utc_now()
    return [
        Load(load_id, str(path), arrived_at)
        for load_id, path in enumerate(paths, first_id)
    ]


def ingest_file(
    warehouse: Warehouse, path: str, arrival_time: datetime | None = None
) -> IngestOutcome:
    """Overwrite the raw table with the rows of a CSV file or a folder of CSV files.

    Files may be compressed as `.gz`, `.bz2`, `.xz` or a single-member `.zip`.
    Raises `ValidationError` and leaves the raw table unchanged if validation fails.
    """
    (outcome,) = ingest_files(warehouse, create_loads(warehouse, [path], arrival_time))
    if outcome.error:
        raise ValidationError(f"{path}: {outcome.error}")
    return outcome


def ingest_files(warehouse: Warehouse, loads: Sequence[Load]) -> list[IngestOutcome]:
    """Ingest deliveries in arrival order, using each load's `file_name` as its path.

    All files are read in the same Spark jobs, then committed individually. A valid delivery
    overwrites the raw table; an invalid one only appends a FAIL row to the audit log.
    """
    with audit.failure_logged(warehouse, audit.INGEST, loads):
        outcomes = _write_raw(warehouse, loads)
        log_entries = audit.write_events_by_run(
            warehouse, [outcome.events() for outcome in outcomes]
        )
    for outcome, log_entry in zip(outcomes, log_entries, strict=True):
        with audit.audited_draft(warehouse, audit.INGEST, [outcome.load]) as txn:
            txn.accrue(LOG, log_entry)
            if not outcome.error:
                txn.point(RAW, outcome.folders)
    return outcomes


def queue_files(warehouse: Warehouse, loads: Sequence[Load]) -> list[IngestOutcome]:
    """Ingest deliveries in a single transaction and append the valid ones to the backlog.

    The raw table and the audit log end up in the same state as with `ingest_files`.
    """
    with audit.audited_draft(warehouse, audit.INGEST, loads) as txn:
        outcomes = _write_raw(warehouse, loads)
        audit.append_events(
            txn, [event for outcome in outcomes for event in outcome.events()]
        )
        if successful := [outcome for outcome in outcomes if not outcome.error]:
            txn.point(RAW, successful[-1].folders)
            loads_df = create_local_df(
                txn.spark,
                [outcome.load for outcome in successful],
                BACKLOG_LOADS.schema,
            )
            txn.append(BACKLOG_LOADS, loads_df.coalesce(1))
            txn.extend(
                BACKLOG_RAW,
                [folder for outcome in outcomes for folder in outcome.folders],
            )
    return outcomes


def check_files(spark: SparkSession, paths: Sequence[str]) -> list[IngestOutcome]:
    """Validate each file as a dry run of ingest. Nothing is stored or logged."""
    loads = [
        Load(load_id, str(path), utc_now()) for load_id, path in enumerate(paths, 1)
    ]
    with temporary_results():
        _, read_results = _read_deliveries(spark, loads)
    return [_validate_delivery(load, read_results[load]) for load in loads]


def _write_raw(warehouse: Warehouse, loads: Sequence[Load]) -> list[IngestOutcome]:
    """Validate the deliveries and write each valid one's raw rows to a separate folder."""
    with temporary_results():
        records_df, read_results = _read_deliveries(warehouse.spark, loads)
        sorted_loads = sorted(loads, key=lambda load: load.arrival)
        outcomes = [
            _validate_delivery(load, read_results[load]) for load in sorted_loads
        ]
        non_empty_loads = {
            outcome.load: read_results[outcome.load]
            for outcome in outcomes
            if outcome.raw_cnt
        }
        folders_by_id = (
            warehouse.write_split(
                RAW, _build_raw_rows(records_df, non_empty_loads), "load"
            )
            if non_empty_loads
            else {}
        )

    def finalize_outcome(outcome: IngestOutcome, run_id: str) -> IngestOutcome:
        folders = (folders_by_id[str(outcome.load.load_id)],) if outcome.raw_cnt else ()
        return replace(outcome, folders=folders, run_id=run_id)

    return list(
        map(
            finalize_outcome,
            outcomes,
            audit.generate_run_ids(warehouse.current(), len(outcomes)),
        )
    )


def _read_deliveries(
    spark: SparkSession, loads: Sequence[Load]
) -> tuple[DataFrame | None, dict[Load, list[Row] | str]]:
    """Return all records and, for each load, a summary row per non-empty file or an error message.

    If Spark cannot read a file, only its delivery fails and the read is retried for the others.
    """
    files_by_path = csv_files.list_files(spark, [load.file_name for load in loads])
    read_results = {load.file_name: f"no file at {load.file_name}" for load in loads}
    records_df, summaries_by_file = None, {}
    while uris := [uri for files in files_by_path.values() for uri in files]:
        try:
            records_df = csv_files.read_records(spark, uris)
        except (Py4JJavaError, PySparkException) as error:
            unreadable_path = parse_unreadable_path(error)
            failed_paths = [
                path
                for path, files in files_by_path.items()
                if unreadable_path in map(plain_path, files)
            ]
            if not failed_paths:
                raise
            for path in failed_paths:
                read_results[path] = f"{unreadable_path} is damaged or cannot be read"
                del files_by_path[path]
        else:
            summaries_by_file = {
                row.file_id: row
                for row in deliveries.summarize_records(records_df).collect()
            }
            break
    for path, files in files_by_path.items():
        read_results[path] = [
            summaries_by_file[file_id]
            for file_id in dict.fromkeys(files.values())
            if file_id in summaries_by_file
        ]
    return records_df, {load: read_results[load.file_name] for load in loads}


def _validate_delivery(load: Load, read_result: Sequence[Row] | str) -> IngestOutcome:
    if isinstance(read_result, str):
        return IngestOutcome(load, read_result, 0)
    file_error = next(
        (summary.file_fault for summary in read_result if summary.file_fault), ""
    )
    missing_headers = next(
        (summary.missing_headers for summary in read_result if summary.missing_headers),
        "",
    )
    unreadable_cnt = sum(summary.unreadable_cnt for summary in read_result)
    extra_fields_cnt = sum(summary.long_cnt for summary in read_result)
    checks = [
        (file_error, file_error),
        (not read_result, csv_files.NO_HEADER_MESSAGE),
        (missing_headers, f"the header lacks these columns: {missing_headers}"),
        (
            unreadable_cnt,
            f"{unreadable_cnt} records are not UTF-8 or leave a quote open",
        ),
        (
            extra_fields_cnt,
            f"{extra_fields_cnt} records have more fields than the header",
        ),
    ]
    error = next((message for failed, message in checks if failed), None)
    return IngestOutcome(
        load, error, 0 if error else sum(summary.record_cnt for summary in read_result)
    )


def _build_raw_rows(
    records_df: DataFrame, summaries_by_load: Mapping[Load, Sequence[Row]]
) -> DataFrame:
    position_columns = deliveries.POSITION_COLUMNS
    file_metadata = [
        (
            summary.file_id,
            load.load_id,
            last_id - summary.record_cnt,
            *[summary[name] for name in position_columns],
        )
        for load, summaries in summaries_by_load.items()
        for summary, last_id in zip(
            summaries,
            accumulate(summary.record_cnt for summary in summaries),
            strict=True,
        )
    ]
    position_ddl = ", ".join(f"{name} int" for name in position_columns)
    schema = f"file_id bigint, load_id bigint, rows_before bigint, {position_ddl}"
    data_rows_df = records_df.filter(col("line_no") > 0)
    enriched_df = join_lookup(
        data_rows_df,
        create_local_df(records_df.sparkSession, file_metadata, schema),
        ["file_id"],
    )
    raw_id = (col("rows_before") + col("line_no")).alias("raw_id")
    return deliveries.extract_raw_rows(
        enriched_df, [col("load_id").alias("load"), "load_id", raw_id]
    )
