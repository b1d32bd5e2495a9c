"""Queries that validate archived CSV deliveries and replay them through the pipeline as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.backfill import iter_load_groups
from tillhouse.jobs.ingest import ingest_files
from tillhouse.jobs.run import process_deliveries
from tillhouse.plans import deliveries
from tillhouse.queries.workspace import create_scratch_warehouse
from tillhouse.sources.csv_files import archived_file_path, write_archived_files
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.parquet import create_local_df, read_paths
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.tables import BACKLOG_RAW, CSV_FILES, CSV_LINES, FACT, LOG, Load


def ingest_csv_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries in order and return the raw rows of each accepted file."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    outcomes = ingest_files(warehouse, _extract_archive(spark, data_dir))
    raw_paths = [path for outcome in outcomes for path in outcome.folders]
    return read_paths(spark, raw_paths, BACKLOG_RAW.schema).withColumnRenamed(
        "load_id", "file_id"
    )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, transform and report for every delivery and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT)
    process_deliveries(warehouse, _extract_archive(spark, data_dir))
    return warehouse.read(FACT)


def csv_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's outcome and the raw, staging and fact totals right after its run."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT)
    reports = process_deliveries(warehouse, _extract_archive(spark, data_dir))
    return create_local_df(
        spark,
        [
            (run.load.load_id, n, run.outcome, *run.layers)
            for n, run in enumerate(reports, 1)
        ],
        "file_id bigint, run_order int, outcome string, raw_cnt bigint, staging_cnt bigint, "
        "dw_cnt bigint, total_revenue decimal(38,4)",
    )


def run_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the deliveries and return the appended audit log rows with their file ids."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT, LOG)
    existing_paths = warehouse.current().folders(LOG)
    reports = process_deliveries(warehouse, _extract_archive(spark, data_dir))
    appended_df = read_paths(
        spark, warehouse.current().folders(LOG)[len(existing_paths) :], LOG.schema
    )
    file_runs = [
        (run.load.load_id, run_id) for run in reports for run_id in run.run_ids
    ]
    file_runs_df = create_local_df(spark, file_runs, "file_id bigint, run_id string")
    return appended_df.join(file_runs_df, "run_id").select(
        "file_id", *appended_df.columns
    )


def csv_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's header and record structure, and whether ingest would accept it."""
    return deliveries.preflight(*_read_archive(spark, data_dir))


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose field count differs from the header's, for the sender to correct."""
    return deliveries.find_malformed_records(*_read_archive(spark, data_dir))


def csv_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that ingest silently blanks, per file, column and missing-value marker."""
    return deliveries.count_missing_markers(*_read_archive(spark, data_dir))


def _extract_archive(spark: SparkSession, data_dir: str) -> list[Load]:
    """Write the archived deliveries as CSV files to shared scratch space and return their loads."""
    files_df, lines_df = _read_archive(spark, data_dir)
    output_dir = new_scratch_path(spark, "deliveries")
    write_archived_files(files_df, lines_df, output_dir)
    return [
        load._replace(file_name=archived_file_path(output_dir, load.load_id))
        for group, _ in iter_load_groups(
            files_df.withColumnRenamed("file_id", "load_id")
        )
        for load in group
    ]


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CSV_FILES), read_table(
        spark, data_dir, CSV_LINES
    )
