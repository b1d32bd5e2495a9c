"""Run the streaming jobs on a data folder's tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.workspace import create_scratch_warehouse
from tillhouse.sources.data_folder import table_path
from tillhouse.streaming import invoices, loading, monitoring
from tillhouse.streaming.runner import read_parquet_stream
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    CSV_FILES,
    CSV_LINES,
    FACT,
    LOG,
    RAW,
    Table,
)

# Cap the files per micro-batch so that an interruption loses little progress on a large backlog.
FILES_PER_INCREMENT = 1000


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines into the append-only raw table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files_path = table_path(data_dir, CSV_FILES)
    loading.ingest_lines(
        _read_table_stream(spark, data_dir, CSV_LINES), files_path, warehouse
    ).awaitTermination()
    return warehouse.read(loading.RAW_LINES)


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and upsert each incoming load exactly once, then return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT)
    complete_loads_df = read_parquet_stream(
        spark, BACKLOG_RAW, table_path(data_dir, BACKLOG_RAW)
    )
    loads_path = table_path(data_dir, BACKLOG_LOADS)
    loading.merge_loads(complete_loads_df, loads_path, warehouse).awaitTermination()
    return warehouse.read(FACT)


def stream_latest_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each invoice's latest row and validity, allowing for out-of-order raw rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    invoices.track_latest_invoices(
        _read_table_stream(spark, data_dir, RAW), warehouse
    ).awaitTermination()
    return invoices.LATEST_INVOICES.read(warehouse.current())


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily revenue per city, retracting previous amounts when an invoice changes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    invoices.track_daily_revenue(
        _read_table_stream(spark, data_dir, RAW), warehouse
    ).awaitTermination()
    return warehouse.read(invoices.LIVE_REVENUE)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each load's row counts by quality status, alerting early on loads that will fail."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    invoices.track_load_quality(
        _read_table_stream(spark, data_dir, BACKLOG_RAW), warehouse
    ).awaitTermination()
    return invoices.LOAD_QUALITY.read(warehouse.current())


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and successful runs per step and hour, alerting on three or more failures."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    monitoring.watch_failures(
        _read_table_stream(spark, data_dir, LOG), warehouse
    ).awaitTermination()
    return monitoring.STEP_HOURS.read(warehouse.current())


def stream_stalled_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ingest was followed by a successful transform within ten minutes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    monitoring.watch_ingests(
        _read_table_stream(spark, data_dir, LOG), warehouse
    ).awaitTermination()
    return monitoring.INGEST_STATES.read(warehouse.current())


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(
        spark, table, table_path(data_dir, table), max_files=FILES_PER_INCREMENT
    )
