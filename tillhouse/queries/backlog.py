"""Queries that validate and backfill pending loads and report on their impact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.backfill import INVOICE_HISTORY, backfill, store_invoice_history
from tillhouse.jobs.merge import restore_fact
from tillhouse.plans import backlog
from tillhouse.queries.workspace import create_scratch_warehouse
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BACKLOG_LOADS, BACKLOG_RAW, FACT

RESTORE_MOMENT = datetime(2025, 8, 16)


def backlog_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending load would be published, or the first check it fails."""
    return backlog.validate_loads(*_read_backlog(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's raw rows by cleaning outcome: missing id, superseded, invalid or kept."""
    return backlog.cleaning_funnel(*_read_backlog(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load's invoices and revenue by the lag between sale and arrival."""
    return backlog.late_arrivals(*_read_backlog(spark, data_dir))


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct invoice counts, for sizing a merge."""
    return backlog.estimate_distinct_invoices(*_read_backlog(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load's change in total revenue into new invoices and corrections."""
    return backlog.revenue_bridge(
        *_read_backlog(spark, data_dir), read_table(spark, data_dir, FACT)
    )


def backfill_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pending loads and return the fact table. Failed loads leave it unchanged."""
    warehouse = _create_warehouse(spark, data_dir)
    backfill(warehouse)
    return warehouse.read(FACT)


def backfill_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a backfill that quarantines bad invoices and loads the rest."""
    warehouse = _create_warehouse(spark, data_dir)
    backfill(warehouse, quarantine=True)
    return warehouse.read(FACT)


def restore_fact_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_MOMENT
) -> DataFrame:
    """Run a backfill, roll back the loads later than `as_of`, and return the fact table."""
    warehouse = _create_warehouse(spark, data_dir)
    backfill(warehouse)
    restore_fact(warehouse, as_of)
    return warehouse.read(FACT)


def invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice version across the backlog with its validity period (SCD Type 2)."""
    warehouse = _create_warehouse(spark, data_dir)
    store_invoice_history(warehouse)
    return warehouse.read(INVOICE_HISTORY)


def _read_backlog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, BACKLOG_LOADS), read_table(
        spark, data_dir, BACKLOG_RAW
    )


def _create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_scratch_warehouse(spark, data_dir, BACKLOG_LOADS, BACKLOG_RAW, FACT)
