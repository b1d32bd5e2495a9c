"""Reports on the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import run_log
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACT, LOG


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, with its outcome and logged row counts."""
    return run_log.run_outcomes(read_table(spark, data_dir, LOG))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs by step and normalized error message."""
    return run_log.failure_causes(read_table(spark, data_dir, LOG))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of a step into incidents, with their time to recovery."""
    return run_log.failure_incidents(read_table(spark, data_dir, LOG))


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files ingested more than once and show whether their row counts changed."""
    return run_log.find_reingested_files(read_table(spark, data_dir, LOG))


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fact row to the run that last wrote it and the source file in raw at the time."""
    return run_log.trace_lineage(
        read_table(spark, data_dir, FACT), read_table(spark, data_dir, LOG)
    )
