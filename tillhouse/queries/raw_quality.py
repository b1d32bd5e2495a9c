"""Data quality queries for raw batches: errors that fail a load and rows that cleaning drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.invoice import PLACEHOLDER_IDS
from tillhouse.jobs import screening
from tillhouse.plans import checks, cleaning, linking, raw_profile, repair
from tillhouse.queries.workspace import create_scratch_warehouse
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import BACKLOG_RAW, FACT, RAW, STAGING


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice ids in the raw batch, both exact copies and conflicting versions."""
    return checks.find_duplicate_ids(read_table(spark, data_dir, RAW))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging constraint violations in the typed raw rows and the fact table."""
    typed_raw_df = cleaning.cast_raw_rows(read_table(spark, data_dir, RAW))
    fact_df = read_table(spark, data_dir, FACT)
    return checks.constraint_violations({"typed_raw": typed_raw_df, "fact": fact_df})


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each layer's key is non-null and unique, which Parquet does not enforce."""
    layer_dfs = [read_table(spark, data_dir, table) for table in (RAW, STAGING, FACT)]
    return checks.key_checks(*layer_dfs)


def check_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed numbers, dates and times whose cast would fail a pending load."""
    return checks.find_cast_errors(read_table(spark, data_dir, BACKLOG_RAW))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in retained rows that exceed their max length and would fail a pending load."""
    return checks.find_length_violations(read_table(spark, data_dir, BACKLOG_RAW))


def field_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's numeric, date and time values by parse outcome."""
    return raw_profile.profile_field_formats(read_table(spark, data_dir, BACKLOG_RAW))


def misshapen_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of malformed numbers, dates and times that are lost during casting."""
    return raw_profile.profile_malformed_patterns(read_table(spark, data_dir, RAW))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops and return them with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    screening.quarantine_rejected_rows(warehouse)
    return warehouse.read(screening.REJECTED_ROWS)


def recoverable_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices rejected only for repairable formatting errors, with their totals."""
    return repair.find_recoverable_invoices(read_table(spark, data_dir, RAW))


def repair_raw_batch(
    spark: SparkSession, data_dir: str, placeholders: Sequence[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Return the raw table after repairing malformed fields and replacing placeholder ids."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    screening.repair_raw(warehouse, placeholders)
    return warehouse.read(RAW)


def lost_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices dropped from the batch because an invalid latest row supersedes a valid one."""
    raw_df = read_table(spark, data_dir, RAW)
    fact_df = read_table(spark, data_dir, FACT)
    return raw_profile.lost_invoices(raw_df, fact_df)


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact counts by each invoice's state in the batch and the warehouse."""
    raw_df = read_table(spark, data_dir, RAW)
    fact_df = read_table(spark, data_dir, FACT)
    return raw_profile.reconcile_invoices(raw_df, fact_df)


def resent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping pending loads, whose stale rows could overwrite corrections."""
    return raw_profile.find_overlapping_loads(read_table(spark, data_dir, BACKLOG_RAW))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's city, customer, product and payment drift against the fact table."""
    raw_df = read_table(spark, data_dir, BACKLOG_RAW)
    fact_df = read_table(spark, data_dir, FACT)
    return raw_profile.category_drift(raw_df, fact_df)


def frequent_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency ids in the raw batch, such as the placeholder used by offline tills."""
    return raw_profile.find_frequent_ids(read_table(spark, data_dir, RAW))


def known_invoice_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows as definitely new or possibly known, using a stored filter of fact keys."""
    return screening.flag_known_invoices(
        create_scratch_warehouse(spark, data_dir, RAW, FACT)
    )


def linked_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoice ids that are linked by a shared sale, directly or transitively."""
    return linking.cluster_linked_invoices(read_table(spark, data_dir, RAW))
