"""Data quality audits for the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans import fact_profile
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACT


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact column: null count, distinct count, numeric range and maximum length."""
    return fact_profile.column_profile(read_table(spark, data_dir, FACT))


def amount_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose price, quantity, cogs, tax and total do not reconcile."""
    return fact_profile.find_inconsistent_amounts(read_table(spark, data_dir, FACT))


def invoice_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose ids differ only in case or surrounding whitespace."""
    return fact_profile.find_id_variants(read_table(spark, data_dir, FACT))


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated under multiple invoice ids and report the overstated revenue."""
    return fact_profile.find_duplicate_sales(read_table(spark, data_dir, FACT))


def label_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city, customer type, gender and product line spelling to its most frequent form."""
    return fact_profile.map_label_spellings(read_table(spark, data_dir, FACT))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices that pass the range check but are far from their product line's median."""
    return fact_profile.find_price_outliers(read_table(spark, data_dir, FACT))


def missing_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's invoice dates, which may indicate missing files."""
    return fact_profile.find_date_gaps(read_table(spark, data_dir, FACT))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice totals per product line."""
    return fact_profile.estimate_total_quantiles(read_table(spark, data_dir, FACT))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% invoice sample, stratified by city, for manual review."""
    invoices_df = read_table(spark, data_dir, FACT).select(
        "invoice_id", "city", "date", "total"
    )
    return stratified_sample(invoices_df, "city", "invoice_id", one_in=100)
