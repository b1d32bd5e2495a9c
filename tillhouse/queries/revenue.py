"""Revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import revenue
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACT


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoices, units, revenue and income by month, city and branch, with subtotals."""
    return revenue.rollup(read_table(spark, data_dir, FACT))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city, with rolling seven-day and month-to-date totals."""
    return revenue.daily_trend(read_table(spark, data_dir, FACT))


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product lines by revenue for each city and month."""
    return revenue.top_product_lines(read_table(spark, data_dir, FACT))


def customer_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, ratings and payment method share by customer type and gender."""
    return revenue.payment_mix(read_table(spark, data_dir, FACT))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and revenue by city, weekday and hour."""
    return revenue.hourly_traffic(read_table(spark, data_dir, FACT))
