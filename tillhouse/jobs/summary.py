"""Materialized daily revenue summary. Once created, it is updated incrementally by every merge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.incremental import update_summary
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans.merging import merge_invoices
from tillhouse.plans.revenue import DAILY_KEYS, daily_summary
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import FACT, Table

DAILY_REVENUE = Table(
    "dw",
    "daily_revenue",
    "date date, city string, invoice_cnt bigint, units bigint, revenue decimal(38,4)",
)


def store_daily_revenue(warehouse: Warehouse) -> None:
    """Build the daily revenue summary from the full fact table. This only needs to run once."""
    with warehouse.draft() as txn:
        rebuild_summary(txn)


def rebuild_summary(txn: Draft) -> None:
    """Fully recompute the summary from the transaction's fact table."""
    txn.replace(DAILY_REVENUE, daily_summary(txn.read(FACT)))


def refresh_summary(txn: Draft, batch_df: DataFrame) -> None:
    """Update the summary before a batch is merged, using only its invoices' old and new rows."""
    columns = ["invoice_id", *DAILY_KEYS, "quantity", "total"]
    before_df = materialize(
        filter_by_keys(txn.read(FACT).select(columns), batch_df, "invoice_id")
    )
    after_df = merge_invoices(before_df, batch_df)
    refreshed_df = update_summary(
        txn.read(DAILY_REVENUE),
        removed=daily_summary(before_df),
        added=daily_summary(after_df),
        keys=DAILY_KEYS,
        count="invoice_cnt",
    )
    txn.replace(DAILY_REVENUE, refreshed_df)
