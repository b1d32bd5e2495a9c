"""Upsert staged batches into the fact table and report applied and ignored changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from tillhouse import invoice
from tillhouse.functions.amounts import sum_counts, sum_money
from tillhouse.functions.logic import any_true
from tillhouse.functions.moments import month_start
from tillhouse.operators.joins import Size, prefilter
from tillhouse.operators.merge import (
    collapse_upserts,
    column_changed,
    new,
    old,
    join_old_and_new,
    upsert,
)
from tillhouse.operators.reshape import stack

# Columns that a merge overwrites on an existing invoice.
REFRESHED_COLUMNS = (*invoice.UPDATABLE_COLUMNS, "loaded_at")


def merge_invoices(
    fact: DataFrame, batch: DataFrame, size: Size | None = None
) -> DataFrame:
    """Return the fact table after upserting a batch whose `loaded_at` is the batch time.

    New invoices are inserted. Existing ones have their updatable columns and `loaded_at`
    overwritten, even if nothing else changed. Nothing is deleted or recomputed. For the batch's
    `size`, see `upsert`.
    """
    return upsert(fact, batch, "invoice_id", REFRESHED_COLUMNS, size)


def collapse_batches(batches: DataFrame) -> DataFrame:
    """Collapse batches into one whose merge is equivalent to merging each in `load_order`."""
    projected = batches.select("load_order", *invoice.COLUMNS, "loaded_at")
    return collapse_upserts(projected, "invoice_id", "load_order", REFRESHED_COLUMNS)


def build_change_feed(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Classify each staged invoice as 'insert', 'update' (with changed columns) or 'unchanged'."""
    in_fact = old("invoice_id").isNotNull()
    changed = [
        when(in_fact & column_changed(name), name) for name in invoice.UPDATABLE_COLUMNS
    ]
    action = (
        when(~in_fact, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        _join_with_fact(fact, staging, "right")
        .withColumn("changed_columns", concat_ws(",", *changed))
        .select(
            new("invoice_id").alias("invoice_id"),
            action.alias("action"),
            "changed_columns",
            old("total").alias("old_total"),
            new("total").alias("new_total"),
        )
    )


def ignored_corrections(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Return staged changes to insert-only columns, which the merge discards, as strings."""
    joined = _join_with_fact(fact, staging, "inner")
    affected = joined.filter(
        any_true(column_changed(name) for name in invoice.INSERT_ONLY_COLUMNS)
    )
    entries = {
        name: {
            "stored_value": old(name).cast("string"),
            "staged_value": new(name).cast("string"),
        }
        for name in invoice.INSERT_ONLY_COLUMNS
    }
    unpivoted = stack(
        affected, [new("invoice_id").alias("invoice_id")], "column_name", entries
    )
    return unpivoted.filter(~col("stored_value").eqNullSafe(col("staged_value")))


def month_changes(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Count the batch's inserts and updates by each invoice's sale month after the merge."""
    in_fact = old("invoice_id").isNotNull()
    date = when(in_fact, old("date")).otherwise(new("date"))
    return (
        _join_with_fact(fact, batch, "right")
        .groupBy(month_start(date).alias("sale_month"))
        .agg(
            count_if(~in_fact).alias("inserted_cnt"),
            count_if(in_fact).alias("updated_cnt"),
        )
    )


def summarize_months(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Combine the merged table's monthly invoice counts and revenue with its `month_changes`."""
    monthly_totals = fact.groupBy(month_start("date").alias("sale_month")).agg(
        count("*").alias("invoice_cnt"), sum_money("total").alias("revenue")
    )
    return (
        monthly_totals.unionByName(changes, allowMissingColumns=True)
        .groupBy("sale_month")
        .agg(
            sum_counts("invoice_cnt").alias("invoice_cnt"),
            sum_money("revenue").alias("revenue"),
            sum_counts("inserted_cnt").alias("inserted_cnt"),
            sum_counts("updated_cnt").alias("updated_cnt"),
        )
    )


def flag_changed_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with an `is_changed` flag for new or modified rows, ignoring `loaded_at`."""
    is_changed = any_true(column_changed(name) for name in invoice.COLUMNS)
    joined = join_old_and_new(before, after, "invoice_id", "right")
    return joined.select("new.*", is_changed.alias("is_changed"))


def _join_with_fact(fact: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    return join_old_and_new(
        prefilter(fact, batch, "invoice_id"), batch, "invoice_id", how
    )
