"""Data quality reports for diagnosing why a load fails validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse import invoice
from tillhouse.functions.amounts import sum_counts, sum_money
from tillhouse.functions.logic import any_true
from tillhouse.functions.parsing import empty_to_null
from tillhouse.functions.text import content_digest, significant_length
from tillhouse.operators.constraints import check_key, count_violations
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.reshape import labelled_union, melt, stack
from tillhouse.plans import cleaning
from tillhouse.plans.merging import merge_invoices


def constraint_violations(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows and violations for each typed layer and staging constraint."""
    counts = {
        name: count_violations(df, invoice.constraints()) for name, df in layers.items()
    }
    return labelled_union("layer", counts)


def key_checks(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Check each layer's key, and invoice ids before deduplication, for nulls and duplicates."""
    results = {
        "sales_raw.raw_id": check_key(raw, col("raw_id")),
        "sales_staging.invoice_id": check_key(staging, col("invoice_id")),
        "sales_fact.invoice_id": check_key(fact, col("invoice_id")),
        "sales_raw.invoice_id_text": check_key(
            raw, empty_to_null(col("invoice_id_text"))
        ),
    }
    return labelled_union("key_name", results)


def compute_publish_metrics(fact: DataFrame) -> DataFrame:
    """Return one row with the fact table's `dw_cnt`, `total_revenue` and `repeated_key_cnt`."""
    invoices = fact.groupBy("invoice_id").agg(
        count("*").alias("row_cnt"), F.sum("total").alias("total")
    )
    return invoices.agg(
        sum_counts("row_cnt").alias("dw_cnt"),
        sum_money("total").alias("total_revenue"),
        count_if(col("row_cnt") > 1).alias("repeated_key_cnt"),
    )


def dry_run_merge(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Return a merge's publish metrics, `staging_cnt` and `would_publish` without writing it.

    A merge can be published if staging is not empty and the result has no duplicate invoice ids.
    """
    merged = merge_invoices(fact.select("invoice_id", "total"), staging)
    can_publish = (col("staging_cnt") > 0) & (col("repeated_key_cnt") == 0)
    staging_cnt = staging.agg(count("*")).scalar().alias("staging_cnt")
    return (
        compute_publish_metrics(merged)
        .select(staging_cnt, "*")
        .withColumn("would_publish", can_publish)
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Find duplicate invoice ids. `version_cnt` is 1 for exact duplicates, higher for conflicts."""
    versions = (
        raw.filter(invoice.has_id())
        .groupBy(
            col("invoice_id_text").alias("invoice_id"),
            content_digest(invoice.RAW_COLUMNS[1:]),
        )
        .agg(
            count("*").alias("copies"),
            F.min("raw_id").alias("low"),
            F.max("raw_id").alias("high"),
        )
    )
    return (
        versions.groupBy("invoice_id")
        .agg(
            F.sum("copies").alias("row_cnt"),
            count("*").alias("version_cnt"),
            F.min("low").alias("first_raw_id"),
            F.max("high").alias("last_raw_id"),
        )
        .filter(col("row_cnt") > 1)
    )


def find_cast_errors(raw: DataFrame) -> DataFrame:
    """Find well-formed but uncastable values in backlog rows with an id. Each fails its load."""
    typed = cleaning.with_typed_columns(raw.filter(invoice.has_id()))
    invalid_values = {
        field.name: when(cleaning.is_impossible(field), col(field.raw_name))
        for field in invoice.FIELDS_WITH_PATTERN
    }
    error_reasons = [
        when(col("column_name") == field.name, field.conversion.problem)
        for field in invoice.FIELDS_WITH_PATTERN
    ]
    errors = melt(
        typed, ["load_id", "raw_id"], "column_name", "value_text", invalid_values
    )
    return errors.withColumn("problem", coalesce(*error_reasons))


def find_length_violations(raw: DataFrame) -> DataFrame:
    """Find over-length strings in valid, deduplicated backlog rows. Each fails its load."""
    entries = {
        field.name: {
            "text_length": col(f"{field.name}_length"),
            "max_length": lit(field.width),
        }
        for field in invoice.FIELDS_WITH_WIDTH
    }
    with_lengths = cleaning.with_typed_columns(
        raw.filter(invoice.has_id())
    ).withColumns({f"{name}_length": significant_length(col(name)) for name in entries})
    is_too_long = any_true(
        entry["text_length"] > entry["max_length"] for entry in entries.values()
    )
    latest = keep_last(with_lengths, ["invoice_id", "load_id"], ["raw_id"])
    violating_rows = latest.filter(col("is_valid") & is_too_long)
    lengths = stack(violating_rows, ["load_id", "raw_id"], "column_name", entries)
    return lengths.filter(col("text_length") > col("max_length"))
