"""Cast, deduplicate and validate raw rows for staging.

The order matters: cast every row, keep the latest row per invoice, and only then drop invalid
rows. If the latest row is invalid the invoice is dropped, with no fallback to an earlier valid row.

The `by` parameter lists the columns that identify a batch, so any number of batches can be cleaned
independently in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    when,
)

from tillhouse import invoice
from tillhouse.functions.logic import any_true, first_true_name
from tillhouse.functions.text import fit_width, significant_length
from tillhouse.operators.dedup import keep_last

PASS = "pass"
NO_VALID_ROWS = "no_valid_rows"

# Batch failure reasons, in the order the checks are applied.
FAILURE_REASONS = {
    "impossible_value": "a row with an invoice id holds an impossible number, date or time",
    "too_wide": "a kept row holds text that is too wide for its column",
    "broken_constraint": "a kept row lacks a required value or lies outside an allowed range",
    "duplicate_key": "two invoice ids are equal once cut to the width of their column",
    NO_VALID_ROWS: "cleaning left no rows",
}

_ID_MAX_LENGTH = invoice.FIELDS_BY_NAME["invoice_id"].width


def with_typed_columns(raw: DataFrame) -> DataFrame:
    """Add the 17 typed columns, `is_valid` and `has_impossible` alongside the raw text columns.

    Spark prunes any columns that the caller does not use.
    """
    cast_exprs, validation_flags = _build_cast_expressions()
    return raw.withColumns(cast_exprs).withColumns(validation_flags)


def is_impossible(field: invoice.Field) -> Column:
    """Flag rows from `with_typed_columns` whose text for `field` is well-formed but uncastable."""
    return field.conversion.is_impossible(col(field.raw_name), col(field.name))


def exceeds_max_length() -> Column:
    """Flag typed rows with a string that exceeds its maximum length, ignoring trailing spaces."""
    return any_true(
        significant_length(col(field.name)) > field.width
        for field in invoice.FIELDS_WITH_WIDTH
    )


def has_truncation_risk() -> Column:
    """Flag typed rows with an over-length string or an id that could collide after truncation."""
    return any_true([exceeds_max_length(), length("invoice_id") > _ID_MAX_LENGTH])


def cast_raw_rows(raw: DataFrame) -> DataFrame:
    """Replace the raw text columns with typed columns. Unparseable values become null."""
    passthrough_columns = [
        name for name in raw.columns if name not in invoice.RAW_COLUMNS
    ]
    return with_typed_columns(raw).select(*passthrough_columns, *invoice.COLUMNS)


def get_latest_raw_rows(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest raw row for each invoice, unchanged. Rows without an id are dropped."""
    return keep_last(raw.filter(invoice.has_id()), [*by, "invoice_id_text"], ["raw_id"])


def invoice_states(
    raw: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = ("date", "total")
) -> DataFrame:
    """Return each invoice's `row_cnt`, plus `raw_id`, `columns` and `is_valid` of its latest row.

    Rows without an id form one group with a null id. This is a plain aggregation, so it also
    supports streaming, and it is cheaper than `keep_last` when few columns are needed.
    """
    return (
        with_typed_columns(raw)
        .groupBy(*by, "invoice_id")
        .agg(
            F.max("raw_id").alias("raw_id"),
            count("*").alias("row_cnt"),
            *[max_by(name, "raw_id").alias(name) for name in (*columns, "is_valid")],
        )
    )


def staging_candidates(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated rows conformed to the staging schema, with any validation errors.

    `fault` is null for passing rows and otherwise holds a batch failure reason. A cast error
    (`has_impossible`) fails the batch even on a superseded row, so that row takes precedence over
    the invoice's latest row. This lets errors share the same scan and shuffle as the data.
    """
    validated = _validate_rows(raw, by, _fault_conditions())
    deduplicated = keep_last(
        validated, ["invoice_id", *by], ["has_impossible", "raw_id"]
    )
    return _conform_to_staging(
        deduplicated.filter(col("is_valid") | col("has_impossible")), by
    )


def lenient_candidates(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `staging_candidates`, but for loads that quarantine bad invoices instead of failing.

    Only errors on an invoice's latest row are reported, regardless of its `is_valid` flag.
    """
    validated = _validate_rows(
        raw, by, _fault_conditions() | {"too_wide": has_truncation_risk()}
    )
    latest = keep_last(validated, ["invoice_id", *by], ["raw_id"])
    return _conform_to_staging(
        latest.filter(col("is_valid") | col("fault").isNotNull()), by
    )


def validate_batches(
    candidates: DataFrame, by: Sequence[str] = (), *metrics: Column
) -> DataFrame:
    """Return each batch's `verdict` and `staging_cnt`, which is 0 if the batch fails.

    Ids are unique after deduplication, so truncation can only cause collisions among ids of
    maximum length. Only those are shuffled for the key check. Pass extra aggregates as `metrics`.
    """
    max_length_id = when(length("invoice_id") == _ID_MAX_LENGTH, col("invoice_id"))
    checks = {
        **{name: bool_or(col("fault") == name) for name in _fault_conditions()},
        "duplicate_key": count(max_length_id) > count_distinct(max_length_id),
        NO_VALID_ROWS: count("*") == 0,
        PASS: lit(True),
    }
    verdicts = candidates.groupBy(*by).agg(
        first_true_name(checks).alias("verdict"),
        count("*").alias("staging_cnt"),
        *metrics,
    )
    passed = col("verdict") == PASS
    return verdicts.withColumn(
        "staging_cnt", when(passed, col("staging_cnt")).otherwise(0)
    )


@cache
def _build_cast_expressions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the cast and validation expressions. Cached, as this takes hundreds of JVM calls."""
    casts = {
        field.name: field.conversion.parse(col(field.raw_name))
        for field in invoice.FIELDS
    }
    has_cast_error = any_true(
        is_impossible(field) for field in invoice.FIELDS_WITH_PATTERN
    )
    return casts, {"is_valid": invoice.is_valid(), "has_impossible": has_cast_error}


def _fault_conditions() -> dict[str, Column]:
    violates_constraint = any_true(~rule for rule in invoice.constraints().values())
    return {
        "impossible_value": col("has_impossible"),
        "too_wide": exceeds_max_length(),
        "broken_constraint": col("is_valid") & violates_constraint,
    }


def _validate_rows(
    raw: DataFrame, by: Sequence[str], conditions: dict[str, Column]
) -> DataFrame:
    """Validate rows before the shuffle, so columns needed only for validation are not shuffled."""
    failure_reason = first_true_name(conditions).alias("fault")
    typed = with_typed_columns(raw.filter(invoice.has_id()))
    return typed.select(
        *by, "raw_id", *invoice.COLUMNS, "is_valid", "has_impossible", failure_reason
    )


def _conform_to_staging(df: DataFrame, by: Sequence[str]) -> DataFrame:
    resized_columns = {
        field.name: fit_width(col(field.name), field.width, field.padded)
        for field in invoice.FIELDS_WITH_WIDTH
    }
    return df.withColumns(resized_columns).select(
        *by, "raw_id", *invoice.COLUMNS, "fault"
    )
