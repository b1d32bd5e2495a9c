"""Recover sales that cleaning would drop only because of their formatting.

Repairs are opt-in and never guess a value: `1,000`, `03.04.2025` and a quantity of `1.000` are
ambiguous, so they are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tillhouse import invoice
from tillhouse.functions import parsing
from tillhouse.functions.logic import any_true, first_true_name, holds
from tillhouse.functions.text import content_digest
from tillhouse.operators.joins import join_lookup
from tillhouse.plans import cleaning
from tillhouse.sources.scratch import materialize

_PADDING = " \t\r\n\u00a0"

# The (regex, replacement) rules that normalize variants of each format, applied in order.
NORMALIZATION_RULES = {
    parsing.DECIMAL_PATTERN: (
        # Strip a leading + or $, a thousands separator before a decimal point, or a trailing point.
        (r"\A[+$]|(?<=\d),(?=\d{3}\.\d+\z)|(?<=\d)\.\z", ""),
        # Convert a decimal comma, unless exactly three digits follow it.
        (r"\A(\d+),(\d{1,2}|\d{4,})\z", "$1.$2"),
    ),
    # Strip a plus sign or an all-zero fraction, unless the point may be a thousands separator.
    parsing.INTEGER_PATTERN: ((r"\A\+?(\d+)(?:\.(?!000\z)0*)?\z", "$1"),),
    parsing.DATE_PATTERN: (
        (r" 00:00(?::00)?\z", ""),
        (r"\A(\d{4})[-/](\d{1,2})[-/](\d{1,2})\z", "$2/$3/$1"),
        # Convert dotted dates where only one number can be the month, or day and month are equal.
        (r"\A(1[3-9]|[23]\d)\.(\d{1,2})\.(\d{4})\z", "$2/$1/$3"),
        (r"\A(\d{1,2})\.(1[3-9]|[23]\d|\1)\.(\d{4})\z", "$1/$2/$3"),
    ),
    parsing.TIME_PATTERN: ((r"\A(\d:)", "0$1"), (r"\A(\d\d:\d\d):00\z", "$1")),
}


def repair_rows(raw: DataFrame) -> DataFrame:
    """Normalize malformed numbers, dates, times and payment methods in the raw rows.

    `mended_columns` lists the changed fields. A field changes only if the result parses, and rows
    with text exceeding its column width are skipped, so a repair never causes a batch to fail.
    """
    # Normalize fields of the same format as one array. With an expression per field, codegen emits
    # a method too large for the JVM to JIT-compile, which runs three times slower.
    arrays, normalized = {}, {"payment": _normalize_payment()}
    for index, fmt in enumerate(NORMALIZATION_RULES):
        fields = [
            field
            for field in invoice.FIELDS_WITH_PATTERN
            if field.conversion.shape == fmt
        ]
        arrays[f"_shape_{index}"] = _normalize_fields(fields)
        normalized |= {
            field.name: col(f"_shape_{index}")[n] for n, field in enumerate(fields)
        }

    repairs = {
        field: when(col("_fits"), text)
        for field in invoice.FIELDS
        if (text := normalized.get(field.name)) is not None
    }
    repaired_names = [
        when(text.isNotNull(), field.name) for field, text in repairs.items()
    ]
    updates = {
        field.raw_name: coalesce(text, field.raw_name)
        for field, text in repairs.items()
    }
    # An id at the maximum length could collide with a longer id after truncation.
    may_collide = holds(
        length("invoice_id") >= invoice.FIELDS_BY_NAME["invoice_id"].width
    )
    return (
        cleaning.with_typed_columns(raw)
        .withColumns({**arrays, "_fits": ~cleaning.exceeds_max_length() & ~may_collide})
        .withColumns({**updates, "mended_columns": concat_ws(",", *repaired_names)})
        .select(*raw.columns, "mended_columns")
    )


def find_recoverable_invoices(raw: DataFrame) -> DataFrame:
    """Return invoices whose latest row is invalid but becomes valid after repair, with totals."""
    rows_with_id = raw.filter(invoice.has_id())
    invalid = cleaning.invoice_states(rows_with_id, columns=()).filter(~col("is_valid"))
    dropped = join_lookup(
        rows_with_id, materialize(invalid.select("raw_id")), ["raw_id"]
    )
    recovered = cleaning.with_typed_columns(materialize(repair_rows(dropped))).filter(
        "is_valid"
    )
    return recovered.select("invoice_id", "raw_id", "mended_columns", "date", "total")


def rekey_placeholders(
    raw: DataFrame, ids: Sequence[str] = invoice.PLACEHOLDER_IDS
) -> DataFrame:
    """Replace the placeholder `ids` in the raw rows with a surrogate id for each sale.

    Sales sharing a placeholder would otherwise be deduplicated into one invoice. The new id is a
    hash of the row's content, so copies of a sale are still deduplicated within and across batches.

    A valid sale with text exceeding its column width would fail the batch once no row supersedes
    it. It keeps its placeholder and gets a quarantine `reason`, which is null for all other rows.
    """
    is_placeholder = col("invoice_id_text").isin(list(ids))
    would_fail = is_placeholder & col("is_valid") & cleaning.exceeds_max_length()
    digest = F.hex(substring(content_digest(invoice.RAW_COLUMNS), 1, 16))
    surrogate_id = when(is_placeholder & isnull("reason"), concat(lit("SALE-"), digest))
    return (
        cleaning.with_typed_columns(raw)
        .withColumn("reason", when(would_fail, "too_wide"))
        .withColumn("invoice_id_text", coalesce(surrogate_id, "invoice_id_text"))
        .select(*raw.columns, "reason")
    )


def _normalize_fields(fields: Sequence[invoice.Field]) -> Column:
    """Return an array of repairs for same-format fields; null where none is needed or possible."""
    conversion = fields[0].conversion

    def normalize(original: Column) -> Column:
        text = btrim(original, lit(_PADDING))
        for pattern, replacement in NORMALIZATION_RULES[conversion.shape]:
            text = regexp_replace(text, pattern, replacement)
        return when(conversion.is_misshapen(original), text)

    def keep_if_parseable(text: Column, index: Column) -> Column:
        is_parseable = any_true(
            (index == n) & field.conversion.parse(text).isNotNull()
            for n, field in enumerate(fields)
        )
        return when(text.isNotNull() & is_parseable, text)

    raw_values = array([field.raw_name for field in fields])
    return transform(transform(raw_values, normalize), keep_if_parseable)


def _normalize_payment() -> Column:
    cleaned = lower(translate("payment_text", f"{_PADDING}-", ""))
    matches = {
        name: cleaned == name.lower().replace(" ", "")
        for name in invoice.PAYMENT_METHODS
    }
    return when(
        ~trim("payment_text").isin(*invoice.PAYMENT_METHODS), first_true_name(matches)
    )
