"""String helpers for missing-value markers, column widths and comparison keys."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    rpad,
    rtrim,
    sha2,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

# Field values that spreadsheets and export tools write in place of a missing value.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_marker(text: Column) -> Column:
    """Return whether the text equals a missing-value marker (case- and whitespace-sensitive)."""
    return text.isin(*MISSING_MARKERS)


def missing_to_empty(text: Column) -> Column:
    """Replace nulls and missing-value markers with an empty string."""
    return when(~is_missing_marker(text), text).otherwise("")


def significant_length(text: Column) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def fit_width(text: Column, width: int, padded: bool = False) -> Column:
    """Truncate text to VARCHAR(width), or truncate and right-pad to CHAR(width) if `padded`.

    Check `significant_length` first: truncation should only ever remove trailing spaces.
    """
    return rpad(text, width, " ") if padded else substring(text, 1, width)


def normalize_label(text: Column) -> Column:
    """Trim surrounding spaces, tabs and non-breaking spaces, and convert to lowercase."""
    return lower(btrim(text, lit(" \t\u00a0")))


def normalize_id(text: Column) -> Column:
    """Trim surrounding spaces and tabs from an id, and uppercase ASCII letters only."""
    return translate(btrim(text, lit(" \t")), ascii_lowercase, ascii_uppercase)


def content_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of the given string columns, treating null as ''.

    Use it in place of the columns when rows are only compared, to shuffle 32 bytes instead of
    the full row. JSON encoding keeps field boundaries unambiguous.
    """
    fields = array(*[coalesce(col(name), lit("")) for name in columns])
    return unhex(sha2(to_json(fields), 256))
