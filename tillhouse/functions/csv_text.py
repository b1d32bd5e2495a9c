"""Column expressions for parsing RFC 4180 CSV records.

`from_csv` needs the field count up front and cannot distinguish an empty field from a missing one,
so it cannot handle per-file headers or detect records with extra fields. These expressions split
a record into an array instead.

A quote opens a quoted field only at the start of a field; elsewhere (`24" screen`) it is literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return line.rlike(r"\A\s*+\z")


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM) from the line."""
    return regexp_replace(line, "\\A\ufeff", "")


def opens_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def stays_in_quote(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record, including empty ones, without splitting it."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    quote_aware_count = regexp_count(concat(lit(","), record), lit(f",{_FIELD}"))
    return when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, dropping the CR of a CRLF line ending."""
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, ",")
    )


def _unquote(field: Column) -> Column:
    fully_quoted_value = replace(
        field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
    )
    partly_quoted_value = regexp_replace(field, r'\A"|"("?)', "$1")
    unquoted = when(field.endswith('"'), fully_quoted_value).otherwise(
        partly_quoted_value
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
