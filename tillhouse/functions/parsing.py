"""Safe conversions from raw strings to typed values.

Parsing can fail in two ways. *Malformed* text (`-1`, `1e2`, `9:05`) does not match the field's
pattern. *Out-of-range* text (`2/30/2025`, `25:00`, an overflow) matches but is not a valid value.
Both parse to null, so no expression throws and no result depends on Spark's evaluation order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, trim, upper, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Patterns that number, date and time strings must fully match to be parsed.
# The decimal pattern matches a run of digits unambiguously, which avoids quadratic backtracking.
DECIMAL_PATTERN = r"(?:[0-9]*\.)?[0-9]+"
INTEGER_PATTERN = r"[0-9]+"
SLASH_DATE_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}"
ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}"

DATE_PATTERN = f"{SLASH_DATE_PATTERN}|{ISO_DATE_PATTERN}"
VALID_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d|24:00"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the whole string matches. Unlike `$`, the anchor rejects a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def upper_trim(text: Column) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse an unsigned plain decimal of any length, rounding half up to the type's scale."""
    return when(matches_pattern(text, DECIMAL_PATTERN), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a digits-only string as a 32-bit integer."""
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse an M/D/YYYY or YYYY-MM-DD date in the years 1 to 9999."""
    year_first = regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    is_year_zero = text.contains("0000")
    return when(
        matches_pattern(text, DATE_PATTERN) & ~is_year_zero, year_first.try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Convert HH:MM to an HH:MM:SS string. POS terminals emit 24:00, which no time type allows."""
    return when(matches_pattern(text, VALID_TIME_PATTERN), concat(text, lit(":00")))


@dataclass(frozen=True)
class Conversion:
    """The target data type and parser for one kind of field.

    Conversions that can fail also define `shape`, the regex the input must match, and `problem`,
    the error code to report when well-formed input parses to null.
    """

    data_type: DataType
    parse: Callable[[Column], Column]
    shape: str | None = None
    problem: str | None = None

    def is_misshapen(self, text: Column) -> Column:
        """Return whether the text is non-empty and malformed; null for null input."""
        return (text != "") & ~matches_pattern(text, self.shape)

    def is_impossible(self, text: Column, parsed: Column) -> Column:
        """Return whether well-formed text failed to parse; null for null input."""
        return parsed.isNull() & matches_pattern(text, self.shape)


def decimal(precision: int, scale: int) -> Conversion:
    """Build a conversion to a decimal type with the given precision and scale."""
    data_type = DecimalType(precision, scale)
    return Conversion(
        data_type,
        lambda text: parse_decimal(text, data_type),
        DECIMAL_PATTERN,
        "overflow",
    )


LABEL = Conversion(StringType(), empty_to_null)
CODE = Conversion(StringType(), upper_trim)
TRIMMED = Conversion(StringType(), trim)
INTEGER = Conversion(IntegerType(), parse_integer, INTEGER_PATTERN, "overflow")
DATE = Conversion(DateType(), parse_date, DATE_PATTERN, "bad_date")
TIME = Conversion(StringType(), parse_time, TIME_PATTERN, "bad_time")
