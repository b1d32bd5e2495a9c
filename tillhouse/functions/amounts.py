"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 4)

# Spark adds 10 digits of precision to a sum and reduces scale when precision would exceed 38.
# Operands of this type can be summed and added without overflow or precision loss.
MONEY_OPERAND = DecimalType(28, 4)


def to_money(amount: Column) -> Column:
    """Cast an amount to the `MONEY` type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    column = col(amount) if isinstance(amount, str) else amount
    return to_money(F.sum(column.cast(MONEY_OPERAND)))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of the non-null counts as a bigint, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")
