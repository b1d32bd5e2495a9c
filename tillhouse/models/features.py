"""Feature engineering helpers shared by several models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, log1p, substring, when

from tillhouse.functions.logic import holds


def log_amount(amount: Column | str) -> Column:
    """Return ln(1 + amount) to reduce skew in prices and quantities; null for negative amounts."""
    value = (col(amount) if isinstance(amount, str) else amount).cast("double")
    return when(value >= 0, log1p(value))


def log_bin(amount: Column | str, width: float) -> Column:
    """Return an amount's bin on the `log_amount` scale. The column types allow only a few bins."""
    return floor(log_amount(amount) / width)


def sale_hour() -> Column:
    """Return the hour of sale as a two-digit string."""
    return substring("time", 1, 2)


def split_train_test(
    fact: DataFrame, label_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled invoices dated before `cutoff` (train) and all other invoices (test)."""
    is_training = col(label_col).isNotNull() & holds(
        col("date") < lit(str(cutoff)).cast("date")
    )
    return fact.filter(is_training), fact.filter(~is_training)
