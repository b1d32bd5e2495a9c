"""The invoice schema: its 17 fields and the validation rules for typed rows.

Table schemas, CSV headers, type conversions, width checks and merge logic all derive from `FIELDS`.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions.logic import all_true
from tillhouse.functions.parsing import (
    CODE,
    DATE,
    INTEGER,
    LABEL,
    TIME,
    TRIMMED,
    Conversion,
    decimal,
)


class OnUpdate(Enum):
    """How an upsert treats a field when the invoice already exists."""

    MATCH = "identifies the invoice"
    REPLACE = "takes the new value, even if null"
    KEEP = "keeps the first value, even if null"


@dataclass(frozen=True)
class Field:
    """An invoice field with its CSV header, raw column name and typed column name."""

    header: str
    raw_name: str
    name: str
    conversion: Conversion
    on_update: OnUpdate
    width: int | None = None
    padded: bool = False


MATCH, REPLACE, KEEP = OnUpdate

# The source CSV fields and their warehouse column types, in source column order.
FIELDS = (
    Field("Invoice ID", "invoice_id_text", "invoice_id", LABEL, MATCH, width=50),
    Field("Branch", "branch_text", "branch", CODE, REPLACE, width=1, padded=True),
    Field("City", "city_text", "city", LABEL, REPLACE, width=100),
    Field(
        "Customer type", "customer_type_text", "customer_type", LABEL, REPLACE, width=50
    ),
    Field("Gender", "gender_text", "gender", LABEL, KEEP, width=10),
    Field(
        "Product line", "product_line_text", "product_line", LABEL, REPLACE, width=100
    ),
    Field("Unit price", "unit_price_text", "unit_price", decimal(10, 2), REPLACE),
    Field("Quantity", "quantity_text", "quantity", INTEGER, REPLACE),
    Field("Tax 5%", "tax_text", "tax_5_percent", decimal(10, 4), KEEP),
    Field("Total", "total_text", "total", decimal(10, 4), REPLACE),
    Field("Date", "date_text", "date", DATE, KEEP),
    Field("Time", "time_text", "time", TIME, KEEP),
    Field("Payment", "payment_text", "payment", TRIMMED, REPLACE, width=50),
    Field("cogs", "cogs_text", "cogs", decimal(10, 2), KEEP),
    Field(
        "gross margin percentage",
        "gross_margin_text",
        "gross_margin_percentage",
        decimal(10, 6),
        KEEP,
    ),
    Field("gross income", "gross_income_text", "gross_income", decimal(10, 4), KEEP),
    Field("Rating", "rating_text", "rating", decimal(3, 1), REPLACE),
)

# Accepted payment methods (case-sensitive).
PAYMENT_METHODS = ("Cash", "Credit card", "Ewallet")

# Placeholder invoice ids emitted by offline POS terminals.
PLACEHOLDER_IDS = ("INV-0000-000000",)

FIELDS_BY_NAME = {field.name: field for field in FIELDS}
HEADERS = tuple(field.header for field in FIELDS)
RAW_COLUMNS = tuple(field.raw_name for field in FIELDS)
COLUMNS = tuple(field.name for field in FIELDS)
UPDATABLE_COLUMNS = tuple(field.name for field in FIELDS if field.on_update is REPLACE)
INSERT_ONLY_COLUMNS = tuple(field.name for field in FIELDS if field.on_update is KEEP)
REQUIRED_COLUMNS = ("unit_price", "quantity", "total", "date")
FIELDS_WITH_PATTERN = tuple(
    field for field in FIELDS if field.conversion.shape is not None
)
FIELDS_WITH_WIDTH = tuple(field for field in FIELDS if field.width is not None)


def validity_rules() -> dict[str, Column]:
    """Return the per-column rules a typed row must pass to be kept. A null result is a failure."""
    return {
        "date": col("date").isNotNull(),
        "quantity": col("quantity") > 0,
        "unit_price": col("unit_price") >= 0,
        "total": col("total") >= 0,
        "payment": col("payment").isin(*PAYMENT_METHODS),
    }


def is_valid() -> Column:
    """Return whether a typed row passes all validation rules; never null."""
    return all_true(validity_rules().values())


def constraints() -> dict[str, Column]:
    """Return the staging table's constraints by name. As in SQL, only false is a violation."""
    rules = validity_rules()
    return {
        **{f"{name}_not_null": col(name).isNotNull() for name in REQUIRED_COLUMNS},
        **{
            f"{name}_range": rules[name] for name in ("unit_price", "quantity", "total")
        },
        "payment_allowed": rules["payment"],
    }


def has_id() -> Column:
    """Return whether a raw row has an invoice id. Ids are not trimmed, so a single space counts."""
    return col("invoice_id_text") != ""
