"""Sequential, pure-Python reference implementation of the load rules, to verify Spark results."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tillhouse import invoice

UNPARSEABLE = object()

DECIMALS = {
    "unit_price": (10, 2),
    "tax_5_percent": (10, 4),
    "total": (10, 4),
    "cogs": (10, 2),
    "gross_margin_percentage": (10, 6),
    "gross_income": (10, 4),
    "rating": (3, 1),
}
WIDTHS = {
    "invoice_id": 50,
    "branch": 1,
    "city": 100,
    "customer_type": 50,
    "gender": 10,
    "product_line": 100,
}
UPDATABLE_COLUMNS = "branch city customer_type product_line unit_price quantity total payment rating".split()


def parse(field_name: str, text: str | None):
    """Parse one field. Return None if malformed, or UNPARSEABLE if well-formed but out of range."""
    if text is None:
        return None
    if field_name in DECIMALS:
        return _parse_decimal(text, *DECIMALS[field_name])
    if field_name == "quantity":
        if not re.fullmatch("[0-9]+", text):
            return None
        return int(text) if int(text) < 2**31 else UNPARSEABLE
    if field_name == "date":
        return _parse_date(text)
    if field_name == "time":
        if not re.fullmatch("[0-9]{2}:[0-9]{2}", text):
            return None
        return f"{text}:00" if text <= "24:00" and text[3:] < "60" else UNPARSEABLE
    if field_name == "branch":
        return text.strip(" ").upper()
    return text.strip(" ") if field_name == "payment" else text or None


def typed(raw_row: Mapping) -> dict:
    """Parse the 17 fields of a raw row into typed values."""
    return {
        field.name: parse(field.name, raw_row[field.raw_name])
        for field in invoice.FIELDS
    }


def is_valid(row: Mapping) -> bool:
    """Return whether a typed row passes the cleaning rules. Assumes no UNPARSEABLE values."""
    if None in (row["date"], row["unit_price"], row["total"], row["quantity"]):
        return False
    return row["quantity"] > 0 and row["payment"] in ("Cash", "Credit card", "Ewallet")


def stage_batch(raw_rows: Iterable[Mapping]) -> tuple[str, list[dict]]:
    """Return a batch's validation status and, if it passes, its staging rows."""
    latest_by_id = {}
    for raw_row in sorted(raw_rows, key=lambda row: row["raw_id"]):
        row = typed(raw_row)
        if row["invoice_id"] is not None:
            if UNPARSEABLE in row.values():
                return "impossible_value", []
            latest_by_id[row["invoice_id"]] = row
    valid_rows = [row for row in latest_by_id.values() if is_valid(row)]
    for row in valid_rows:
        for name, width in WIDTHS.items():
            if row[name] is not None:
                if len(row[name].rstrip(" ")) > width:
                    return "too_wide", []
                row[name] = row[name][:width] or " "
    if len({row["invoice_id"] for row in valid_rows}) < len(valid_rows):
        return "duplicate_key", []
    return ("pass" if valid_rows else "no_valid_rows"), valid_rows


def merge(
    fact_by_id: dict[str, dict], staged_rows: Iterable[Mapping], loaded_at: datetime
) -> None:
    """Upsert staged rows in place into a fact table keyed by invoice ID."""
    for row in staged_rows:
        base_row = fact_by_id.get(row["invoice_id"], row)
        updates = {name: row[name] for name in UPDATABLE_COLUMNS}
        fact_by_id[row["invoice_id"]] = {**base_row, **updates, "loaded_at": loaded_at}


def backfill(
    fact_rows: Iterable[Mapping], loads: Iterable[Mapping], raw_rows: list
) -> dict:
    """Apply the loads in arrival order and return the fact table keyed by invoice ID."""
    fact_by_id = {row["invoice_id"]: dict(row) for row in fact_rows}
    for load in sorted(loads, key=lambda load: (load["arrived_at"], load["load_id"])):
        _, staged_rows = stage_batch(
            row for row in raw_rows if row["load_id"] == load["load_id"]
        )
        merge(fact_by_id, staged_rows, load["arrived_at"])
    return fact_by_id


def _parse_decimal(text: str, precision: int, scale: int):
    if not re.fullmatch(r"[0-9]*\.?[0-9]+", text):
        return None
    context = Context(prec=len(text) + scale + 1, rounding=ROUND_HALF_UP)
    value = context.quantize(Decimal(text), Decimal(1).scaleb(-scale))
    return value if value < 10 ** (precision - scale) else UNPARSEABLE


def _parse_date(text: str):
    if re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        month, day, year = map(int, text.split("/"))
    elif re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        year, month, day = map(int, text.split("-"))
    else:
        return None
    try:
        return date(year, month, day)
    except ValueError:
        return UNPARSEABLE
