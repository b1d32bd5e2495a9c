"""Tests for parsing individual fields into typed values. The corrupted values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import UNPARSEABLE
from tests.support import collect_by_key, make_dataframe, make_raw_rows, sale
from tillhouse import invoice
from tillhouse.plans.cleaning import with_typed_columns
from tillhouse.tables import RAW

CASES = {
    "invoice_id": {" ": " ", " x": " x", "": None, None: None},
    "branch": {" b ": "B", "": "", "é": "É", "\ta": "\tA", None: None},
    "payment": {" Cash ": "Cash", "cash": "cash", "Cash\t": "Cash\t", "": ""},
    "unit_price": {
        "1.005": Decimal("1.01"),
        ".5": Decimal("0.50"),
        "007": Decimal("7"),
        "0.004" + "9" * 60: Decimal("0"),
        "100000000": UNPARSEABLE,
        "9" * 60: UNPARSEABLE,
        **dict.fromkeys(["", "5.", "-1", "+5", "1e2", " 5", "1,000", "5\n", "٣"]),
        "1" * 10**5 + "x": None,
    },
    "total": {
        "999999.9999": Decimal("999999.9999"),
        "999999.99995": UNPARSEABLE,
        "abc": None,
    },
    "gross_margin_percentage": {
        "4.761904762": Decimal("4.761905"),
        "10000": UNPARSEABLE,
    },
    "rating": {"6.25": Decimal("6.3"), "99.9": Decimal("99.9"), "99.95": UNPARSEABLE},
    "quantity": {"007": 7, "0": 0, "2147483648": UNPARSEABLE, "2.0": None, "-1": None},
    "date": {
        "1/5/2019": date(2019, 1, 5),
        "02/29/2020": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/30/2019", "13/1/2019", "2019-02-29", "1/1/0000"], UNPARSEABLE
        ),
        **dict.fromkeys(["2019-1-5", "1/5/19", "2019/01/05", "2019-01-05 ", ""]),
    },
    "time": {
        "13:08": "13:08:00",
        "24:00": "24:00:00",
        **dict.fromkeys(["25:00", "12:60", "24:01"], UNPARSEABLE),
        **dict.fromkeys(["9:05", "13:08:00", ""]),
    },
}


def parse_with_spark(spark, column: str, raw_values: list) -> list:
    raw_df = make_dataframe(
        spark, RAW, make_raw_rows(sale(**{column: text}) for text in raw_values)
    )
    rows = collect_by_key(
        with_typed_columns(raw_df).select("raw_id", column, "has_impossible"), "raw_id"
    )
    return [
        UNPARSEABLE if row["has_impossible"] else row[column]
        for _, row in sorted(rows.items())
    ]


@pytest.mark.parametrize("name", CASES)
def test_parsing_handles_valid_malformed_and_out_of_range_values(spark, name):
    assert parse_with_spark(spark, name, [*CASES[name]]) == [*CASES[name].values()]


near_valid_strings = st.one_of(
    st.from_regex(r"[-+ ]?[059]{0,11}\.?[0459]{0,8}[e\n]?", fullmatch=True),
    st.from_regex(r"[01]?[0-3]/[0-3]?[019]/[012][09][02][04]", fullmatch=True),
    st.from_regex(r"[012][09][02][04]-[01]?[0-3]-[0-3][019]", fullmatch=True),
    st.from_regex(r"[0-2]?[0-5]:[056][019]", fullmatch=True),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    field=st.sampled_from(invoice.FIELDS_WITH_PATTERN),
    texts=st.lists(near_valid_strings, min_size=50, max_size=100),
)
def test_parsing_matches_python_reference(spark, field, texts):
    expected = [brute_force.parse(field.name, text) for text in texts]
    assert parse_with_spark(spark, field.name, texts) == expected
