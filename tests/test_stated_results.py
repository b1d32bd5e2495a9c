"""Tests for reports and checks on small synthetic inputs, with hand-computed expected values."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import awkward_data
from tests.support import HEADER, collect_dicts, make_raw_rows, sale
from tillhouse.queries import catalog
from tillhouse.tables import INPUT_TABLES, Load

TABLES = {table.name: table for table in INPUT_TABLES}
DECIMALS = ("unit_price", "tax_5_percent", "total", "cogs", "gross_income", "rating")
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
RECORD = ",".join(sale().values())


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return a Counter of its rows, optionally projected."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> Counter:
        data_dir = awkward_data.write(
            tmp_path, {TABLES[key]: rows for key, rows in tables.items()}
        )
        result_df = catalog()[name](spark, data_dir).select(*columns or "*")
        return Counter(tuple(row.values()) for row in collect_dicts(result_df))

    return run_query


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def day(day_of_year: int) -> date:
    return JANUARY + timedelta(days=day_of_year - 1)


def noon_on_day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month, 12)


def invoices(columns: str, *values: tuple, **constants: object) -> list[dict]:
    """Build typed invoice rows from the given columns, generating `invoice_id` if omitted."""
    records = [
        {
            "invoice_id": f"I-{number}",
            **constants,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for number, row in enumerate(values, 1)
    ]
    return [
        row
        | {name: Decimal(row[name]) for name in DECIMALS if row.get(name) is not None}
        for row in records
    ]


def make_backlog(*loads: list[dict]) -> dict[str, list[dict]]:
    """Build the backlog tables. Loads are numbered from 1; load n arrives at noon on January n."""
    return {
        "backlog_loads": [
            Load(n, "f", noon_on_day(n))._asdict() for n in range(1, len(loads) + 1)
        ],
        "backlog_raw": [
            row
            for n, sales in enumerate(loads, 1)
            for row in make_raw_rows(sales, load_id=n)
        ],
    }


def archive(*files: list[str | None]) -> dict[str, list[dict]]:
    """Build the CSV archive tables. Files are numbered from 1, each a header followed by lines."""
    return {
        "csv_files": [
            {"file_id": n, "header_line": file[0]} for n, file in enumerate(files, 1)
        ],
        "csv_lines": [
            {"file_id": n, "line_no": 10 * index, "line_text": text}
            for n, file in enumerate(files, 1)
            for index, text in enumerate(file[1:])
        ],
    }


def make_log_rows(
    step: str, status: str, *events: tuple[str, str | None, int]
) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "step_name": step,
            "status": status,
            "message": message,
            "log_time": noon_on_day(day_no),
        }
        for run_id, message, day_no in events
    ]


def test_duplicate_keys(run):
    raw = [
        sale("a", city=None),
        sale("b"),
        sale("a", city=""),
        sale("b", total="1"),
        sale("A"),
    ]
    raw += [sale("a "), sale(""), sale(""), sale(None), sale(None)]
    actual = run("duplicate_keys", sales_raw=make_raw_rows(raw))
    assert actual == rows(("a", 2, 1, 1, 3), ("b", 2, 2, 2, 4))


def test_check_constraints(run):
    raw = make_raw_rows(
        [sale(total="-1", quantity="0"), sale(payment=""), sale(payment=None)]
    )
    fact = invoices("unit_price quantity total payment", ("-1", 1, "0", "cash"))
    actual = run("check_constraints", sales_raw=raw, sales_fact=fact)
    assert actual.total() == 16
    assert {row for row in actual if row[-1]} == {
        ("typed_raw", "total_not_null", 3, 1),
        ("typed_raw", "quantity_range", 3, 1),
        ("typed_raw", "payment_allowed", 3, 1),
        ("fact", "unit_price_range", 1, 1),
        ("fact", "date_not_null", 1, 1),
        ("fact", "payment_allowed", 1, 1),
    }


def test_check_primary_keys(run):
    raw = make_raw_rows(map(sale, ["a", "a", "a", "A", "", None]))
    fact = invoices("invoice_id", ("",), ("",))
    assert run("check_primary_keys", sales_raw=raw, sales_fact=fact) == rows(
        ("sales_raw.raw_id", 6, 0, 0, 0, True),
        ("sales_staging.invoice_id", 0, 0, 0, 0, True),
        ("sales_fact.invoice_id", 2, 0, 1, 1, False),
        ("sales_raw.invoice_id_text", 6, 2, 1, 2, False),
    )


def test_check_cast_errors(run):
    load = [
        sale(total="999999.99995", date="13/7/2025"),
        sale(time="24:01", rating="99.94"),
        sale(time="24:00", quantity="1e99"),
        sale("", time="12:60"),
    ]
    assert run("check_cast_errors", **make_backlog(load)) == rows(
        (1, 1, "total", "999999.99995", "overflow"),
        (1, 1, "date", "13/7/2025", "bad_date"),
        (1, 2, "time", "24:01", "bad_time"),
    )


def test_check_text_lengths(run):
    load = [
        sale("superseded", branch="AB"),
        sale("superseded", gender="😀" * 10 + "   "),
        sale("invalid", branch="AB", total=""),
        sale("kept", branch=" ab ", gender=" " + "x" * 10),
    ]
    expected = rows((1, 4, "branch", 2, 1), (1, 4, "gender", 11, 10))
    assert run("check_text_lengths", **make_backlog(load)) == expected


def test_check_publish_gates(run):
    fact = invoices("invoice_id total", ("a", "1"), ("twice", "2"), ("twice", None))
    staged = invoices("invoice_id total", ("a", "10"), ("new", "100"))
    actual = run("check_publish_gates", sales_fact=fact, sales_staging=staged)
    assert actual == rows((2, 4, 112, 1, False))


def test_field_shape_profile(run):
    load = [
        sale("", time=text) for text in (None, "", " ", "9:05", "1:2", "25:00", "24:00")
    ]
    actual = run("field_shape_profile", **make_backlog(load))
    assert actual.total() == 10 and {
        (1, "time", 2, 3, 1, 1),
        (1, "cogs", 0, 0, 0, 7),
    } < set(actual)


def test_misshapen_value_patterns(run):
    raw = [sale(total=text) for text in ("USD 12,50", "x 3,1", "1000000", "", "é1")]
    assert run("misshapen_value_patterns", sales_raw=make_raw_rows(raw)) == rows(
        ("total", "a 9,9", 2, "USD 12,50"), ("total", "é9", 1, "é1")
    )


def test_rejected_rows_quarantine(run):
    raw = [
        sale("", date=""),
        sale("a"),
        sale("a", date="2/30/2025", quantity="0"),
        sale("kept"),
    ]
    raw += [
        sale(name, **{name: "?"})
        for name in ("quantity", "unit_price", "total", "payment")
    ]
    assert run(
        "rejected_rows_quarantine", "raw_id", "reason", sales_raw=make_raw_rows(raw)
    ) == rows(
        *enumerate(["missing_id", "superseded", "bad_date"], 1),
        *enumerate(["bad_quantity", "bad_unit_price", "bad_total", "bad_payment"], 5),
    )


def test_lost_invoices(run):
    raw = [
        sale("a", total="1"),
        sale("a", total="2"),
        sale("a", total=""),
        sale("never", total=""),
    ]
    raw += [
        sale("b"),
        sale("b", quantity="0"),
        sale("mended", total=""),
        sale("mended"),
    ]
    fact = invoices("invoice_id", ("b",), ("A",))
    actual = run("lost_invoices", sales_raw=make_raw_rows(raw), sales_fact=fact)
    assert actual == rows(("a", 3, 2, 2, False), ("b", 6, 5, 21, True))


def test_raw_fact_reconciliation(run):
    raw = make_raw_rows(
        [sale("a"), sale("a", total="5"), sale("b", total="7", quantity="0"), sale("")]
    )
    fact = invoices("invoice_id total", ("a", "1"), ("c", None))
    assert run("raw_fact_reconciliation", sales_raw=raw, sales_fact=fact) == rows(
        ("valid", True, 1, 2, 1, 5),
        ("invalid", False, 1, 1, 0, 7),
        ("absent", True, 1, 0, 0, 0),
    )


def test_resent_loads(run):
    loads = [sale("a", city=None), sale("b")], [
        sale("b"),
        sale("a", city=""),
        sale("b"),
    ]
    assert run(
        "resent_loads", **make_backlog(*loads, [sale("b")], [sale("B")])
    ) == rows(
        (1, 2, 2, 2, 2, 1.0, True),
        (1, 3, 2, 1, 1, 0.5, False),
        (2, 3, 2, 1, 1, 0.5, False),
    )


def test_resent_loads_reports_each_pair_once_when_many_loads_share_a_row(run):
    raw = [
        row
        for load_id in range(129)
        for row in make_raw_rows([sale()], load_id=load_id)
    ]
    pairs = [(load_a, load_b, 1) for load_b in range(129) for load_a in range(load_b)]
    assert run(
        "resent_loads", "load_a", "load_b", "shared_cnt", backlog_raw=raw
    ) == rows(*pairs)


def test_category_drift(run):
    load = [sale(city=text) for text in ("North", "North", "north", "")]
    fact = invoices("city", ("North",), (None,), gender="Female", payment="Cash")
    assert run("category_drift", sales_fact=fact, **make_backlog(load)) == rows(
        (1, "city", 0.25, 1),
        (1, "customer_type", 1, 4),
        (1, "gender", 0, 0),
        (1, "product_line", 1, 4),
        (1, "payment", 0, 0),
    )


def test_cleaning_funnel(run):
    load = [
        sale(""),
        sale("a"),
        sale("a", branch="AB", total="5"),
        sale("b", date="2/30/2025"),
    ]
    actual = run("cleaning_funnel", **make_backlog(load, []))
    assert actual == rows((1, 4, 1, 1, 1, 1, 5), (2, 0, 0, 0, 0, 0, 0))


def test_late_arrival_profile(run):
    load = [
        sale(str(lag), date=str(day(1 - lag))) for lag in (-1, 0, 7, 8, 30, 31, 90, 91)
    ]
    assert run("late_arrival_profile", **make_backlog(load)) == rows(
        (1, "future", 1, 21, -1),
        (1, "0-7", 2, 42, 7),
        (1, "8-30", 2, 42, 30),
        (1, "31-90", 2, 42, 90),
        (1, "over_90", 1, 21, 91),
    )


def test_revenue_bridge(run):
    loads = (
        [sale("a", total="5"), sale("b")],
        [sale("c", time="25:00")],
        [sale("b", total="20")],
    )
    fact = invoices("invoice_id total", ("a", None), ("z", "100"))
    assert run("revenue_bridge", sales_fact=fact, **make_backlog(*loads)) == rows(
        (1, 1, 1, 3, 100, 21, 5, 126),
        (2, 0, 0, 3, 126, 0, 0, 126),
        (3, 0, 1, 3, 126, 0, -1, 125),
    )


def test_invoice_history(run):
    loads = [sale("a")], [sale("a", gender="Male")], [sale("a", total="1")], [sale("a")]
    columns = ("invoice_id", "version_no", "load_id", "valid_from", "valid_to", "total")
    fact = invoices("invoice_id total", ("z", "9"))
    assert run(
        "invoice_history", *columns, sales_fact=fact, **make_backlog(*loads)
    ) == rows(
        ("z", 1, None, None, None, 9),
        ("a", 1, 1, noon_on_day(1), noon_on_day(3), 21),
        ("a", 2, 3, noon_on_day(3), noon_on_day(4), 1),
        ("a", 3, 4, noon_on_day(4), None, 21),
    )


def test_upsert_change_feed(run):
    fact = invoices("city total gender", ("x", "1", "F"), (None, "2", "F"))
    staged = invoices(
        "city total gender", (None, "3", "F"), (None, "2", "M"), ("y", "4", "M")
    )
    assert run("upsert_change_feed", sales_fact=fact, sales_staging=staged) == rows(
        ("I-1", "update", "city,total", 1, 3),
        ("I-2", "unchanged", "", 2, 2),
        ("I-3", "insert", "", None, 4),
    )


def test_ignored_corrections(run):
    fact = invoices("city date tax_5_percent", ("x", day(2), "0.5"))
    staged = invoices(
        "city date tax_5_percent", ("y", day(3), None), ("new", day(4), "1")
    )
    assert run("ignored_corrections", sales_fact=fact, sales_staging=staged) == rows(
        ("I-1", "date", "2025-01-02", "2025-01-03"),
        ("I-1", "tax_5_percent", "0.5000", None),
    )


def test_csv_preflight(run):
    files = [f"\ufeff{HEADER},Note", RECORD, " ", f'{RECORD},"a,\nb"'], [None, "x"]
    assert run(
        "csv_preflight", **archive(*files, [HEADER.replace("City", "city")])
    ) == rows(
        (1, 18, "", 1, 2, 1, 0, True),
        (2, 0, HEADER, 0, 1, 0, 1, False),
        (3, 17, "City", 1, 0, 0, 0, False),
    )


def test_csv_malformed_records(run):
    files = ["a,b", "1", "", '"1,\n2",3', "1,2,", "1"], [" ", "1,2"]
    assert run("csv_malformed_records", **archive(*files)) == rows(
        (1, 1, 1, 2, "short"), (1, 3, 3, 2, "long"), (1, 4, 1, 2, "short")
    )


def test_csv_missing_markers(run):
    valid_file = [f"Note,{HEADER}", 'NA,NA,"null",na, NA', "x,NA"]
    actual = run(
        "csv_missing_markers", **archive(valid_file, [HEADER, "NA", f"{RECORD},long"])
    )
    assert actual == rows((1, "Invoice ID", "NA", 2), (1, "Branch", "null", 1))


def test_fact_column_profile(run):
    fact = invoices("city quantity", ("é ", 3), ("", -1), (None, 3), ("é", None))
    actual = run("fact_column_profile", sales_fact=fact)
    assert actual.total() == 18 and set(actual) > {
        ("city", 4, 1, 3, None, None, 2),
        ("quantity", 4, 1, 2, -1, 3, None),
        ("time", 4, 4, 0, None, None, None),
    }


def test_amount_consistency_audit(run):
    amounts = (
        ("10", "1", "21.01"),
        ("10", "1", "20.98"),
        ("11", None, "99"),
        (None, None, "99"),
    )
    fact = invoices("unit_price tax_5_percent total", *amounts, quantity=2, cogs="20")
    assert run("amount_consistency_audit", sales_fact=fact) == rows(
        ("I-2", 0, 0, Decimal("-0.02")), ("I-3", 2, None, None)
    )


def test_invoice_id_variants(run):
    ids = (
        ("a", noon_on_day(1)),
        ("A", noon_on_day(1)),
        ("\ta ", None),
        ("é", None),
        ("É", None),
    )
    assert run(
        "invoice_id_variants", sales_fact=invoices("invoice_id loaded_at", *ids)
    ) == rows(("a", "A", 3, False), ("A", "A", 3, True), ("\ta ", "A", 3, False))


def test_double_booked_sales(run):
    common_fields = {
        "branch": "A",
        "date": day(1),
        "time": "10:00:00",
        "product_line": "Food",
    }
    cities = zip(["x", "x", "x", "X", None, None])
    fact = invoices("city", *cities, quantity=1, total="2.5", **common_fields)
    assert run("double_booked_sales", sales_fact=fact) == rows(
        ("I-1", "x", "A", day(1), 3, 5)
    )


def test_label_spelling_map(run):
    fact = invoices("city", *zip(["é", "é", "É\u00a0", "e", "E", None]))
    assert run("label_spelling_map", sales_fact=fact) == rows(
        ("city", "é", 2, "é"),
        ("city", "É\u00a0", 1, "é"),
        ("city", "e", 1, "E"),
        ("city", "E", 1, "E"),
    )


def test_missing_sales_days(run):
    sales = [("x", day(n)) for n in (1, 2, 2, 5, 7)] + [
        ("X", day(3)),
        (None, day(4)),
        ("x", None),
    ]
    actual = run("missing_sales_days", sales_fact=invoices("city date", *sales))
    assert actual == rows(("x", day(3), day(4), 2), ("x", day(6), day(6), 1))


def test_revenue_rollup(run):
    fact = invoices(
        "branch quantity total", ("A", 2, "5"), (None, None, "1"), date=day(31)
    )
    assert run("revenue_rollup", sales_fact=fact) == rows(
        (3, JANUARY, None, "A", 1, 2, 5, 0),
        (3, JANUARY, None, None, 1, 0, 1, 0),
        (2, JANUARY, None, None, 2, 2, 6, 0),
        (1, JANUARY, None, None, 2, 2, 6, 0),
        (0, None, None, None, 2, 2, 6, 0),
    )


def test_daily_revenue_trend(run):
    sales = (
        (day(25), "1"),
        (day(26), "10"),
        (day(32), "100"),
        (day(32), None),
        (None, "9"),
    )
    assert run(
        "daily_revenue_trend", sales_fact=invoices("date total", *sales)
    ) == rows(
        (None, day(25), 1, 1, 1, 1),
        (None, day(26), 1, 10, 11, 11),
        (None, FEBRUARY, 2, 100, 110, 100),
    )


def test_top_product_lines(run):
    sales = [
        (day(1), *line)
        for line in zip(["a", "B", "c", "d", None], "22139", strict=True)
    ]
    fact = invoices("date product_line total", *sales, (day(32), "a", None), city="x")
    assert run("top_product_lines", sales_fact=fact) == rows(
        ("x", JANUARY, 1, "d", 3, 0.375),
        ("x", JANUARY, 2, "B", 2, 0.25),
        ("x", JANUARY, 3, "a", 2, 0.25),
        ("x", FEBRUARY, 1, "a", 0, None),
    )


def test_customer_payment_mix(run):
    sales = (
        ("Cash", "1", "4"),
        ("Cash", "2", None),
        ("Cash", None, "5"),
        (None, None, None),
    )
    fact = invoices("payment total rating", *sales, gender="F")
    assert run("customer_payment_mix", sales_fact=fact) == rows(
        (None, "F", "Cash", 3, 0.75, 3, 1.5, 4.5),
        (None, "F", None, 1, 0.25, 0, None, None),
    )


def test_hourly_traffic(run):
    times = zip(["23:00:00", "23:59:59", "24:00:00", "24:00:01", "9:00:00", None])
    sunday_sales = invoices("time", *times, date=day(5), total="2")
    assert run("hourly_traffic", sales_fact=sunday_sales) == rows(
        (None, 7, 23, 2, 4), (None, 1, 0, 1, 2)
    )


def test_failure_causes(run):
    failures = (
        ("a", "row 12 bad\nmore", 1),
        ("a", "row 12 bad", 2),
        ("b", "row 7 bad", 3),
    )
    events = make_log_rows("INGEST", "FAIL", *failures, ("c", None, 4)) + make_log_rows(
        "INGEST", "fail", *failures
    )
    assert run("failure_causes", etl_log=events) == rows(
        ("INGEST", "row # bad", 2, noon_on_day(1), noon_on_day(3)),
        ("INGEST", "", 1, noon_on_day(4), noon_on_day(4)),
    )


def test_repeated_file_loads(run):
    messages = {
        "a": "x rows=1 rows=5",
        "b": "x rows=1 rows=3",
        "c": "y rows=1",
        "d": "y rows=1\n",
    }
    events = [
        (run_id, f"Loading CSV: {text}", day_no)
        for day_no, (run_id, text) in enumerate(messages.items(), 1)
    ]
    actual = run(
        "repeated_file_loads",
        etl_log=make_log_rows("INGEST", "START", *events, *events),
    )
    assert actual == rows(("x rows=1", 2, noon_on_day(1), noon_on_day(2), 3, 5))


def test_stream_latest_invoice(run):
    raw = make_raw_rows(
        [sale("a"), sale("a", total=""), sale("A", date="2025-01-01"), sale("")]
    )
    assert run("stream_latest_invoice", sales_raw=raw[::-1]) == rows(
        ("a", 2, 2, date(2019, 1, 5), None, False), ("A", 3, 1, JANUARY, 21, True)
    )


def test_stream_quality_counts(run):
    first_load = [sale("", time="25:00"), sale(quantity="0"), sale(branch="AB"), sale()]
    actual = run(
        "stream_quality_counts", **make_backlog(first_load, [sale(date="2/30/2025")])
    )
    assert actual == rows((1, 4, 1, 0, 1, 2, False), (2, 1, 0, 1, 0, 0, True))
