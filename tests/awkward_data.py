"""Generate a small dataset of the edge cases that the table schemas allow.

All values are synthetic, and many are deliberately malformed. The value pools are small, so ties,
duplicates and collisions are frequent.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests import brute_force
from tests.support import HEADER, make_raw_rows, sale, write_parquet
from tillhouse import invoice
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    CSV_FILES,
    CSV_LINES,
    FACT,
    INPUT_TABLES,
    LOG,
    RAW,
    STAGING,
    Table,
)

IDS = [f"I-{n}" for n in range(120)] + [
    "i-1",
    "I-1 ",
    "\tI-1",
    " ",
    "é",
    "e\u0301",
    "😀",
    "\uffff",
]
CITIES = ["North", "north", "North\u00a0", " NORTH"]
CITIES += ['So,"uth"', "Öst\r\nby", "ÖST\r\nBY", "a\\", "#c"]
LINES = [
    "Food",
    "food ",
    "Toys",
    '24" screens',
    "😀" * 100,
    "\uffff",
    "Food" + " " * 120,
]
NUMBERS = [
    "1",
    "2.5",
    ".5",
    "007",
    "1.005",
    "0",
    "0.00004",
    "9." + "9" * 50,
    "0" * 45 + "3",
    "70",
]
DATES = [
    "1/5/2025",
    "01/05/2025",
    "2025-03-09",
    "2025-03-31",
    "4/1/2025",
    "2024-02-29",
    "8/9/2025",
]
RARE_DATES = ["0001-01-01", "12/31/9999", "7/4/0025", "2025-06-10"]
MALFORMED_VALUES = [
    "",
    None,
    " ",
    "-1",
    "+5",
    "5.",
    "1e2",
    "1,5",
    "٣",
    "1\n",
    "9:05",
    "2025-1-5",
    "NA",
]

VALUE_POOLS = {
    "invoice_id": IDS + ["HOT"] * 60 + ["", None],
    "branch": ["A", " b ", "", "é", None],
    "city": CITIES + ["", None],
    "customer_type": ["Member", "member", "Normal", "null", "", None],
    "gender": ["Female", "Male" + " " * 20, "n/a", "", None],
    "product_line": LINES + ["", None],
    "quantity": ["1", "2", "003", "0", "2147483647"],
    "date": DATES * 3 + RARE_DATES,
    "time": ["00:00", "13:08", "23:59", "24:00"],
    "payment": ["Cash", " Ewallet ", "Credit card"] * 5 + ["cash", "Cash\t", "", None],
}

# Field overrides that cause a batch to fail validation.
INVALID_OVERRIDES = [
    {"total": "999999.99995"},
    {"rating": "99.95"},
    {"quantity": "2147483648"},
    {"date": "2/30/2025", "time": "24:01"},
    {"date": "0000-01-01", "payment": "void"},
    {"branch": "AB"},
    {"branch": "ß"},
    {"gender": "x" * 11, "city": "c" * 101},
]

# Just before daylight saving time skips an hour in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)


def tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    files, lines = _generate_deliveries(rng)
    loads, backlog_raw = _generate_backlog(rng)
    chained_sales = [
        sale(f"C-{n + step}", total=f"{n}.5") for n in range(40) for step in (0, 1)
    ]
    ignored_sales = [sale("", **overrides) for overrides in INVALID_OVERRIDES] + [
        sale("VOID", branch="AB", quantity="0")
    ]
    rows_by_table = {
        RAW: make_raw_rows(_generate_sales(rng, 500) + chained_sales + ignored_sales),
        STAGING: brute_force.stage_batch(make_raw_rows(_generate_sales(rng, 150)))[1],
        FACT: _generate_fact_rows(rng),
        LOG: _generate_audit_log(rng),
        CSV_FILES: files,
        CSV_LINES: lines,
        BACKLOG_LOADS: loads,
        BACKLOG_RAW: backlog_raw,
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


def write(data_dir: Path, rows_by_table: Mapping[Table, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        write_parquet(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def _generate_sales(rng: random.Random, count: int) -> list[dict]:
    def sample_value(field: invoice.Field) -> str | None:
        if field.conversion.shape and rng.random() < 0.06:
            return rng.choice(MALFORMED_VALUES)
        return rng.choice(VALUE_POOLS.get(field.name, NUMBERS))

    rows = [
        {field.raw_name: sample_value(field) for field in invoice.FIELDS}
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 0, 40, -30000])
    minutes = 5 * rng.randrange(40)
    return START + timedelta(
        days, minutes=minutes, microseconds=rng.choice([0, 0, 1, 999_999])
    )


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    ids = [
        *rng.sample(IDS[:120], 60),
        *IDS[120:],
        "",
        "\t",
        *[f"F-{n}" for n in range(300)],
    ]
    edge_cases = {
        "time": ["25:00:00", "24:00:01", "13:08", "13:08:00\n", "", "12:30:59"],
        "total": [Decimal("-3.5"), Decimal("999999.9999"), Decimal("-1")],
        "unit_price": [Decimal("-99999999.99"), Decimal("99999999.99")],
        "quantity": [-2147483648],
        "city": ["", "c" * 3000, "lone\rreturn", "NA", '"\0"'],
        "date": [date(2025, 1, 12), date(2025, 1, 11)],
        "loaded_at": [None],
    }
    rows: list[dict] = []
    for invoice_id, raw_row in zip(ids, _generate_sales(rng, len(ids)), strict=False):
        base_row = (
            rng.choice(rows)
            if rows and rng.random() < 0.1
            else brute_force.typed(raw_row)
        )
        overrides = {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.1
        }
        rows.append(
            {
                **base_row,
                "invoice_id": invoice_id,
                "loaded_at": _random_timestamp(rng),
                **overrides,
            }
        )
    return rows


def _generate_backlog(rng: random.Random) -> tuple[list[dict], list[dict]]:
    batches = [_generate_sales(rng, 60) for _ in range(7)]
    batches += [batches[0][::-1], batches[1][:30], [], [sale(quantity="0")]]
    batches += [
        [*_generate_sales(rng, 10), sale(rng.choice(IDS), **overrides)]
        for overrides in INVALID_OVERRIDES
    ]
    batches += [[sale(time="12:60"), sale()], [sale("W" * 50), sale("W" * 50 + " ")]]
    batches += [[sale("V" * 49 + "   "), sale("VOID", city="c" * 200, quantity="0")]]
    loads = [
        {
            "load_id": load_id,
            "file_name": "same.csv",
            "arrived_at": datetime(2025, 8, rng.choice([1, 9, 16, 17, 30])),
        }
        for load_id in range(-2, len(batches) - 2)
    ]
    orphan_rows = make_raw_rows(_generate_sales(rng, 10), load_id=999)
    raw_batches = [
        make_raw_rows(batch, load_id=load_id)
        for load_id, batch in enumerate(batches, -2)
    ]
    return loads, [row for batch in (*raw_batches, orphan_rows) for row in batch]


def _generate_deliveries(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def format_csv_record(fields: list[str | None]) -> str:
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if rng.random() < 0.05 or any(char in text for char in ',"\r\n')
                else text
            )
            for text in (field or "" for field in fields)
        )

    def generate_body(count: int, transform=lambda fields: fields) -> list[str]:
        lines = [
            format_csv_record(transform([*row.values()]))
            for row in _generate_sales(rng, count)
        ]
        lines += [
            "",
            " \t",
            "\r",
            "SHORT,A",
            '""',
            ",,",
            "#hash",
            '" "',
            '"x\n\n,\n"',
            HEADER,
        ]
        return [line + rng.choice(["", "\r"]) for line in rng.sample(lines, len(lines))]

    reordered_header = format_csv_record(
        ["Till\nnote", *invoice.HEADERS[::-1], "Total", ""]
    )
    valid_line = ",".join(sale().values())
    deliveries = [
        (HEADER, generate_body(80)),
        (f"\ufeff{HEADER}\r", generate_body(40)),
        (
            reordered_header,
            generate_body(40, lambda fields: ["NULL", *fields[::-1], "NA", ""]),
        ),
        (HEADER, [*generate_body(5), valid_line + ","]),
        (HEADER.replace("City", "city").replace("cogs", " cogs"), generate_body(5)),
        (HEADER, []),
        (None, []),
        (None, ["a,b"]),
        (" ", ["a,b"]),
        (HEADER, [valid_line.replace("13:08", "25:00")]),
        (
            HEADER,
            [
                valid_line.replace("Food", '24" screens'),
                valid_line.replace("I-1", "I-2"),
            ],
        ),
        (
            "\ufeff" + ",".join(f'"{name}"' for name in invoice.HEADERS),
            generate_body(20),
        ),
    ]
    files, lines = [], [{"file_id": 999, "line_no": 1, "line_text": valid_line}]
    for file_id, (header, body_lines) in enumerate(deliveries, -1):
        metadata = {
            "file_name": "../x",
            "arrived_at": datetime(2025, 7, rng.randint(1, 6)),
        }
        files.append({"file_id": file_id, **metadata, "header_line": header})
        line_numbers = sorted(rng.sample(range(-100_000, 3_000_000), len(body_lines)))
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in zip(line_numbers, body_lines, strict=True)
        ]
    return files, lines


def _generate_audit_log(rng: random.Random) -> list[dict]:
    messages = [
        *[
            f"Loading CSV: {path} rows={n}"
            for path in ("/a", "/A", "b rows=1")
            for n in (1, "007")
        ],
        *[
            "Loading CSV:  rows=1",
            "Loading CSV: a\nb rows=1",
            "Loading CSV: /a rows=5\n",
        ],
        *[
            "Inserted rows=5",
            "Inserted rows=12",
            f"Inserted rows={'9' * 19}",
            " Inserted rows=70",
        ],
        *[
            "staging_cnt=1, dw_cnt=9",
            "staging_cnt=4, dw_cnt=2",
            "staging_cnt=8,dw_cnt=80",
        ],
        *[
            None,
            "",
            "row 12 of 3\nmore",
            "row 7 of 45",
            "\nfirst line empty",
            "row ٣\r\n",
        ],
    ]
    rows = [
        {
            "run_id": f"RUN_{rng.randrange(150):08x}",
            "step_name": rng.choice(
                ["INGEST", "PIPELINE"] * 2 + ["LOAD", "VALIDATE", "ingest"]
            ),
            "status": rng.choice(["START", "SUCCESS", "FAIL"] * 3 + ["fail"]),
            "message": rng.choice(messages),
            "log_time": _random_timestamp(rng),
        }
        for _ in range(500)
    ]
    unresolved_failure = {
        **rows[0],
        "step_name": "INGEST",
        "status": "FAIL",
        "log_time": datetime.max,
    }
    return [*rows, *rows[:50], unresolved_failure]
