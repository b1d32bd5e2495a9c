"""Tests for ingesting CSV files into the raw table. The malformed files are synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import random
import zipfile
from datetime import datetime

import pandas as pd
import pytest

from tests.support import (
    HEADER,
    collect_by_key,
    collect_dicts,
    make_dataframe,
    count_audit_events,
    make_raw_rows,
    sale,
    session_setting,
    work_done,
    write_delivery,
)
from tillhouse import invoice
from tillhouse.errors import ValidationError
from tillhouse.functions.text import MISSING_MARKERS
from tillhouse.jobs.ingest import check_files, ingest_file, ingest_files, create_loads
from tillhouse.plans.deliveries import preflight
from tillhouse.sources import csv_files, text_lines
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import CSV_FILES, CSV_LINES, LOG, RAW, STAGING

RECORD = ",".join(sale().values())
UNQUOTED_FIELDS = ["", "007", " a ", '24" tv', 'a""b', "\\", "#", "é", *MISSING_MARKERS]


def read_raw_rows(warehouse) -> list[dict]:
    return collect_dicts(warehouse.read(RAW).orderBy("raw_id"))


def generate_messy_csv(rng: random.Random) -> str:
    """Generate CSV text with embedded quotes and newlines, blank lines and short records."""

    def random_field() -> str:
        if rng.random() < 0.6:
            return rng.choice(UNQUOTED_FIELDS)
        tokens = rng.choices(
            ['""', ",", "\n", "\r\n", "\n\n", "x", " ", "NA"], k=rng.randrange(5)
        )
        return '"' + "".join(tokens) + '"'

    lines = [
        ",".join(random_field() for _ in range(rng.choice([17, 17, 16, 2])))
        for _ in range(300)
    ]
    lines += ["", " ", "\t "] * 10
    body = "".join(
        line + rng.choice(["\n", "\r\n"]) for line in rng.sample(lines, len(lines))
    )
    return f"\ufeff{HEADER}\r\n{body}{RECORD}"


@pytest.mark.parametrize("split_bytes", [97, 1000, 10**8])
def test_rows_and_order_match_pandas_at_any_split_size(
    spark, warehouse, tmp_path, split_bytes
):
    path = tmp_path / "tangled.csv"
    path.write_bytes(generate_messy_csv(random.Random(split_bytes)).encode())
    expected = (
        pd.read_csv(path, dtype=str).fillna("").set_axis(invoice.RAW_COLUMNS, axis=1)
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        ingest_file(warehouse, path)
    assert read_raw_rows(warehouse) == make_raw_rows(expected.to_dict("records"))


@pytest.mark.usefixtures("no_broadcast")
def test_reads_field_spanning_multiple_splits(spark, warehouse, tmp_path):
    sales = [sale("I-1", city="long\n\n" * 200), sale("I-2")]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "64"):
        ingest_file(warehouse, write_delivery(tmp_path / "long.csv", sales))
    assert read_raw_rows(warehouse) == make_raw_rows(sales)


def test_selects_columns_by_name_and_keeps_first_duplicate_column(warehouse, tmp_path):
    path = tmp_path / "reordered.csv"
    header = ",".join(invoice.HEADERS[::-1])
    record = ",".join(RECORD.split(",")[::-1])
    path.write_text(f"Note,{header},Total\nhello,{record},99\n")
    ingest_file(warehouse, path)
    assert read_raw_rows(warehouse) == make_raw_rows([sale()])


def test_valid_file_overwrites_raw_and_logs_row_count(warehouse, tmp_path):
    ingest_file(warehouse, write_delivery(tmp_path / "old.csv", [sale("old")]))
    path = write_delivery(tmp_path / "new.csv", [sale(), sale()])
    ingested_at = datetime(2025, 3, 9, 2, 30)
    result = ingest_file(warehouse, path, ingested_at)
    assert read_raw_rows(warehouse) == make_raw_rows([sale(), sale()])
    assert [
        tuple(row.values())
        for row in collect_dicts(warehouse.read(LOG))
        if row["log_time"] == ingested_at
    ] == [
        (result.run_id, "INGEST", "START", f"Loading CSV: {path} rows=2", ingested_at),
        (result.run_id, "INGEST", "SUCCESS", "Inserted rows=2", ingested_at),
    ]


def test_header_only_file_truncates_raw(warehouse, tmp_path):
    ingest_file(warehouse, write_delivery(tmp_path / "old.csv", [sale()]))
    assert (
        ingest_file(warehouse, write_delivery(tmp_path / "none.csv", [])).raw_cnt == 0
    )
    assert read_raw_rows(warehouse) == []


BROKEN_FILES = {
    "no file at": None,
    "no header": b"",
    "has no header": f" \n{HEADER}\n{RECORD}\n".encode(),
    "lacks these columns: City$": f"{HEADER.replace('City', 'city')}\n{RECORD}\n".encode(),
    "1 records have more fields": f"{HEADER}\n{RECORD}\n{RECORD},\n".encode(),
    "leave a quote open": f'{HEADER}\n"{RECORD}\n{RECORD}\n'.encode(),
    "not UTF-8": f"{HEADER}\n{RECORD}é\n".encode("latin-1"),
}


@pytest.mark.parametrize("complaint", BROKEN_FILES)
def test_invalid_file_leaves_raw_unchanged_and_logs_one_failure(
    warehouse, tmp_path, complaint
):
    ingest_file(warehouse, write_delivery(tmp_path / "old.csv", [sale()]))
    path = tmp_path / "broken.csv"
    if BROKEN_FILES[complaint] is not None:
        path.write_bytes(BROKEN_FILES[complaint])
    with pytest.raises(ValidationError, match=complaint):
        ingest_file(warehouse, path)
    assert read_raw_rows(warehouse) == make_raw_rows([sale()])
    assert count_audit_events(warehouse) == {
        "INGEST/START": 1,
        "INGEST/SUCCESS": 1,
        "INGEST/FAIL": 1,
    }


def test_failure_on_first_ingest_is_logged(warehouse, tmp_path):
    with pytest.raises(ValidationError):
        ingest_file(warehouse, tmp_path / "absent.csv")
    assert count_audit_events(warehouse) == {"INGEST/FAIL": 1}


@pytest.mark.parametrize("split_bytes", [2 * 10**6, 10**8])
def test_reads_large_quoted_field_at_any_split_size(
    spark, warehouse, tmp_path, split_bytes
):
    sales = [sale("I-1", city=("x" * 999 + "\n") * 13_000), sale("I-2")]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        ingest_file(warehouse, write_delivery(tmp_path / "huge.csv", sales))
    assert read_raw_rows(warehouse) == make_raw_rows(sales)


def test_plain_records_and_lines_after_unclosed_quote_are_not_shuffled(
    warehouse, tmp_path
):
    body = f"{RECORD}\n" * 5000
    (tmp_path / "sound.csv").write_text(f"{HEADER}\n{body}")
    (tmp_path / "open.csv").write_text(f'{HEADER}\n"{body}')
    (tmp_path / "open.csv.gz").write_bytes(gzip.compress(f'{HEADER}\n"{body}'.encode()))
    loads = create_loads(warehouse, sorted(tmp_path.glob("*.csv*")))
    with work_done(warehouse.spark) as metrics:
        *failed_results, valid_result = ingest_files(warehouse, loads)
    assert all("leave a quote open" in result.error for result in failed_results)
    assert valid_result.raw_cnt == 5000 and metrics["shuffled"] < 100


def zipped(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{index}.csv", member)
    return buffer.getvalue()


def test_handles_compression_and_line_endings_and_isolates_corrupt_files(
    warehouse, tmp_path
):
    lines = [f"\ufeff{HEADER}", RECORD.replace("North", '"a\rb\r\nc\n"'), "", RECORD]
    compressors = {
        "gz": gzip.compress,
        "zip": zipped,
        "xz": lzma.compress,
        "BZ2": bz2.compress,
    }
    valid_files = {
        f"{index}.{suffix}": compress(line_ending.join(lines).encode())
        for index, line_ending in enumerate(["\n", "\r\n", "\r"])
        for suffix, compress in (compressors | {"csv": bytes}).items()
    }
    corrupt_files = {
        f"cut.{suffix}": valid_files[f"0.{suffix}"][:-5] for suffix in compressors
    }
    corrupt_files |= {
        "two.zip": zipped(valid_files["0.csv"], b""),
        "none.zip": zipped(),
        "not.xz": b"text",
    }
    for name, content in (corrupt_files | valid_files).items():
        (tmp_path / name).write_bytes(content)
    loads = create_loads(
        warehouse, [tmp_path / name for name in corrupt_files | valid_files]
    )
    results = ingest_files(warehouse, loads)
    expected_errors = [csv_files.CORRUPT_FILE_MESSAGE] * len(corrupt_files) + [
        None
    ] * len(valid_files)
    assert [result.error for result in results] == expected_errors
    for release_number in range(len(corrupt_files) + 1, len(loads) + 1):
        rows = collect_dicts(warehouse.release(release_number).read(RAW))
        expected = make_raw_rows([sale(city="a\rb\r\nc\n"), sale()])
        assert sorted(rows, key=lambda row: row["raw_id"]) == expected


def test_reader_error_fails_only_the_affected_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_lines, "STREAMED_GZIP_BYTES", 0)
    compressed = gzip.compress(f"{HEADER}\r{RECORD}\r".encode())
    (tmp_path / "cut 1.csv.gz").write_bytes(compressed[:-20])
    (tmp_path / "whole.csv.gz").write_bytes(compressed)
    truncated, intact = check_files(spark, sorted(tmp_path.glob("*.gz")))
    assert "damaged" in truncated.error and (intact.error, intact.raw_cnt) == (None, 1)


def test_archived_file_checks_match_preflight_regardless_of_line_numbers(
    spark, tmp_path
):
    headers = enumerate([HEADER, " ", None])
    files = make_dataframe(
        spark, CSV_FILES, [{"file_id": n, "header_line": line} for n, line in headers]
    )
    lines = [
        {"file_id": file_id, "line_no": (index - 3) * 10**9, "line_text": text}
        for file_id in range(3)
        for index, text in enumerate([HEADER] + [RECORD] * 39)
    ]
    lines = make_dataframe(spark, CSV_LINES, lines)
    archive_dir = tmp_path / "archive"
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        csv_files.write_archived_files(files, lines, str(archive_dir))
    assert 3 < len([*archive_dir.glob("*/*.txt")]) <= 3 + 8
    results = check_files(
        spark, [csv_files.archived_file_path(archive_dir, n) for n in range(3)]
    )
    assert [result.raw_cnt for result in results] == [40, 0, 0]
    preflight_by_id = collect_by_key(preflight(files, lines), "file_id")
    assert [not result.error for result in results] == [
        preflight_by_id[n]["would_ingest"] for n in range(3)
    ]


def test_ingests_directory_as_one_delivery_in_natural_sort_order(warehouse, tmp_path):
    delivery_dir = tmp_path / "ö 100% [new]"
    delivery_dir.mkdir()
    write_delivery(delivery_dir / "part-10.csv", [sale("c")])
    write_delivery(delivery_dir / "part-9.csv", [sale("a"), sale("b")])
    (delivery_dir / "part-11.csv").touch()
    (delivery_dir / "part-12.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{RECORD}".encode())
    )
    ingest_file(warehouse, delivery_dir)
    assert read_raw_rows(warehouse) == make_raw_rows(
        [sale("a"), sale("b"), sale("c"), sale()]
    )


def test_publishes_one_release_per_file(warehouse, tmp_path):
    first = write_delivery(tmp_path / "1.csv", [sale("a")])
    second = write_delivery(tmp_path / "2.csv", [sale("b")])
    ingest_files(
        warehouse, create_loads(warehouse, [first, tmp_path / "absent", second, first])
    )
    ids_per_release = [
        [*collect_by_key(warehouse.release(n).read(RAW), "invoice_id_text")]
        for n in (1, 2, 3, 4)
    ]
    assert ids_per_release == [["a"], ["a"], ["b"], ["a"]]
