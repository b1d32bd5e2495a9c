"""Tests for repairing raw rows. The malformed values are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import (
    collect_by_key,
    collect_dicts,
    make_dataframe,
    make_raw_rows,
    overwrite_table,
    sale,
    read_stored_rows,
)
from tillhouse import invoice
from tillhouse.jobs.run import report
from tillhouse.jobs.screening import QUARANTINED_PLACEHOLDER_ROWS, repair_raw
from tillhouse.jobs.transform import transform_load
from tillhouse.plans.repair import repair_rows, rekey_placeholders
from tillhouse.queries.raw_quality import recoverable_invoices, repair_raw_batch
from tillhouse.tables import RAW

(PLACEHOLDER,) = invoice.PLACEHOLDER_IDS
REPAIRED_VALUES = {
    "total": {
        " 1.5\n": "1.5",
        "$4.20": "4.20",
        "+5.": "5",
        "4,78": "4.78",
        "1,000.5": "1000.5",
    },
    "quantity": {"2.0": "2", " 1": "1"},
    "date": {
        "2025-7-4": "7/4/2025",
        "14.07.2025": "07/14/2025",
        "7.14.2025": "7/14/2025",
        "04.04.2025": "04/04/2025",
        "1/2/2024 00:00": "1/2/2024",
    },
    "time": {"9:05": "09:05", "14:55:00": "14:55"},
    "payment": {"E-wallet": "Ewallet", "\u00a0CREDIT CARD\t": "Credit card"},
}
UNCHANGED_VALUES = {
    "total": ["1,000", "-1.5", "1e2", "$1000000", "007", "", None],
    "quantity": ["2.5", "-1", "two", "1.000"],
    "date": ["8/9/25", "03.04.2025", "30.02.2025", "1/2/2024 13:00", "2025-07-04"],
    "time": ["1:30 PM", "14:55:30", "25:00"],
    "payment": ["Voucher", " Cash ", "", None],
}


@pytest.mark.parametrize("name", REPAIRED_VALUES)
def test_repairs_only_unambiguous_values(spark, name):
    raw_values = [*REPAIRED_VALUES[name], *UNCHANGED_VALUES[name]]
    raw_df = make_dataframe(
        spark, RAW, make_raw_rows(sale(**{name: text}) for text in raw_values)
    )
    expected = [
        sale(**{name: text}) | {"mended_columns": name}
        for text in REPAIRED_VALUES[name].values()
    ]
    expected += [
        sale(**{name: text}) | {"mended_columns": ""} for text in UNCHANGED_VALUES[name]
    ]
    assert collect_by_key(repair_rows(raw_df), "raw_id") == {
        row["raw_id"]: row for row in make_raw_rows(expected)
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_repair_adds_exactly_the_recoverable_invoices_and_placeholder_sales(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    raw_rows = read_stored_rows(data_dir, RAW)
    placeholder_ids = ["HOT", *invoice.PLACEHOLDER_IDS]
    repaired = collect_by_key(
        repair_raw_batch(spark, data_dir, placeholder_ids), "raw_id"
    )
    assert len(repaired) == len(raw_rows)
    replaced_ids = set()
    payloads_by_id = defaultdict(set)
    for row in raw_rows:
        new_id, *payload = [
            repaired[row["raw_id"]][name] or "" for name in invoice.RAW_COLUMNS
        ]
        if new_id != (row["invoice_id_text"] or ""):
            replaced_ids.add(row["invoice_id_text"])
            payloads_by_id[new_id].add(tuple(payload))
    assert replaced_ids <= {"HOT", "INV-0000-000000"} and bool(replaced_ids) == bool(
        raw_rows
    )
    assert (
        len(set().union(*payloads_by_id.values()))
        == sum(map(len, payloads_by_id.values()))
        == len(payloads_by_id)
    )

    ids_before, ids_after = (
        {row["invoice_id"] for row in brute_force.stage_batch(rows)[1]}
        for rows in (raw_rows, repaired.values())
    )
    recoverable_ids = {
        key[:50] for key in collect_by_key(recoverable_invoices(spark, data_dir))
    }
    assert (
        ids_after - payloads_by_id.keys()
        == (ids_before | recoverable_ids) - replaced_ids
    )
    assert not ids_before & recoverable_ids


def test_loading_placeholder_sales_is_idempotent(warehouse):
    sales = [sale(PLACEHOLDER, total=str(n)) for n in range(1, 31)]
    for batch in (sales * 2, sales[::-1]):
        overwrite_table(warehouse, RAW, make_raw_rows(batch))
        repair_raw(warehouse)
        transform_load(warehouse)
        assert report(warehouse)[2:] == (30, 465)


@pytest.mark.parametrize(("offline_cnt", "other_cnt"), [(19, 1000), (100, 20_000)])
def test_rekeying_is_independent_of_batch_composition(spark, offline_cnt, other_cnt):
    sales = [sale(PLACEHOLDER, total=str(n)) for n in range(offline_cnt)]
    sales += [sale("often corrected", total=str(n)) for n in range(25)]
    sales += [sale(f"I-{n}") for n in range(other_cnt)]
    rekeyed_df = rekey_placeholders(make_dataframe(spark, RAW, make_raw_rows(sales)))
    ids = {row["invoice_id_text"] for row in collect_dicts(rekeyed_df)}
    assert len(ids) == offline_cnt + 1 + other_cnt and PLACEHOLDER not in ids


def test_quarantines_superseded_placeholder_sale_exceeding_column_width(warehouse):
    rows = make_raw_rows([sale(PLACEHOLDER, branch="AB"), sale(PLACEHOLDER)])
    overwrite_table(warehouse, RAW, rows)
    repair_raw(warehouse)
    assert transform_load(warehouse).staging_cnt == 1
    assert collect_dicts(warehouse.read(QUARANTINED_PLACEHOLDER_ROWS)) == [
        rows[0] | {"reason": "too_wide"}
    ]


def test_rekeys_only_configured_placeholders(warehouse):
    corrections = [sale("often corrected", total=str(n)) for n in range(30)]
    overwrite_table(
        warehouse,
        RAW,
        make_raw_rows([*corrections, sale("OFFLINE"), sale("OFFLINE", total="1")]),
    )
    repair_raw(warehouse, placeholders=["OFFLINE"])
    assert transform_load(warehouse).totals == (3, 29 + 21 + 1)


def test_repair_does_not_recover_row_that_would_fail_the_batch(warehouse):
    overwrite_table(
        warehouse,
        RAW,
        make_raw_rows([sale(), sale("wide", branch="AB", payment="cash")]),
    )
    repair_raw(warehouse)
    assert transform_load(warehouse).staging_cnt == 1
