"""Tests for loading a raw batch into the staging and fact tables. Invalid sales are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import brute_force
from tests.support import (
    adopt,
    collect_by_key,
    collect_dicts,
    count_audit_events,
    make_raw_rows,
    overwrite_table,
    sale,
    stop,
    read_stored_rows,
    work_done,
)
from tillhouse.errors import TableNotFoundError, ValidationError
from tillhouse.jobs.layouts import Bucketed, change_layout
from tillhouse.jobs.retry import RetryPolicy
from tillhouse.jobs.run import report
from tillhouse.jobs.transform import (
    rebuild_staging,
    initialize_warehouse,
    transform_load,
)
from tillhouse.operators.joins import get_broadcast_limit
from tillhouse.plans.cleaning import FAILURE_REASONS
from tillhouse.plans.run_log import run_outcomes
from tillhouse.queries.loading import restart_stopped_load
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.files import plain_path
from tillhouse.tables import FACT, LOG, RAW, STAGING

FIRST = datetime(2025, 1, 1)
SECOND = datetime(2025, 1, 2, 3, 4, 5, 678901)


def load(warehouse, sales, loaded_at=FIRST, **options):
    overwrite_table(warehouse, RAW, make_raw_rows(sales))
    return transform_load(warehouse, loaded_at, **options)


def test_deduplicates_to_latest_row_before_validation(warehouse):
    load(
        warehouse,
        [
            sale("plain"),
            sale("corrected", date="1/9/2019", total="5.25"),
            sale(
                "corrected",
                date="2019-01-07",
                branch=" b ",
                payment=" Ewallet ",
                time="9:05",
            ),
            sale("voided"),
            sale("voided", quantity="0"),
            sale(""),
            sale(
                "free", unit_price="0", total="0", branch="", gender="Male" + " " * 20
            ),
            sale("negative", unit_price="-3.00"),
            sale("lower case", payment="cash"),
            sale("odd date", date="2019/03/01"),
        ],
    )
    staged = collect_by_key(warehouse.read(STAGING))
    assert staged.keys() == {"plain", "corrected", "free"}
    corrected = [
        staged["corrected"][name] for name in ("date", "branch", "payment", "time")
    ]
    assert corrected == [date(2019, 1, 7), "B", "Ewallet", None]
    assert (staged["free"]["branch"], staged["free"]["gender"]) == (" ", "Male      ")
    assert report(warehouse) == (10, 3, 3, Decimal("42"))


@pytest.mark.usefixtures("either_join")
def test_upsert_updates_nine_columns_and_preserves_seven_including_nulls(warehouse):
    load(warehouse, [sale("known", gender=""), sale("untouched")])
    before = collect_by_key(warehouse.read(FACT))
    updated = {
        "branch": "C",
        "city": "East",
        "customer_type": "Normal",
        "product_line": "Home",
    }
    amounts = {"unit_price": "20", "quantity": "3", "total": "63", "payment": "Ewallet"}
    ignored = {
        "tax_5_percent": "3",
        "date": "6/1/2019",
        "time": "",
        "cogs": "60",
        "gross_income": "3",
    }
    correction = sale(
        "known", rating="", gross_margin_percentage="5", **updated | amounts | ignored
    )
    load(warehouse, [correction, sale("new")], SECOND)

    changes = {
        "unit_price": 20,
        "quantity": 3,
        "total": 63,
        "payment": "Ewallet",
        "rating": None,
    }
    assert collect_by_key(warehouse.read(FACT)) == {
        "known": before["known"] | updated | changes | {"loaded_at": SECOND},
        "untouched": before["untouched"],
        "new": before["untouched"] | {"invoice_id": "new", "loaded_at": SECOND},
    }
    assert report(warehouse) == (2, 2, 3, Decimal("105"))


def test_load_matches_brute_force_and_replay_only_updates_loaded_at(
    warehouse, awkward_dir
):
    adopt(warehouse, awkward_dir, RAW, FACT)
    verdict, staged = brute_force.stage_batch(read_stored_rows(awkward_dir, RAW))
    assert verdict == "pass"
    for loaded_at in (FIRST, SECOND):
        transform_load(warehouse, loaded_at)
        expected = {
            row["invoice_id"]: row for row in read_stored_rows(awkward_dir, FACT)
        }
        brute_force.merge(expected, staged, loaded_at)
        assert collect_by_key(warehouse.read(FACT)) == expected


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("buckets", [4, 16])
def test_bucketed_upsert_matches_on_truncated_invoice_ids(warehouse, buckets):
    ids = [str(number) * 50 for number in range(10)]
    overwrite_table(
        warehouse,
        FACT,
        [{"invoice_id": key, "quantity": 1} for key in [*ids, "untouched"]],
    )
    change_layout(warehouse, Bucketed(buckets))
    load(warehouse, [*[sale(f"{key}  ") for key in ids], sale("new")])
    quantities = {
        key: row["quantity"]
        for key, row in collect_by_key(warehouse.read(FACT)).items()
    }
    assert quantities == dict.fromkeys([*ids, "new"], 2) | {"untouched": 1}
    assert collect_by_key(warehouse.read(STAGING)).keys() == {*ids, "new"}


@pytest.mark.usefixtures("no_broadcast")
def test_restart_shuffles_fact_once_and_batch_once_per_attempt(spark, sample_dir):
    with work_done(spark) as metrics:
        attempts = restart_stopped_load(spark, sample_dir).collect()
    assert [row.changed_cnt > 0 for row in sorted(attempts)] == [False, True, False]
    fact_cnt, raw_cnt = (
        len(read_stored_rows(sample_dir, table)) for table in (FACT, RAW)
    )
    assert metrics["shuffled"] <= fact_cnt + 3 * raw_cnt


def test_successful_run_logs_eight_events_readable_by_run_outcomes(warehouse):
    load(warehouse, [sale("a")])
    result = load(warehouse, [sale("b")], SECOND)
    steps = ("PIPELINE", "TRANSFORM", "LOAD", "VALIDATE")
    events = [f"{step}/{status}" for step in steps for status in ("START", "SUCCESS")]
    assert count_audit_events(warehouse) == dict.fromkeys(events, 2)
    run = collect_by_key(run_outcomes(warehouse.read(LOG)), "run_id")[result.run_id]
    assert [*run.values()][1:] == ["transform", "succeeded", SECOND, None, 1, 2]


@pytest.mark.parametrize(
    ("verdict", "sales"),
    [
        ("impossible_value", [sale(date="2/30/2019")]),
        ("impossible_value", [sale(rating="100"), sale()]),
        ("too_wide", [sale(branch="AB")]),
        ("too_wide", [sale(gender="x" * 11)]),
        ("duplicate_key", [sale("x" * 50), sale("x" * 50 + " ")]),
        ("no_valid_rows", [sale(quantity="0")]),
        ("no_valid_rows", []),
    ],
)
def test_invalid_batch_leaves_tables_unchanged_and_logs_one_failure(
    warehouse, verdict, sales
):
    load(warehouse, [sale("old")])
    before = warehouse.current()
    events_before = count_audit_events(warehouse)
    with pytest.raises(ValidationError, match=FAILURE_REASONS[verdict]):
        load(warehouse, sales, SECOND)
    assert all(
        warehouse.current().folders(t) == before.folders(t) for t in (STAGING, FACT)
    )
    assert count_audit_events(warehouse) - events_before == {"PIPELINE/FAIL": 1}


def test_invalid_values_in_dropped_rows_do_not_fail_batch(warehouse):
    dropped = [
        sale("", time="25:00"),
        sale("void", branch="AB", total=""),
        sale(city="c" * 200),
    ]
    assert load(warehouse, [*dropped, sale()]).staging_cnt == 1


@pytest.mark.usefixtures("either_join")
def test_duplicate_id_in_merged_table_blocks_publish(warehouse):
    overwrite_table(warehouse, FACT, [{"invoice_id": "twice"}] * 2)
    with pytest.raises(ValidationError, match="repeats 1 invoice ids"):
        load(warehouse, [sale()])
    assert warehouse.read(FACT).count() == 2
    assert not warehouse.current().has(STAGING)


@pytest.mark.usefixtures("either_join")
def test_single_row_load_rewrites_one_file_and_validates_incrementally(
    warehouse, sample_dir
):
    with warehouse.draft() as draft:
        draft.replace(FACT, read_table(draft.spark, sample_dir, FACT).repartition(20))
    files_before = set(warehouse.read(FACT).inputFiles())
    load(warehouse, [sale("new")])
    assert files_before < set(warehouse.read(FACT).inputFiles())

    existing_id = read_stored_rows(sample_dir, FACT)[0]["invoice_id"]
    with work_done(warehouse.spark) as metrics:
        result = load(warehouse, [sale(existing_id, total="1")], SECOND)
    (replaced_file,) = files_before - set(warehouse.read(FACT).inputFiles())
    assert result.totals == report(warehouse)[2:]
    assert collect_by_key(warehouse.read(FACT))[existing_id]["total"] == 1
    assert plain_path(replaced_file) in warehouse.unused_folders()
    if get_broadcast_limit(warehouse.spark) > 0:
        assert metrics["shuffled"] < result.totals.dw_cnt / 10
        assert metrics["read"] < result.totals.dw_cnt / 3


def test_detects_duplicates_appended_without_validation(warehouse):
    load(warehouse, [sale("a")])
    with warehouse.draft() as draft:
        draft.append(FACT, draft.read(FACT))
    with pytest.raises(ValidationError, match="repeats 1 invoice ids"):
        load(warehouse, [sale("b")], SECOND)


def test_rebuild_staging_overwrites_table_unless_validation_fails(warehouse):
    overwrite_table(warehouse, RAW, make_raw_rows([sale("old")]))
    assert rebuild_staging(warehouse) == 1
    overwrite_table(warehouse, RAW, make_raw_rows([sale(total="1000000")]))
    with pytest.raises(ValidationError):
        rebuild_staging(warehouse)
    assert [*collect_by_key(warehouse.read(STAGING))] == ["old"]
    overwrite_table(warehouse, RAW, [])
    assert rebuild_staging(warehouse) == 0
    assert collect_dicts(warehouse.read(STAGING)) == []


def test_initialize_warehouse_is_idempotent(warehouse):
    with pytest.raises(TableNotFoundError):
        report(warehouse)
    initialize_warehouse(warehouse)
    assert report(warehouse) == (0, 0, 0, 0)
    load(warehouse, [sale()])
    initialize_warehouse(warehouse)
    assert report(warehouse) == (1, 1, 1, 21)


def test_retries_transient_errors_twice_but_not_validation_errors(warehouse):
    retry = RetryPolicy(delay_seconds=0)
    with pytest.raises(InterruptedError):
        retry.run(lambda: load(warehouse, [sale()], gates=[stop]))
    assert count_audit_events(warehouse) == {"PIPELINE/FAIL": 3}
    assert not warehouse.current().has(FACT)
    with pytest.raises(ValidationError):
        retry.run(lambda: load(warehouse, []))
    assert count_audit_events(warehouse) == {"PIPELINE/FAIL": 4}


def test_merge_is_not_visible_to_readers_until_published(warehouse):
    row_counts = []
    load(warehouse, [sale("a")])
    load(
        warehouse,
        [sale("b")],
        gates=[
            lambda draft: row_counts.extend(
                [draft.read(FACT).count(), warehouse.read(FACT).count()]
            )
        ],
    )
    assert row_counts == [2, 1]
