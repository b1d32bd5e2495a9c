"""Test multi-load backfills and point-in-time restores across all fact table layouts."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import brute_force
from tests.support import (
    adopt,
    assert_same_table,
    collect_by_key,
    collect_dicts,
    get_physical_plan,
    make_dataframe,
    count_audit_events,
    make_raw_rows,
    overwrite_table,
    sale,
    stop,
    read_stored_rows,
)
from tillhouse.jobs import layouts, summary
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.merge import restore_fact
from tillhouse.jobs.transform import LOAD_QUARANTINE, apply_loads, transform_load
from tillhouse.plans.checks import compute_publish_metrics
from tillhouse.plans.merging import merge_invoices
from tillhouse.plans.revenue import daily_summary
from tillhouse.sources.warehouse import split_value
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    FACT,
    FAILED_LOADS,
    FAILED_RAW,
    RAW,
    Load,
)


@pytest.fixture
def waiting(warehouse, awkward_dir):
    adopt(warehouse, awkward_dir, BACKLOG_LOADS, BACKLOG_RAW, FACT)
    return warehouse


@pytest.fixture
def one_by_one(awkward_dir):
    def compute_expected_fact(as_of: datetime = datetime.max) -> dict:
        backlog_loads = read_stored_rows(awkward_dir, BACKLOG_LOADS)
        loads = [row for row in backlog_loads if row["arrived_at"] <= as_of]
        fact = read_stored_rows(awkward_dir, FACT)
        raw = read_stored_rows(awkward_dir, BACKLOG_RAW)
        return brute_force.backfill(fact, loads, raw)

    return compute_expected_fact


def load(warehouse, day: int, *sales) -> None:
    overwrite_table(warehouse, RAW, make_raw_rows(sales))
    transform_load(warehouse, datetime(2025, 1, day))


def test_backfill_results_match_sequential_loads(waiting, awkward_dir):
    fact = {row["invoice_id"]: row for row in read_stored_rows(awkward_dir, FACT)}
    raw = read_stored_rows(awkward_dir, BACKLOG_RAW)
    for outcome in backfill(waiting):
        verdict, staged = brute_force.stage_batch(
            r for r in raw if r["load_id"] == outcome.load.load_id
        )
        brute_force.merge(fact, staged, outcome.load.arrived_at)
        totals = (
            (len(fact), sum(row["total"] or 0 for row in fact.values()))
            if staged
            else None
        )
        assert (outcome.verdict, outcome.staging_cnt) == (verdict, len(staged))
        assert outcome.totals == totals
    assert collect_by_key(waiting.read(FACT)) == fact


def test_restart_after_failure_applies_and_logs_each_load_exactly_once(
    waiting, one_by_one
):
    merges = []

    def fail_on_second_merge(draft):
        merges.append(draft.number)
        if len(merges) == 2:
            stop(draft)

    with pytest.raises(InterruptedError):
        backfill(waiting, gates=[fail_on_second_merge], loads_per_merge=8)
    assert len(backfill(waiting, loads_per_merge=8)) == 22 - 8
    assert backfill(waiting) == []
    assert collect_by_key(waiting.read(FACT)) == one_by_one()
    assert count_audit_events(waiting)["PIPELINE/SUCCESS"] == 10


def test_quarantines_invalid_latest_rows_and_loads_valid_rows(warehouse):
    # Synthetic validation errors.
    sales = [
        sale("mended", time="25:00"),
        sale("mended"),
        sale("spoilt"),
        sale("spoilt", rating="100"),
        sale("wide", branch="AB"),
        sale("x" * 50 + " "),
    ]
    overwrite_table(warehouse, BACKLOG_RAW, make_raw_rows(sales, load_id=7))
    overwrite_table(
        warehouse,
        BACKLOG_LOADS,
        [{"load_id": 7, "file_name": "f", "arrived_at": datetime.min}],
    )
    backfill(warehouse, quarantine=True)
    assert [*collect_by_key(warehouse.read(FACT))] == ["mended"]
    assert collect_dicts(warehouse.read(LOAD_QUARANTINE).orderBy("raw_id")) == [
        {"load_id": 7, "raw_id": raw_id, "reason": reason, **sales[raw_id - 1]}
        for raw_id, reason in [
            (4, "impossible_value"),
            (5, "too_wide"),
            (6, "too_wide"),
        ]
    ]


def test_quarantine_mode_retries_failed_loads_and_retains_orphan_rows(warehouse):
    # Synthetic loads: valid, partly invalid, fully invalid, and missing from BACKLOG_LOADS.
    sales = [
        [sale("a")],
        [sale("b"), sale("c", time="25:00")],
        [sale("d", total="")],
        [sale("e")],
    ]
    rows = [
        row
        for load_id, load_sales in enumerate(sales)
        for row in make_raw_rows(load_sales, load_id=load_id)
    ]
    overwrite_table(warehouse, BACKLOG_RAW, rows)
    overwrite_table(
        warehouse,
        BACKLOG_LOADS,
        [Load(n, "f", datetime(2025, 1, 1))._asdict() for n in range(3)],
    )
    assert len(backfill(warehouse)) == 3 and backfill(warehouse) == []
    retried = backfill(warehouse, quarantine=True)
    assert [outcome.verdict for outcome in retried] == ["pass", "no_valid_rows"]
    assert backfill(warehouse, quarantine=True) == []
    assert collect_by_key(warehouse.read(FACT)).keys() == {"a", "b"}
    assert [*collect_by_key(warehouse.read(FAILED_LOADS), "load_id")] == [2]
    assert (
        collect_dicts(warehouse.read(FAILED_RAW))
        + collect_dicts(warehouse.read(BACKLOG_RAW))
        == rows[3:]
    )


@pytest.mark.parametrize(
    "layout", [layouts.Plain(), layouts.Monthly(), layouts.Bucketed(3)], ids=str
)
def test_merges_and_restores_keep_fact_and_summary_consistent(
    waiting, one_by_one, layout
):
    def assert_state_as_of(as_of: datetime) -> None:
        fact = waiting.read(FACT)
        assert collect_by_key(fact) == one_by_one(as_of)
        assert_same_table(
            waiting.read(summary.DAILY_REVENUE), daily_summary(fact).toArrow()
        )
        assert layouts.get_layout(waiting.current()) == layout

    layouts.change_layout(waiting, layout)
    summary.store_daily_revenue(waiting)
    backfill(waiting, loads_per_merge=12)
    assert_state_as_of(datetime.max)
    for as_of in (datetime(2025, 8, 16), datetime(2025, 8, 2), datetime(2020, 1, 1)):
        restore_fact(waiting, as_of)
        assert_state_as_of(as_of)


def test_restore_keeps_older_load_applied_out_of_order(warehouse):
    load(warehouse, 1, sale("a", city="first"))
    load(warehouse, 9, sale("a", city="undone"), sale("b", gender="undone"), sale("c"))
    load(warehouse, 2, sale("b", gender="late"))
    restore_fact(warehouse, datetime(2025, 1, 2))
    fact = collect_by_key(warehouse.read(FACT))
    assert (fact.keys(), fact["a"]["city"], fact["b"]["gender"]) == (
        {"a", "b"},
        "first",
        "late",
    )


def test_merges_in_one_commit_can_be_rolled_back_individually(spark, warehouse):
    with warehouse.draft() as draft:
        for day in (1, 2, 3):
            raw = make_dataframe(
                spark, BACKLOG_RAW, make_raw_rows([sale(f"day {day}")], load_id=day)
            )
            apply_loads(draft, [Load(day, "made up", datetime(2025, 1, day))], raw)
    restore_fact(warehouse, datetime(2025, 1, 2))
    assert collect_by_key(warehouse.read(FACT)).keys() == {"day 1", "day 2"}


def test_restore_to_timestamp_between_merges_writes_no_data(warehouse):
    load(warehouse, 1, sale("a"))
    initial_dirs = warehouse.current().folders(FACT)
    load(warehouse, 3, sale("b"))
    latest_version = warehouse.current().number
    restore_fact(warehouse, datetime(2025, 1, 3))
    assert warehouse.current().number == latest_version
    restore_fact(warehouse, datetime(2025, 1, 2))
    assert warehouse.current().folders(FACT) == initial_dirs


@pytest.mark.usefixtures("either_join")
def test_monthly_merge_rewrites_only_affected_partitions(warehouse):
    layouts.change_layout(warehouse, layouts.Monthly())
    load(
        warehouse,
        1,
        sale("january", date="1/5/2024"),
        sale("february", date="2/5/2024"),
    )
    before = set(warehouse.current().folders(FACT))
    load(warehouse, 2, sale("january", date="2/9/2024"), sale("march", date="3/1/2024"))
    after = set(warehouse.current().folders(FACT))
    assert {*map(split_value, after & before)} == {"2024-02-01"}
    assert {*map(split_value, after - before)} == {"2024-01-01", "2024-03-01"}
    assert len(collect_by_key(warehouse.read(FACT))) == 3


@pytest.mark.usefixtures("no_broadcast")
def test_bucketed_table_avoids_shuffle_and_keeps_one_file_per_bucket(waiting):
    layout = layouts.Bucketed(5)
    batch = waiting.read(FACT)
    layouts.change_layout(waiting, layout)
    backfill(waiting)
    fact = layout.read(waiting.current())
    assert len(fact.inputFiles()) == 5
    assert (
        get_physical_plan(merge_invoices(fact, batch)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    assert "hashpartitioning" not in get_physical_plan(compute_publish_metrics(fact))
    assert waiting.spark.catalog.listTables() == []
