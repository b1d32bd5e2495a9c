"""End-to-end pipeline tests over delivered files, through the Python API and the CLI."""

from __future__ import annotations

import gzip
import re
import secrets
from collections import defaultdict
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from tests.support import (
    collect_by_key,
    collect_dicts,
    count_audit_events,
    make_raw_rows,
    overwrite_table,
    run_sql,
    sale,
    stop,
    read_stored_rows,
    write_delivery,
)
from tillhouse import cli
from tillhouse.errors import ValidationError
from tillhouse.jobs.ingest import ingest_file, create_loads
from tillhouse.jobs.retry import RetryPolicy
from tillhouse.jobs.run import report, process_deliveries
from tillhouse.jobs.transform import initialize_warehouse, transform_load
from tillhouse.queries import catalog, deliveries, deliveries_sql
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    CSV_FILES,
    FACT,
    LOG,
    RAW,
    STAGING,
    Load,
)


@pytest.fixture
def loads(tmp_path) -> list[Load]:
    """Return synthetic loads: two valid, each followed by one that fails at a different step."""
    paths = [
        write_delivery(
            tmp_path / "first.csv", [sale("a"), sale("b"), sale("b", total="1")]
        ),
        str(tmp_path / "absent.csv"),
        write_delivery(
            tmp_path / "second.csv", [sale("a", total="5", gender="Male"), sale("c")]
        ),
        write_delivery(tmp_path / "impossible.csv", [sale("d", time="25:00")]),
    ]
    return [
        Load(10 - day, path, datetime(2025, 1, day))
        for day, path in enumerate(paths, 1)
    ]


def test_multi_file_run_matches_running_each_step_manually(
    spark, warehouse, loads, tmp_path
):
    reference_warehouse = Warehouse(spark, tmp_path / "by hand")
    initialize_warehouse(reference_warehouse)
    reports = process_deliveries(warehouse, loads[::-1])
    for load, run in zip(loads, reports, strict=True):
        try:
            ingest_file(reference_warehouse, load.file_name, load.arrived_at)
            transform_load(reference_warehouse, load.arrived_at)
        except ValidationError as error:
            assert run.error in str(error)
        assert run.layers == report(reference_warehouse)
    outcomes = [run.outcome for run in reports]
    assert outcomes == ["loaded", "ingest_failed", "loaded", "transform_failed"]
    for table, key in ((RAW, "raw_id"), (STAGING, "invoice_id"), (FACT, "invoice_id")):
        assert collect_by_key(warehouse.read(table), key) == collect_by_key(
            reference_warehouse.read(table), key
        )
    assert count_audit_events(warehouse) == count_audit_events(reference_warehouse)


def test_interrupted_run_resumes_at_failed_step(warehouse, loads):
    valid_loads = loads[::2]
    with pytest.raises(InterruptedError):
        process_deliveries(
            warehouse, valid_loads, retry=RetryPolicy(retries=0), gates=[stop]
        )
    assert report(warehouse) == (2, 0, 0, 0)
    assert [run.layers for run in process_deliveries(warehouse, valid_loads)] == [
        (3, 2, 2, 22),
        (2, 2, 3, 27),
    ]
    assert count_audit_events(warehouse)["INGEST/SUCCESS"] == 2


def test_retries_transient_ingest_failure_and_enqueues_files_once(
    warehouse, loads, monkeypatch
):
    original_publish = Warehouse._publish
    call_counter = count()

    def fail_first_publish(self, draft):
        (stop if next(call_counter) == 0 else partial(original_publish, self))(draft)

    initialize_warehouse(warehouse)
    monkeypatch.setattr(Warehouse, "_publish", fail_first_publish)
    reports = process_deliveries(
        warehouse, loads[::2], retry=RetryPolicy(delay_seconds=0)
    )
    assert [run.layers for run in reports] == [(3, 2, 2, 22), (2, 2, 3, 27)]
    assert (
        count_audit_events(warehouse)["INGEST/SUCCESS"]
        == count_audit_events(warehouse)["PIPELINE/SUCCESS"]
        == 2
    )
    assert count_audit_events(warehouse)["INGEST/FAIL"] == 2


def test_run_applies_backlog_before_new_loads(warehouse, loads):
    overwrite_table(
        warehouse, BACKLOG_LOADS, [Load(1, "waiting", datetime(2024, 1, 1))._asdict()]
    )
    overwrite_table(
        warehouse, BACKLOG_RAW, make_raw_rows([sale("a", gender="first")], load_id=1)
    )
    reports = process_deliveries(
        warehouse, create_loads(warehouse, [loads[0].file_name])
    )
    assert [run.layers for run in reports] == [(1, 1, 1, 21), (3, 2, 2, 22)]
    assert collect_by_key(warehouse.read(FACT))["a"]["gender"] == "first"


def test_truncated_file_fails_without_affecting_other_loads(warehouse, loads, tmp_path):
    truncated_path = tmp_path / "cut.csv.gz"
    truncated_path.write_bytes(
        gzip.compress(Path(loads[0].file_name).read_bytes())[:-20]
    )
    reports = process_deliveries(
        warehouse,
        [loads[0], loads[1]._replace(file_name=str(truncated_path)), loads[2]],
    )
    assert [run.outcome for run in reports] == ["loaded", "ingest_failed", "loaded"]
    assert (
        count_audit_events(warehouse)["INGEST/FAIL"] == 1
        and report(warehouse).dw_cnt == 3
    )


def test_regenerates_run_ids_that_collide_with_new_or_logged_ids(
    warehouse, loads, monkeypatch
):
    overwrite_table(
        warehouse,
        LOG,
        [{"run_id": "RUN_00000001", "step_name": "INGEST", "status": "FAIL"}],
    )
    tokens = (f"{number // 2 % 6:08x}" for number in count())
    monkeypatch.setattr(secrets, "token_hex", lambda _: next(tokens))
    reports = process_deliveries(warehouse, loads[1:])
    run_ids = sorted(run_id for run in reports for run_id in run.run_ids)
    assert run_ids == [f"RUN_{number:08x}" for number in (0, 2, 3, 4, 5)]


def test_rejects_duplicate_load_ids(warehouse, loads):
    with pytest.raises(ValidationError, match="share a load id"):
        process_deliveries(
            warehouse, [loads[0], loads[2]._replace(load_id=loads[0].load_id)]
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_audit_trail_records_outcome_per_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    arrival_times = {
        row["file_id"]: row["arrived_at"]
        for row in read_stored_rows(data_dir, CSV_FILES)
    }
    audit_trails = defaultdict(dict)
    file_ids_by_run = defaultdict(set)
    for row in collect_dicts(deliveries.run_audit_trail(spark, data_dir)):
        event = f"{row['step_name']}/{row['status']}"
        assert event not in audit_trails[row["file_id"]] and row["message"]
        assert row["log_time"] == arrival_times[row["file_id"]]
        assert re.fullmatch("RUN_[0-9a-f]{8}", row["run_id"])
        message = re.sub("CSV: .+ rows", "CSV: <path> rows", row["message"])
        audit_trails[row["file_id"]][event] = (
            "<error>" if row["status"] == "FAIL" else message
        )
        file_ids_by_run[row["run_id"]].add(row["file_id"])
    assert all(len(file_ids) == 1 for file_ids in file_ids_by_run.values())
    runs = run_sql(data_dir, deliveries_sql.CSV_RUN_REPORTS).to_pylist()
    assert audit_trails == {run["file_id"]: expected_audit_trail(**run) for run in runs}


def expected_audit_trail(
    outcome: str, raw_cnt: int, staging_cnt: int, dw_cnt: int, **_
) -> dict:
    ingest_events = {
        "INGEST/START": f"Loading CSV: <path> rows={raw_cnt}",
        "INGEST/SUCCESS": f"Inserted rows={raw_cnt}",
    }
    transform_events = {
        "PIPELINE/START": "Transform + Load sales",
        "TRANSFORM/START": "Build staging",
        "TRANSFORM/SUCCESS": "Staging built",
        "LOAD/START": "Upsert to DW",
        "LOAD/SUCCESS": "Upsert done",
        "VALIDATE/START": "Check duplicates + counts",
        "VALIDATE/SUCCESS": f"staging_cnt={staging_cnt}, dw_cnt={dw_cnt}",
        "PIPELINE/SUCCESS": "ETL finished",
    }
    return {
        "ingest_failed": {"INGEST/FAIL": "<error>"},
        "transform_failed": ingest_events | {"PIPELINE/FAIL": "<error>"},
        "loaded": ingest_events | transform_events,
    }[outcome]


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args: object, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_cli_loads_reports_and_restores(command, loads, tmp_path):
    root, (first, missing, second, _) = tmp_path / "warehouse", [
        load.file_name for load in loads
    ]
    assert "holds no table" in command("report", root, status=1)
    assert "3 sound records" in command("preflight", first, missing, status=1)
    assert "raw_cnt=3" in command("ingest", root, first)
    command("repair", root, "--placeholders", "OFFLINE")
    assert "dw_cnt=2" in command("transform", root, "--at", "2025-01-01T02:00+02:00")
    assert "loaded raw_cnt=2 staging_cnt=2 dw_cnt=3" in command("run", root, second)
    assert "ingest_failed" in command("run", root, missing, status=1)
    assert "27.0000" in command("query", "post_run_report", root)
    command("restore", root, "2025-01-01")
    assert "dw_cnt=2 total_revenue=22.0000" in command("report", root)


def test_cli_resumes_stream_without_reprocessing_loads(command, awkward_dir, warehouse):
    landing_path = f"{awkward_dir}/backlog_raw.parquet"
    listing_path = f"{awkward_dir}/backlog_loads.parquet"
    for _ in range(2):
        command(
            "stream", warehouse.root, "loads", landing_path, "--listing", listing_path
        )
        assert count_audit_events(warehouse)["PIPELINE/SUCCESS"] == 10
    with pytest.raises(SystemExit, match="--listing"):
        command("stream", warehouse.root, "loads", landing_path)


def test_cli_and_docs_list_every_query_with_description(command):
    lines = command("queries").splitlines()
    assert [line.split()[0] for line in lines] == [*catalog()]
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert all(
        "| `{}` | {} |".format(*line.split(maxsplit=1)) in docs for line in lines
    )
