"""Test archiving old runs from the audit log. All runs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import collect_dicts, make_dataframe, stop
from tillhouse.jobs.archive import archive_log, read_full_log
from tillhouse.sources.warehouse import Warehouse, split_value
from tillhouse.tables import LOG, LOG_ARCHIVE

EVENTS = [("old", 1, 5)] * 2 + [
    ("long", 1, 31),
    ("long", 2, 1),
    ("edge", 1, 1),
    ("edge", 2, 9),
]


def count_by_run_and_month(warehouse) -> Counter:
    rows = collect_dicts(read_full_log(warehouse.current()))
    return Counter((row["run_id"], row["archive_month"]) for row in rows)


def test_archives_whole_runs_atomically_and_idempotently(spark, warehouse, monkeypatch):
    for run_id, month, day in EVENTS:
        with warehouse.draft() as draft:
            event = {"run_id": run_id, "log_time": datetime(2025, month, day)}
            draft.append(LOG, make_dataframe(spark, LOG, [event]))
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    cutoff = datetime(2025, 2, 9)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_publish", lambda _, draft: stop(draft))
        archive_log(warehouse, cutoff)
    assert count_by_run_and_month(warehouse) == {
        ("old", None): 2,
        ("long", None): 2,
        ("edge", None): 2,
    }

    for _ in range(2):
        archive_log(warehouse, cutoff)
        assert count_by_run_and_month(warehouse) == {
            ("old", january): 2,
            ("long", february): 2,
            ("edge", None): 2,
        }
        assert len(warehouse.read(LOG).inputFiles()) == 1

    archive_log(warehouse, datetime(2025, 3, 1))
    assert count_by_run_and_month(warehouse) == {
        ("old", january): 2,
        ("long", february): 2,
        ("edge", february): 2,
    }
    partition_dirs = warehouse.current().folders(LOG_ARCHIVE)
    assert list(map(split_value, partition_dirs)) == ["2025-01-01", "2025-02-01"]
