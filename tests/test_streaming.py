"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    adopt,
    assert_same_table,
    collect_dicts,
    count_audit_events,
    run_sql,
    sale,
    read_stored_rows,
    work_done,
    write_parquet,
)
from tillhouse.queries import streams_sql
from tillhouse.sources.data_folder import table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import invoices, keyed, loading, monitoring
from tillhouse.streaming.keyed import KeyedTable
from tillhouse.streaming.runner import read_parquet_stream
from tillhouse.tables import (
    BACKLOG_LOADS,
    BACKLOG_RAW,
    CSV_FILES,
    CSV_LINES,
    FACT,
    LOG,
    RAW,
    Load,
    Table,
)

NOON = datetime(2025, 1, 1, 12)


@dataclass
class StreamHarness:
    """Writes batches to a landing directory and restarts the streaming query for each one."""

    warehouse: Warehouse
    folder: Path
    table: Table
    start: Callable
    deliveries: int = 0

    def land(self, rows: list[dict]) -> None:
        self.deliveries += 1
        temp_path = self.folder / f".{self.deliveries}.parquet"
        write_parquet(temp_path, self.table, rows)
        temp_path.rename(self.folder / f"{self.deliveries}.parquet")

    def run(self) -> None:
        stream_df = read_parquet_stream(self.warehouse.spark, self.table, self.folder)
        self.start(stream_df, self.warehouse).awaitTermination()

    def deliver(self, rows: list[dict]) -> None:
        self.land(rows)
        self.run()

    def deliver_with_stops(self, batches: list[list[dict]]) -> None:
        """Process three batches, restarting the query after each injected failure.

        The second batch fails just after publishing and the third just before.
        """
        original_publish = Warehouse._publish

        def fail_before_publish(warehouse, draft):
            raise InterruptedError

        def fail_after_publish(warehouse, draft):
            original_publish(warehouse, draft)
            raise InterruptedError

        self.deliver(batches[0])
        for rows, failing_publish in zip(
            batches[1:], (fail_after_publish, fail_before_publish), strict=True
        ):
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(Warehouse, "_publish", failing_publish)
                self.deliver(rows)
            self.run()

    def read(self, output: Table | KeyedTable):
        release = self.warehouse.current()
        return (
            output.read(release)
            if isinstance(output, KeyedTable)
            else release.read(output)
        )


@pytest.fixture
def feed(warehouse, tmp_path):
    return lambda table, start: StreamHarness(
        warehouse, tmp_path / "landing", table, start
    )


@pytest.mark.parametrize(
    ("statement", "table", "start", "output"),
    [
        (
            "STREAM_LATEST_INVOICE",
            RAW,
            invoices.track_latest_invoices,
            invoices.LATEST_INVOICES,
        ),
        (
            "STREAM_DAILY_REVENUE",
            RAW,
            invoices.track_daily_revenue,
            invoices.LIVE_REVENUE,
        ),
        (
            "STREAM_QUALITY_COUNTS",
            BACKLOG_RAW,
            invoices.track_load_quality,
            invoices.LOAD_QUALITY,
        ),
        (
            "STREAM_FAILURE_ALERTS",
            LOG,
            monitoring.watch_failures,
            monitoring.STEP_HOURS,
        ),
        (
            "STREAM_STALLED_INGESTS",
            LOG,
            monitoring.watch_ingests,
            monitoring.INGEST_STATES,
        ),
    ],
)
def test_out_of_order_input_matches_batch_result(
    feed, awkward_dir, statement, table, start, output
):
    stream = feed(table, start)
    rows = read_stored_rows(awkward_dir, table)
    stream.deliver_with_stops([rows[0::3], rows[1::3], rows[2::3]])
    assert_same_table(
        stream.read(output), run_sql(awkward_dir, getattr(streams_sql, statement))
    )


def test_csv_records_are_ingested_or_quarantined_exactly_once(spark, feed, awkward_dir):
    files_path = table_path(awkward_dir, CSV_FILES)
    lines = read_stored_rows(awkward_dir, CSV_LINES)
    stream = feed(
        CSV_LINES, lambda df, warehouse: loading.ingest_lines(df, files_path, warehouse)
    )
    stream.deliver_with_stops([lines[0::3], lines[1::3], lines[2::3]])
    accepted_df = stream.read(loading.RAW_LINES)
    quarantined = collect_dicts(stream.read(loading.LINE_QUARANTINE))
    assert_same_table(accepted_df, run_sql(awkward_dir, streams_sql.STREAM_CSV_INGEST))
    assert accepted_df.count() + len(quarantined) == sum(
        bool(row["line_text"].strip()) for row in lines
    )
    reasons = {row["reason"] for row in quarantined}
    assert reasons == {"unlisted_file", "missing_header", "too_many_fields"}


def test_loads_are_merged_and_logged_exactly_once(spark, warehouse, feed, awkward_dir):
    adopt(warehouse, awkward_dir, FACT)
    loads_path = table_path(awkward_dir, BACKLOG_LOADS)
    raw = read_stored_rows(awkward_dir, BACKLOG_RAW)
    arrivals = [
        Load(**row).arrival for row in read_stored_rows(awkward_dir, BACKLOG_LOADS)
    ]
    load_ids = [load_id for _, load_id in sorted(arrivals)]
    id_batches = [load_ids[:1], [*load_ids[1:12], 999], load_ids[12:]]
    stream = feed(
        BACKLOG_RAW,
        lambda df, warehouse: loading.merge_loads(df, loads_path, warehouse),
    )
    stream.deliver_with_stops(
        [[row for row in raw if row["load_id"] in ids] for ids in id_batches]
    )
    assert_same_table(
        stream.read(FACT), run_sql(awkward_dir, streams_sql.STREAM_UPSERT_FACT)
    )
    event_counts = count_audit_events(warehouse)
    assert (event_counts["PIPELINE/SUCCESS"], event_counts["PIPELINE/FAIL"]) == (10, 11)


def test_running_stream_reassigns_and_retracts_revenue(spark, warehouse, feed):
    stream = feed(RAW, None)
    stream.land([{"raw_id": 1, **sale(city="North")}])
    stream_df = read_parquet_stream(spark, RAW, stream.folder)
    query = invoices.track_daily_revenue(
        stream_df, warehouse, interval="50 milliseconds"
    )

    def send_and_get_revenue(raw_id: int, **overrides: str) -> dict:
        stream.land([{"raw_id": raw_id, **sale(**overrides)}])
        query.processAllAvailable()
        query.processAllAvailable()
        return {
            row["city"]: row["revenue"]
            for row in collect_dicts(stream.read(invoices.LIVE_REVENUE))
        }

    try:
        assert send_and_get_revenue(5, city="South", total="7") == {"South": 7}
        assert send_and_get_revenue(3, city="Too late") == {"South": 7}
        assert send_and_get_revenue(6, quantity="0") == {}
    finally:
        query.stop()


def test_alert_is_raised_once_per_hour(feed):
    def make_failure_rows(*run_numbers: int) -> list[dict]:
        row = {"step_name": "INGEST", "status": "FAIL", "log_time": NOON}
        return [{**row, "run_id": f"RUN_{number}"} for number in run_numbers]

    stream = feed(LOG, monitoring.watch_failures)
    for run_numbers, expected in [((1, 1, 2), []), ((2, 3), [3]), ((4,), [3])]:
        stream.deliver(make_failure_rows(*run_numbers))
        assert [
            row["failed_cnt"]
            for row in collect_dicts(stream.read(monitoring.RAISED_ALERTS))
        ] == expected
    assert [
        row["failed_cnt"] for row in collect_dicts(stream.read(monitoring.STEP_HOURS))
    ] == [4]


def test_late_arriving_publish_event_clears_stalled_ingest(feed):
    def make_success_rows(step: str, minutes: float) -> list[dict]:
        log_time = NOON + timedelta(minutes=minutes)
        return [
            {
                "run_id": step,
                "step_name": step,
                "status": "SUCCESS",
                "log_time": log_time,
            }
        ]

    stream = feed(LOG, monitoring.watch_ingests)
    stream.deliver(make_success_rows("INGEST", 0))
    for minutes, expected_delay in [(10.01, None), (10, 10), (4, 4), (-1, 4)]:
        stream.deliver(make_success_rows("PIPELINE", minutes))
        (state,) = collect_dicts(stream.read(monitoring.INGEST_STATES))
        assert state["published_at"] == (
            expected_delay and NOON + timedelta(minutes=expected_delay)
        )
        assert state["stalled"] is (expected_delay is None)


def test_keyed_table_compaction_removes_superseded_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "UPDATES_PER_REWRITE", 2)
    table = KeyedTable(Table("live", "counts", "key string, n int"), ("key",))
    for n, key in enumerate("abab"):
        with warehouse.draft() as draft:
            table.update(draft, spark.sql("SELECT ? AS key, ? AS n", args=[key, n]))
    release = warehouse.current()
    assert sorted(table.read(release).collect()) == [("a", 2), ("b", 3)]
    assert release.read(table.stored).count() == 3


def test_small_key_lookup_skips_files_without_matches(spark, warehouse):
    table = KeyedTable(Table("live", "digests", "key string"), ("key",))

    def make_keys(start: int, stop: int):
        return spark.range(start, stop, numPartitions=8).selectExpr(
            "md5(string(id)) AS key"
        )

    for start in (0, 8000, 16_000):
        with warehouse.draft() as draft:
            table.update(draft, make_keys(start, start + 8000))
    with work_done(spark) as metrics:
        assert (
            table.read_keys(warehouse.current(), make_keys(23_990, 24_010)).count()
            == 10
        )
    assert metrics["read"] < 2000
