"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse import invoice
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import INPUT_TABLES, LOG, Table

HEADER = ",".join(invoice.HEADERS)

# A synthetic sale that passes every validation rule.
_SALE = "I-1,A,North,Member,Female,Food,10.00,2,1.0,21.0,1/5/2019,13:08,Cash,20.00,4.76,1.0,9.1"


def sale(
    invoice_id: str | None = "I-1", **changes: str | None
) -> dict[str, str | None]:
    """Build a valid raw sale record. `changes` overrides fields by their typed column names."""
    fields = dict(zip(invoice.COLUMNS, _SALE.split(","), strict=True))
    fields |= {"invoice_id": invoice_id, **changes}
    return dict(zip(invoice.RAW_COLUMNS, fields.values(), strict=True))


def make_raw_rows(sales: Iterable[Mapping], **constants: object) -> list[dict]:
    """Convert sales to raw rows, with `raw_id` starting at 1."""
    return [
        {**constants, "raw_id": raw_id, **row} for raw_id, row in enumerate(sales, 1)
    ]


def write_delivery(path: Path, sales: Iterable[Mapping]) -> str:
    """Write the sales as a CSV file, and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([invoice.HEADERS, *[row.values() for row in sales]])
    return str(path)


def overwrite_table(
    warehouse: Warehouse, table: Table, rows: Sequence[Mapping]
) -> None:
    """Overwrite a warehouse table with the given rows."""
    with warehouse.draft() as draft:
        draft.replace(table, make_dataframe(warehouse.spark, table, rows))


def adopt(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Initialise a warehouse from the given tables' Parquet files in `data_dir`."""
    warehouse.adopt({table: [f"{data_dir}/{table.name}.parquet"] for table in tables})


def count_audit_events(warehouse: Warehouse) -> Counter:
    """Count audit log rows by 'STEP/STATUS'."""
    return Counter(
        f"{row['step_name']}/{row['status']}"
        for row in collect_dicts(warehouse.read(LOG))
    )


def stop(draft: object) -> None:
    """Simulate a job failure when used as a pre-publish check."""
    raise InterruptedError("stopped by the test")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no nested loop joins or Cartesian products."""
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(df))


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the table's schema. Missing columns are null."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE t ({table.schema.replace('timestamp_ntz', 'timestamp')})"
    )
    return pa.Table.from_pylist(
        list(rows), connection.table("t").to_arrow_table().schema
    )


def write_parquet(path: Path, table: Table, rows: Sequence[Mapping]) -> str:
    """Write the rows as one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    """Read a table's rows from `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "invoice_id") -> dict:
    """Collect all rows as dictionaries indexed by `key`, which must be unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(sql).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows (in any order), with doubles to nine decimals."""

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(
            tuple(
                round(value + 1e-13, 9) if isinstance(value, float) else value
                for value in row
            )
            for row in zip(*table.to_pydict().values(), strict=True)
        )

    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    surplus = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not (
        surplus or missing
    ), f"surplus: {[*surplus][:3]}, missing: {[*missing][:3]}"


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's metrics, populated on exit: `jobs` run, records `read` and `shuffled`."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
