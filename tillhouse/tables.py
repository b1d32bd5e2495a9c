"""Table definitions shared by batch jobs. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from tillhouse.invoice import COLUMNS, FIELDS, RAW_COLUMNS


@dataclass(frozen=True)
class Table:
    """A warehouse table's namespace, name and Spark DDL schema.

    Files are written with a Bloom filter on `lookup_key`, so point lookups skip nearly all of them.
    """

    namespace: str
    name: str
    schema: str
    lookup_key: str | None = None

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"


class Load(NamedTuple):
    """A delivered batch of invoices. Its arrival time is used as the merge's batch timestamp."""

    load_id: int
    file_name: str
    arrived_at: datetime

    @property
    def arrival(self) -> tuple[datetime, int]:
        """The sort key that determines the order in which loads are applied."""
        return self.arrived_at, self.load_id


def typed_ddl(columns: Sequence[str]) -> str:
    """Return the Spark DDL for the given typed invoice columns."""
    column_types = {
        field.name: field.conversion.data_type.simpleString() for field in FIELDS
    }
    return ", ".join(f"{name} {column_types[name]}" for name in columns)


RAW_COLUMNS_DDL = ", ".join(f"{name} string" for name in RAW_COLUMNS)
TYPED_COLUMNS_DDL = typed_ddl(COLUMNS)

# The raw, staging and fact layers, and the audit log.
RAW = Table("raw", "sales_raw", f"raw_id bigint, {RAW_COLUMNS_DDL}")
STAGING = Table("etl", "sales_staging", TYPED_COLUMNS_DDL)
FACT = Table(
    "dw", "sales_fact", f"{TYPED_COLUMNS_DDL}, loaded_at timestamp_ntz", "invoice_id"
)
LOG = Table(
    "etl",
    "etl_log",
    "run_id string, step_name string, status string, message string, log_time timestamp_ntz",
)
LOG_ARCHIVE = Table("etl", "etl_log_archive", f"{LOG.schema}, archive_month date")

# Archived source files: one row per file with its header, and one row per CSV record.
CSV_FILES = Table(
    "raw",
    "csv_files",
    "file_id bigint, file_name string, arrived_at timestamp_ntz, header_line string",
)
CSV_LINES = Table(
    "raw", "csv_lines", "file_id bigint, line_no bigint, line_text string"
)

# Ingested loads waiting to be merged.
BACKLOG_LOADS = Table(
    "raw", "backlog_loads", "load_id bigint, file_name string, arrived_at timestamp_ntz"
)
BACKLOG_RAW = Table("raw", "backlog_raw", f"load_id bigint, {RAW.schema}")

# Loads that failed validation. `was_lenient` marks those that failed even with invalid invoices
# quarantined.
FAILED_LOADS = Table(
    "raw",
    "failed_loads",
    f"{BACKLOG_LOADS.schema}, verdict string, was_lenient boolean",
)
FAILED_RAW = Table("raw", "failed_raw", BACKLOG_RAW.schema)

INPUT_TABLES = (
    RAW,
    STAGING,
    FACT,
    LOG,
    CSV_FILES,
    CSV_LINES,
    BACKLOG_LOADS,
    BACKLOG_RAW,
)
