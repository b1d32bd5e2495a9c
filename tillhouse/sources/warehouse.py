"""A warehouse of Parquet tables with atomic multi-table commits.

Jobs never write to a directory that is in use. They write new directories and then commit a
*snapshot*: a small manifest under `_releases` that lists each table's directories. Readers use
the latest snapshot, so they never see the output of a failed or interrupted job::

    <root>/dw/sales_fact/<id>/part-....parquet
    <root>/_releases/0000000007.json

If a merge replaced some of a directory's files, the manifest lists the remaining files instead.

A warehouse supports one writer at a time. Table data is never deleted; see `unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.errors import ConcurrentPublishError, TableNotFoundError
from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.scratch import temporary_results
from tillhouse.tables import Table

FOLDERS_PER_COMPACTION = 100


@dataclass
class Release:
    """A point-in-time view of the warehouse, with metadata shared between jobs in `notes`.

    A metadata key named `<table>.<topic>` describes that table's data, and is removed when
    `Warehouse.adopt` registers other data in its place.
    """

    warehouse: Warehouse
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the tables."""
        return self.warehouse.spark

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return str(table) in self.tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths (directories or individual files), oldest first."""
        return list(self.tables.get(str(table), []))

    def require(self, table: Table) -> None:
        """Raise `TableNotFoundError` if the table does not exist."""
        if not self.has(table):
            raise TableNotFoundError(f"{self.warehouse.root} holds no table {table}")

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot. Later commits do not affect the result."""
        self.require(table)
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_paths(self.spark, self.folders(table), table.schema)


class Draft(Release):
    """An uncommitted snapshot whose changes are visible only to the job that is writing it."""

    def __init__(self, base: Release):
        super().__init__(
            base.warehouse, base.number + 1, dict(base.tables), dict(base.notes)
        )
        self.base = base

    def snapshot(self) -> Release:
        """Return a snapshot of the transaction's current state, unaffected by later changes."""
        return Release(self.warehouse, self.number, dict(self.tables), dict(self.notes))

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist. Existing tables are left unchanged."""
        for table in tables:
            if not self.has(table):
                self.point(table, [])

    def point(self, table: Table, paths: Sequence[str]) -> None:
        """Set the table's data paths. The data must already be written."""
        self.tables[str(table)] = list(paths)

    def extend(self, table: Table, paths: Sequence[str]) -> None:
        """Add existing data paths to the table, creating the table if needed."""
        self.point(table, [*self.folders(table), *paths])

    def accrue(self, table: Table, folder: str) -> None:
        """Add a directory with tiered compaction, for tables with frequent small appends.

        Every `FOLDERS_PER_COMPACTION` directories in a tier are compacted into one in the next.
        This keeps manifests small while rewriting each row only a few times.
        """
        self.extend(table, [folder])
        count = self.notes[f"{table}.accrued"] = (
            self.notes.get(f"{table}.accrued", 0) + 1
        )
        while count % FOLDERS_PER_COMPACTION == 0:
            paths = self.folders(table)
            recent_df = read_paths(
                self.spark, paths[-FOLDERS_PER_COMPACTION:], table.schema
            )
            self.point(table, paths[:-FOLDERS_PER_COMPACTION])
            self.append(table, recent_df.hint("rebalance"))
            count //= FOLDERS_PER_COMPACTION

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        self.point(table, [self.warehouse.write(table, df)])
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df`, creating the table if needed, and return the new rows read from storage."""
        folder = self.warehouse.write(table, df)
        self.extend(table, [folder])
        return read_paths(self.spark, [folder], table.schema)


def split_value(folder: str) -> str:
    """Return the partition value of a directory written by `Warehouse.write_split`."""
    return folder.rpartition("=")[2]


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    if table.lookup_key is None:
        return df.write
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{table.lookup_key}": True,
        f"parquet.bloom.filter.fpp#{table.lookup_key}": 0.00001,
        f"parquet.bloom.filter.candidates.number#{table.lookup_key}": 10,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 * 1024 * 1024,
        "parquet.block.size": 16 * 1024 * 1024,
    }
    return df.write.options(**bloom_filter_options)


class Warehouse:
    """A set of tables under one root directory, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.qualify(str(root))
        latest_manifest = self.files.find_last(self.root, "_releases/[0-9]*.json")
        self._newest_seen = (
            int(PurePosixPath(latest_manifest).stem) if latest_manifest else 0
        )

    def current(self) -> Release:
        """Return the latest snapshot, or the empty version 0 if nothing has been committed."""
        version = self._newest_seen
        while self.files.exists(self._release_path(version + 1)):
            version += 1
        self._newest_seen = version
        return self.release(version)

    def release(self, version: int) -> Release:
        """Return the snapshot at the given version."""
        return self._load(self._release_path(version)) if version else Release(self)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.current().read(table)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a transaction and commit its changes atomically if the block exits without error."""
        base = self.current()
        txn = Draft(base)
        with temporary_results():
            yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            self._publish(txn)

    def write(self, table: Table, df: DataFrame) -> str:
        """Write `df` to a new directory and return its path, without adding it to the table."""
        folder = self.new_folder(table)
        _build_writer(table, df).parquet(folder)
        return folder

    def write_split(
        self, table: Table, df: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Like `write`, but partitioned. Return the paths keyed by partition value, as a string."""
        folder = self.new_folder(table)
        _build_writer(table, df).partitionBy(partition_col).parquet(folder)
        return {
            split_value(path): path
            for path in self.files.find(folder, f"{partition_col}=*")
        }

    def create(self, *tables: Table) -> None:
        """Create the tables and their namespaces if they do not exist. Existing rows are kept."""
        for namespace in {table.namespace for table in tables}:
            self.files.make_folder(f"{self.root}/{namespace}")
        with self.draft() as txn:
            txn.create(*tables)

    def adopt(self, sources: Mapping[Table, Sequence[str]]) -> None:
        """Register existing Parquet files or directories as tables. They are never modified."""
        with self.draft() as txn:
            for table, paths in sources.items():
                if missing_paths := [
                    path for path in paths if not self.files.exists(path)
                ]:
                    raise FileNotFoundError(f"no data at {missing_paths[0]}")
                txn.point(table, [self.files.qualify(path) for path in paths])
                for key in [key for key in txn.notes if key.startswith(f"{table}.")]:
                    del txn.notes[key]

    def unused_folders(self, kept_releases: int = 1) -> list[str]:
        """List directories unreferenced by the last `kept_releases` snapshots, for manual cleanup.

        For a partially referenced directory, list the files that merges have replaced. Call this
        only while no job is running, otherwise its uncommitted directories are listed too.
        """
        latest_version = self.current().number
        live_paths = {
            path
            for version in range(
                max(latest_version - kept_releases, 0) + 1, latest_version + 1
            )
            for paths in self.release(version).tables.values()
            for path in paths
        }
        live_folders = {
            "/".join(self.relative(path).split("/")[:3]) for path in live_paths
        }
        unused = []
        for folder in self.files.find(self.root, "[a-z]*/*/*"):
            if self.relative(folder) not in live_folders:
                unused.append(folder)
            elif folder not in live_paths:
                unused += [
                    f for f in self.files.find(folder, "part-*") if f not in live_paths
                ]
        return unused

    def new_folder(self, table: Table) -> str:
        """Return a unique path for a new data directory of the table."""
        return f"{self.root}/{table.namespace}/{table.name}/{uuid.uuid4().hex}"

    def relative(self, folder: str) -> str:
        """Strip the root from a path. Manifests use this form so the warehouse can be moved."""
        return folder.removeprefix(f"{self.root}/")

    def absolute(self, folder: str) -> str:
        """Resolve a manifest path against the root. This is the inverse of `relative`."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _release_path(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"

    def _load(self, path: str) -> Release:
        manifest = json.loads(self.files.read_text(path))
        tables = {
            name: [*map(self.absolute, paths)]
            for name, paths in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["notes"])

    def _publish(self, txn: Draft) -> None:
        tables = {
            name: [*map(self.relative, paths)] for name, paths in txn.tables.items()
        }
        manifest = {"number": txn.number, "tables": tables, "notes": txn.notes}
        try:
            self.files.create_text(
                self._release_path(txn.number), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"release {txn.number} of {self.root} exists"
            ) from error
