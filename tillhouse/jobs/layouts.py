"""Storage layouts for the fact table, which determine the cost of a merge.

- `Plain` needs no setup. A merge rewrites the files that contain any of the batch's invoices.
- `Monthly` rewrites only the affected month partitions. It suits corrections to recent sales.
- `Bucketed` avoids shuffling the table for merges and key validation. It suits large batches.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillhouse.functions.moments import month_start
from tillhouse.jobs.file_merge import upsert_files
from tillhouse.operators.joins import Size, get_shuffle_partitions
from tillhouse.plans.merging import REFRESHED_COLUMNS, merge_invoices, month_changes
from tillhouse.sources.bucketed import read_bucketed, write_bucketed
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.warehouse import Draft, Release, Warehouse, split_value
from tillhouse.tables import FACT, Table

# Insert and update counts per month partition from the last merge.
MONTH_CHANGES = Table(
    "etl", "month_changes", "sale_month date, inserted_cnt bigint, updated_cnt bigint"
)

# Each month is salted across this many partitions. Rebalancing splits large ones further.
_SALTS_PER_MONTH = 4

# Small enough for one task to sort comfortably in memory.
_ROWS_PER_BUCKET = 500_000

_LAYOUT_METADATA_KEY = f"{FACT}.layout"


@dataclass(frozen=True)
class Plain:
    """Unpartitioned, unordered files. Rewriting the table compacts small files."""

    def read(self, snapshot: Release) -> DataFrame:
        """Read the fact table, exposing any available layout information to Spark."""
        return snapshot.read(FACT)

    def store(self, txn: Draft, fact_df: DataFrame) -> None:
        """Overwrite the fact table with the given rows."""
        txn.replace(FACT, fact_df)

    def merge(self, txn: Draft, batch_df: DataFrame, size: Size) -> None:
        """Upsert a batch into the fact table. `size` is an upper bound on the batch size."""
        upsert_files(txn, FACT, batch_df, size, "invoice_id", REFRESHED_COLUMNS)

    def batch_buckets(self, spark: SparkSession) -> int | None:
        """Return the bucket count for a batch just shuffled by id, or None if bucketing won't help."""
        return None


@dataclass(frozen=True)
class Monthly(Plain):
    """One partition per sale month, plus one for invoices without a date.

    An existing invoice keeps its stored date, so batch dates cannot be used to prune partitions.
    A merge scans ids and dates in all months, and reads other columns only in those it rewrites.
    """

    def store(self, txn: Draft, fact_df: DataFrame) -> None:
        txn.point(FACT, self._write(txn, fact_df))

    def merge(self, txn: Draft, batch_df: DataFrame, size: Size) -> None:
        changes_df = txn.replace(MONTH_CHANGES, month_changes(self.read(txn), batch_df))
        affected_months = {
            name
            for (name,) in changes_df.select(self._folder_name("sale_month")).collect()
        }
        affected_folders = [
            folder
            for folder in txn.folders(FACT)
            if split_value(folder) in affected_months
        ]
        unchanged_folders = [
            folder
            for folder in txn.folders(FACT)
            if split_value(folder) not in affected_months
        ]
        existing_df = read_paths(txn.spark, affected_folders, FACT.schema)
        merged_df = merge_invoices(existing_df, batch_df, size)
        txn.point(FACT, [*unchanged_folders, *self._write(txn, merged_df)])

    def _write(self, txn: Draft, fact_df: DataFrame) -> list[str]:
        salt = pmod(xxhash64("invoice_id"), lit(_SALTS_PER_MONTH))
        salted_df = fact_df.withColumns(
            {"sale_month": self._folder_name("date"), "salt": salt}
        )
        rebalanced_df = salted_df.hint("rebalance", "sale_month", "salt").drop("salt")
        return [*txn.warehouse.write_split(FACT, rebalanced_df, "sale_month").values()]

    @staticmethod
    def _folder_name(date_column: str) -> Column:
        return coalesce(month_start(date_column).cast("string"), lit("undated"))


@dataclass(frozen=True)
class Bucketed(Plain):
    """Bucketed by invoice id, one file per bucket. Aim for buckets of a few hundred megabytes."""

    buckets: int

    @classmethod
    def for_rows(cls, spark: SparkSession, row_cnt: int) -> Bucketed:
        """Choose enough buckets for `row_cnt` rows and all cores, aligned with shuffle partitions."""
        min_buckets = max(
            math.ceil(row_cnt / _ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        return next(
            layout
            for layout in map(cls, count(min_buckets))
            if layout.batch_buckets(spark)
        )

    def read(self, snapshot: Release) -> DataFrame:
        (folder,) = snapshot.folders(FACT)
        return read_bucketed(
            snapshot.spark, folder, FACT.schema, "invoice_id", self.buckets
        )

    def store(self, txn: Draft, fact_df: DataFrame) -> None:
        self._write(txn, fact_df.repartition(self.buckets, "invoice_id"))

    def merge(self, txn: Draft, batch_df: DataFrame, size: Size) -> None:
        # The batch is pre-bucketed or shuffled to match, so each task merges and writes one bucket.
        self._write(txn, merge_invoices(self.read(txn), batch_df))

    def batch_buckets(self, spark: SparkSession) -> int | None:
        # Unless one count divides the other, each task would write a small file to many buckets.
        smaller, larger = sorted([self.buckets, get_shuffle_partitions(spark)])
        return self.buckets if larger % smaller == 0 else None

    def _write(self, txn: Draft, fact_df: DataFrame) -> None:
        folder = txn.warehouse.new_folder(FACT)
        write_bucketed(fact_df, folder, "invoice_id", self.buckets)
        txn.point(FACT, [folder])


Layout = Plain | Monthly | Bucketed

_LAYOUTS_BY_NAME = {
    layout_cls.__name__: layout_cls for layout_cls in (Plain, Monthly, Bucketed)
}


def get_layout(snapshot: Release) -> Layout:
    """Return the layout of the snapshot's fact table."""
    layout_name, settings = snapshot.notes.get(_LAYOUT_METADATA_KEY, ("Plain", {}))
    return _LAYOUTS_BY_NAME[layout_name](**settings)


def record_layout(txn: Draft, layout: Layout) -> None:
    """Record the fact table's layout in the transaction metadata."""
    txn.notes[_LAYOUT_METADATA_KEY] = [type(layout).__name__, asdict(layout)]


def change_layout(warehouse: Warehouse, layout: Layout) -> None:
    """Rewrite the fact table in the given layout. Subsequent merges preserve it."""
    with warehouse.draft() as txn:
        layout.store(txn, txn.read_or_empty(FACT))
        record_layout(txn, layout)
