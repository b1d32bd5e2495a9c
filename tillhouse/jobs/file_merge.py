"""Copy-on-write upserts that rewrite only the affected files of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import Size, filter_by_keys
from tillhouse.operators.merge import upsert
from tillhouse.sources.files import group_files_by_path, plain_path
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import Table


def upsert_files(
    txn: Draft,
    table: Table,
    batch_df: DataFrame,
    batch_size: Size,
    key: str,
    update_columns: Sequence[str],
) -> None:
    """Upsert a materialized batch, no larger than `batch_size`, into `table` in the transaction.

    Scans the table's key column for files that contain a batch key, then rewrites those files to
    a new directory along with the inserted rows. The new snapshot references the other files in
    place, by directory when all files in that directory are unchanged.
    """
    target_df = txn.read(table)
    uris = target_df.inputFiles()
    all_files = affected_files = set(map(plain_path, uris))
    if len(all_files) > 1:
        key_files_df = target_df.select(key, col("_metadata.file_path").alias("uri"))
        matched_files_df = (
            filter_by_keys(key_files_df, batch_df, key, batch_size)
            .select("uri")
            .distinct()
        )
        affected_files = {plain_path(row.uri) for row in matched_files_df.collect()}
        if not affected_files <= all_files:
            raise RuntimeError(
                f"{table} was read from a file that it lacks: {min(affected_files - all_files)}"
            )

    unchanged_dirs = []
    unchanged_files = all_files - affected_files
    for directory, dir_uris in group_files_by_path(txn.folders(table), uris).items():
        if (
            dir_files := set(map(plain_path, dir_uris))
        ) and dir_files <= unchanged_files:
            unchanged_dirs.append(directory)
            unchanged_files -= dir_files
    affected_df = (
        target_df
        if affected_files == all_files
        else read_paths(txn.spark, sorted(affected_files), table.schema)
    )
    output_dir = txn.warehouse.write(
        table, upsert(affected_df, batch_df, key, update_columns, batch_size)
    )
    txn.point(table, [*unchanged_dirs, *sorted(unchanged_files), output_dir])
