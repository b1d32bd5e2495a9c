"""Audit log retention: move completed runs to an archive partitioned by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from tillhouse.functions.moments import timestamp_literal, month_start
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Release, Warehouse, split_value
from tillhouse.tables import LOG, LOG_ARCHIVE

_LIVE = "live"


def archive_log(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move runs that ended before `cutoff` to the archive and compact the rest of the log.

    All rows of a run go to the month of its latest row. Each affected monthly partition is
    rewritten so that it remains a single directory. The archive and log are committed atomically,
    so an interruption cannot lose or duplicate rows.
    """
    with warehouse.draft() as txn:
        log_df = txn.read(LOG)
        ended_runs_df = materialize(
            log_df.groupBy("run_id")
            .agg(F.max("log_time").alias("ended_at"))
            .filter(col("ended_at") < timestamp_literal(cutoff))
            .select("run_id", month_start(to_date("ended_at")).alias("archive_month"))
        )
        month = coalesce(col("archive_month").cast("string"), lit(_LIVE))
        affected_months = {
            name for (name,) in ended_runs_df.select(month).distinct().collect()
        }
        partition_dirs = {split_value(path): path for path in txn.folders(LOG_ARCHIVE)}
        dirs_to_rewrite = [
            partition_dirs[name] for name in affected_months & partition_dirs.keys()
        ]
        combined_df = join_lookup(
            log_df, ended_runs_df, ["run_id"], "left"
        ).unionByName(read_paths(txn.spark, dirs_to_rewrite, LOG_ARCHIVE.schema))
        rebalanced_df = combined_df.withColumn("month", month).hint(
            "rebalance", "month"
        )
        partition_dirs |= warehouse.write_split(LOG_ARCHIVE, rebalanced_df, "month")
        txn.point(LOG, [partition_dirs.pop(_LIVE)] if _LIVE in partition_dirs else [])
        txn.point(
            LOG_ARCHIVE, [partition_dirs[name] for name in sorted(partition_dirs)]
        )


def read_full_log(snapshot: Release) -> DataFrame:
    """Return the union of the archive and the live log. `archive_month` is null for live rows."""
    archived_df = snapshot.read_or_empty(LOG_ARCHIVE)
    return archived_df.unionByName(snapshot.read(LOG), allowMissingColumns=True)
