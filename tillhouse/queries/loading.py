"""Queries for each stage of loading a batch from the raw table into the fact table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse import invoice
from tillhouse.errors import ValidationError
from tillhouse.functions.amounts import sum_money
from tillhouse.functions.moments import timestamp_literal
from tillhouse.jobs import layouts, star, summary
from tillhouse.jobs.merge import merge_staging
from tillhouse.jobs.retry import RetryPolicy
from tillhouse.jobs.run import build_layer_report
from tillhouse.jobs.transform import (
    rebuild_staging,
    initialize_warehouse,
    transform_load,
)
from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.plans import checks, cleaning, merging, revenue
from tillhouse.queries.workspace import BATCH_TIME, create_scratch_warehouse
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.warehouse import Draft, Release
from tillhouse.tables import FACT, RAW, STAGING

logger = logging.getLogger(__name__)


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to typed columns; unparseable values become null."""
    return cleaning.cast_raw_rows(read_table(spark, data_dir, RAW))


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed raw rows that have an id and pass validation, without deduplicating."""
    raw_df = read_table(spark, data_dir, RAW)
    return cleaning.cast_raw_rows(raw_df.filter(invoice.has_id())).filter(
        invoice.is_valid()
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each invoice, unchanged."""
    return cleaning.get_latest_raw_rows(read_table(spark, data_dir, RAW))


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table from the raw batch; it is empty if the batch fails validation."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    warehouse.create(STAGING)
    with _suppress_rejection():
        rebuild_staging(warehouse)
    return warehouse.read(STAGING)


def upsert_fact(
    spark: SparkSession, data_dir: str, at: datetime = BATCH_TIME
) -> DataFrame:
    """Upsert the staged batch and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, FACT)
    merge_staging(warehouse, at)
    return warehouse.read(FACT)


def transform_load_fact(
    spark: SparkSession, data_dir: str, at: datetime = BATCH_TIME
) -> DataFrame:
    """Return the fact table after an audited transform of the raw batch; unchanged on failure."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FACT)
    with _suppress_rejection():
        transform_load(warehouse, at)
    return warehouse.read(FACT)


def first_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and revenue after loading the raw batch into a new warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    initialize_warehouse(warehouse)
    with _suppress_rejection():
        transform_load(warehouse, BATCH_TIME)
    return build_layer_report(warehouse.current())


def post_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current raw row count, fact row count and total revenue."""
    raw_df = read_table(spark, data_dir, RAW)
    fact_df = read_table(spark, data_dir, FACT)
    return revenue.layer_report(fact_df, raw=raw_df)


def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: summarize the fact table after an interrupted load, a retry and a rerun.

    The first attempt is interrupted between merging and publishing. Neither it nor the rerun may
    change an invoice. The table is repeatedly merged, validated and compared by id, so it is
    bucketed by id once to avoid a shuffle each time.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, FACT)
    row_cnt = warehouse.read(FACT).count() + warehouse.read(RAW).count()
    layouts.change_layout(warehouse, layouts.Bucketed.for_rows(spark, row_cnt))
    reports: list[DataFrame] = []

    def attempt_load() -> None:
        before = warehouse.current()
        at = BATCH_TIME + timedelta(minutes=len(reports))
        try:
            transform_load(warehouse, at, gates=[] if reports else [_interrupt_publish])
        finally:
            reports.append(
                _summarize_attempt(len(reports) + 1, at, before, warehouse.current())
            )

    while len(reports) < 3:
        with _suppress_rejection():
            RetryPolicy(delay_seconds=0).run(attempt_load)
    return reduce(DataFrame.unionByName, reports)


def upsert_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly fact partitions after a merge that rewrites only affected months."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, FACT)
    layouts.change_layout(warehouse, layouts.Monthly())
    merge_staging(warehouse, BATCH_TIME)
    return merging.summarize_months(
        warehouse.read(FACT), warehouse.read(layouts.MONTH_CHANGES)
    )


def upsert_bucketed_fact(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Return the fact table, bucketed by invoice id, after a merge that shuffles only the batch."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, FACT)
    buckets = buckets or get_shuffle_partitions(spark)
    layouts.change_layout(warehouse, layouts.Bucketed(buckets))
    merge_staging(warehouse, BATCH_TIME)
    return warehouse.read(FACT)


def build_star_schema(
    spark: SparkSession, data_dir: str, at: datetime = BATCH_TIME
) -> DataFrame:
    """Build a star schema, merge the staged batch, and return the facts with keys and labels."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, FACT)
    star.build_star(warehouse)
    star.merge_into_star(warehouse, at)
    return star.read_star(warehouse.current())


def check_publish_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the staging merge and report the counts it would log and whether it would pass."""
    fact_df = read_table(spark, data_dir, FACT)
    staging_df = read_table(spark, data_dir, STAGING)
    return checks.dry_run_merge(fact_df, staging_df)


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after a merge incrementally updates it for the staged invoices."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, FACT)
    summary.store_daily_revenue(warehouse)
    merge_staging(warehouse, BATCH_TIME)
    return warehouse.read(summary.DAILY_REVENUE)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action for each staged invoice and the columns it would change."""
    fact_df = read_table(spark, data_dir, FACT)
    staging_df = read_table(spark, data_dir, STAGING)
    return merging.build_change_feed(fact_df, staging_df)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that a merge would discard because their columns are insert-only."""
    fact_df = read_table(spark, data_dir, FACT)
    staging_df = read_table(spark, data_dir, STAGING)
    return merging.ignored_corrections(fact_df, staging_df)


@contextmanager
def _suppress_rejection() -> Iterator[None]:
    """Log and suppress `ValidationError` so queries can return the tables after a rejected run."""
    try:
        yield
    except ValidationError as error:
        logger.warning("The batch was rejected: %s", error)


def _interrupt_publish(draft: Draft) -> None:
    raise InterruptedError(f"stopped before publishing release {draft.number}")


def _summarize_attempt(
    attempt: int, at: datetime, before: Release, after: Release
) -> DataFrame:
    if after.folders(FACT) == before.folders(FACT):
        invoices_df = after.read(FACT).withColumn("is_changed", lit(False))
    else:
        old_df, new_df = (
            layouts.get_layout(snapshot).read(snapshot) for snapshot in (before, after)
        )
        invoices_df = merging.flag_changed_invoices(old_df, new_df)
    return invoices_df.agg(
        lit(attempt).alias("attempt"),
        count("*").alias("dw_cnt"),
        sum_money("total").alias("total_revenue"),
        count_if(col("loaded_at") == timestamp_literal(at)).alias("stamped_cnt"),
        count_if("is_changed").alias("changed_cnt"),
    )
