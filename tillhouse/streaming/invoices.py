"""Streaming aggregations over raw rows that may arrive out of order.

State is managed by Spark's built-in streaming aggregation. It partially aggregates each partition
before the shuffle, so a hot key shuffles only one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillhouse import invoice
from tillhouse.functions.amounts import sum_money
from tillhouse.functions.logic import first_true_name
from tillhouse.operators.incremental import update_summary
from tillhouse.plans import cleaning
from tillhouse.plans.revenue import DAILY_KEYS
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.keyed import KeyedTable
from tillhouse.streaming.runner import publish_stream
from tillhouse.tables import Table, typed_ddl


def _define_state_table(name: str, columns: tuple[str, ...]) -> KeyedTable:
    schema = f"invoice_id string, raw_id bigint, row_cnt bigint, {typed_ddl(columns)}"
    return KeyedTable(
        Table("live", name, f"{schema}, is_valid boolean"), ("invoice_id",)
    )


_LATEST_COLUMNS = ("date", "total")
_COUNTED_COLUMNS = (*DAILY_KEYS, "total")

LATEST_INVOICES = _define_state_table("latest_invoices", _LATEST_COLUMNS)
COUNTED_INVOICES = _define_state_table("counted_invoices", _COUNTED_COLUMNS)
LIVE_REVENUE = Table(
    "live",
    "daily_revenue",
    "date date, city string, invoice_cnt bigint, revenue decimal(38,4)",
)
LOAD_QUALITY = KeyedTable(
    Table(
        "live",
        "load_quality",
        "load_id bigint, raw_cnt bigint, missing_id_cnt bigint, impossible_cnt bigint, "
        "invalid_cnt bigint, valid_cnt bigint, cast_alert boolean",
    ),
    ("load_id",),
)


def track_latest_invoices(
    raw: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert each invoice's latest row (by `raw_id`) and its validity into `LATEST_INVOICES`."""
    states_df = cleaning.invoice_states(
        raw.filter(invoice.has_id()), columns=_LATEST_COLUMNS
    )
    upsert = LATEST_INVOICES.update
    return publish_stream(
        states_df,
        warehouse,
        "latest_invoices",
        upsert,
        output_mode="update",
        interval=interval,
    )


def track_daily_revenue(
    raw: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain invoice counts and revenue per date and city in `LIVE_REVENUE`.

    Each invoice's latest row is counted if it is valid. When an invoice changes, its previous
    contribution is retracted and the new one is added.
    """
    warehouse.create(LIVE_REVENUE)
    states_df = cleaning.invoice_states(
        raw.filter(invoice.has_id()), columns=_COUNTED_COLUMNS
    )

    def apply_delta(txn: Draft, batch_df: DataFrame) -> None:
        changed_df = COUNTED_INVOICES.update(txn, batch_df)
        # Skip the lookup for invoices the stream has seen only once; they have nothing to retract.
        previous_df = COUNTED_INVOICES.read_keys(
            txn.base, changed_df.filter(col("row_cnt") > 1)
        )
        summary_df = update_summary(
            txn.read(LIVE_REVENUE),
            removed=_aggregate_daily_revenue(previous_df),
            added=_aggregate_daily_revenue(changed_df),
            keys=DAILY_KEYS,
            count="invoice_cnt",
        )
        txn.replace(LIVE_REVENUE, summary_df)

    return publish_stream(
        states_df,
        warehouse,
        "daily_revenue",
        apply_delta,
        output_mode="update",
        interval=interval,
    )


def track_load_quality(
    raw: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain row counts per load and data quality category in `LOAD_QUALITY`.

    `cast_alert` is set as soon as a load contains a cast error that will cause it to fail.
    """
    categories = {
        "missing_id": col("invoice_id").isNull(),
        "impossible": col("has_impossible"),
        "invalid": ~col("is_valid"),
        "valid": col("is_valid"),
    }
    counts_df = (
        cleaning.with_typed_columns(raw)
        .withColumn("kind", first_true_name(categories))
        .groupBy("load_id")
        .agg(
            count("*").alias("raw_cnt"),
            *[
                count_if(col("kind") == name).alias(f"{name}_cnt")
                for name in categories
            ],
        )
        .withColumn("cast_alert", col("impossible_cnt") > 0)
    )
    upsert = LOAD_QUALITY.update
    return publish_stream(
        counts_df,
        warehouse,
        "load_quality",
        upsert,
        output_mode="update",
        interval=interval,
    )


def _aggregate_daily_revenue(states_df: DataFrame) -> DataFrame:
    grouped = states_df.filter("is_valid").groupBy(*DAILY_KEYS)
    return grouped.agg(
        count("*").alias("invoice_cnt"), sum_money("total").alias("revenue")
    )
