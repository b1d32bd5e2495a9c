"""Audit log monitoring. Rows may be duplicated or days late, so no stream uses a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.moments import epoch_micros, hour_start
from tillhouse.plans import run_log
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.streaming.keyed import KeyedTable
from tillhouse.streaming.runner import publish_stream
from tillhouse.tables import Table

_HOUR_SCHEMA = (
    "step_name string, hour_start timestamp_ntz, failed_cnt bigint, succeeded_cnt bigint, "
    "alert boolean"
)

STEP_HOURS = KeyedTable(
    Table("live", "step_hours", _HOUR_SCHEMA), ("step_name", "hour_start")
)
RAISED_ALERTS = KeyedTable(
    Table("live", "raised_alerts", _HOUR_SCHEMA), STEP_HOURS.keys
)
PUBLISHES = KeyedTable(
    Table("live", "publishes", "published_at timestamp_ntz"), ("published_at",)
)
INGEST_STATES = KeyedTable(
    Table(
        "live",
        "ingest_states",
        "run_id string, ingested_at timestamp_ntz, published_at timestamp_ntz, stalled boolean",
    ),
    ("run_id", "ingested_at"),
)


def watch_failures(
    log: DataFrame,
    warehouse: Warehouse,
    *,
    threshold: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly failure and success counts per step in `STEP_HOURS`, with an `alert` flag.

    Each step and hour is added to `RAISED_ALERTS` once, when its failure count reaches
    `threshold`. The default corresponds to one attempt plus two retries.
    """
    keys = list(STEP_HOURS.keys)
    status = col("status")
    hourly_df = (
        log.filter(
            col("step_name").isin(*run_log.JOB_STEPS) & status.isin("FAIL", "SUCCESS")
        )
        .select(
            "step_name",
            hour_start(col("log_time")).alias("hour_start"),
            "status",
            "run_id",
        )
        .dropDuplicates()
        .groupBy(keys)
        .agg(
            count_if(status == "FAIL").alias("failed_cnt"),
            count_if(status == "SUCCESS").alias("succeeded_cnt"),
        )
        .withColumn("alert", col("failed_cnt") >= threshold)
    )

    def upsert_batch(txn: Draft, batch_df: DataFrame) -> None:
        alerts_df = STEP_HOURS.update(txn, batch_df).filter("alert")
        RAISED_ALERTS.update(
            txn, alerts_df.join(RAISED_ALERTS.read(txn), keys, "left_anti")
        )

    return publish_stream(
        hourly_df,
        warehouse,
        "failures",
        upsert_batch,
        output_mode="update",
        interval=interval,
    )


def watch_ingests(
    log: DataFrame,
    warehouse: Warehouse,
    *,
    patience: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Track ingests in `INGEST_STATES`, as `stalled` if no transform succeeds within `patience`.

    Each micro-batch evaluates its own ingests and re-evaluates stored ingests that occurred
    shortly before one of its publish events. All state is held in `PUBLISHES` and `INGEST_STATES`.
    """

    def to_bucket(timestamp_col: str) -> Column:
        bucket_micros = patience // timedelta(microseconds=1)
        return call_function(
            "div", epoch_micros(col(timestamp_col)), lit(bucket_micros)
        )

    def update_ingest_states(txn: Draft, batch_df: DataFrame) -> None:
        publishes = PUBLISHES.update(txn, run_log.publish_times(batch_df))
        buckets = explode(
            array(to_bucket("published_at") - 1, to_bucket("published_at"))
        )
        affected = INGEST_STATES.read(txn).join(
            publishes.select(buckets.alias("period")).distinct(),
            to_bucket("ingested_at") == col("period"),
            "left_semi",
        )
        ingests = run_log.successful_ingests(batch_df).union(
            affected.select(*INGEST_STATES.keys)
        )
        states_df = run_log.ingest_states(
            materialize(ingests.distinct()), PUBLISHES.read(txn), patience
        )
        INGEST_STATES.update(txn, states_df)

    return publish_stream(
        log, warehouse, "ingests", update_ingest_states, interval=interval
    )
