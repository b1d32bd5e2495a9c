"""Run history reports from the audit log. Duplicate rows and row order do not affect results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from tillhouse.functions.moments import whole_seconds_between
from tillhouse.operators.asof import nearest_events
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

# The steps whose SUCCESS or FAIL ends an attempt.
JOB_STEPS = ("INGEST", "PIPELINE")

# Patterns for the three log messages that contain row counts.
_COUNT_PATTERN = "([0-9]{1,18})"
LOADING_MESSAGE_PATTERN = rf"\ALoading CSV: ([^\r\n]+) rows={_COUNT_PATTERN}\z"
INSERTED_MESSAGE_PATTERN = rf"\AInserted rows={_COUNT_PATTERN}\z"
VALIDATED_MESSAGE_PATTERN = (
    rf"\Astaging_cnt={_COUNT_PATTERN}, dw_cnt={_COUNT_PATTERN}\z"
)


def is_event(step: str, status: str) -> Column:
    """Return a predicate matching log rows with the given step and status."""
    return (col("step_name") == step) & (col("status") == status)


def ingest_events(log: DataFrame) -> DataFrame:
    """Return ingest start events with `source_path` and `row_cnt` parsed from their messages."""
    starts = log.filter(
        is_event("INGEST", "START") & col("message").rlike(LOADING_MESSAGE_PATTERN)
    )
    return starts.select(
        "run_id",
        "log_time",
        regexp_extract("message", LOADING_MESSAGE_PATTERN, 1).alias("source_path"),
        _extract_count(LOADING_MESSAGE_PATTERN, 2).alias("row_cnt"),
    )


def run_outcomes(log: DataFrame) -> DataFrame:
    """Return one row per run with its job, outcome, start time and reported row counts."""
    ingested = is_event("INGEST", "SUCCESS")
    validated = is_event("VALIDATE", "SUCCESS")
    job = when(bool_or(col("step_name") == "INGEST"), "ingest").otherwise("transform")
    outcome = (
        when(bool_or(col("status") == "FAIL"), "failed")
        .when(bool_or(ingested | is_event("PIPELINE", "SUCCESS")), "succeeded")
        .otherwise("unfinished")
    )
    return log.groupBy("run_id").agg(
        job.alias("job"),
        outcome.alias("outcome"),
        F.min("log_time").alias("started_at"),
        F.max(when(ingested, _extract_count(INSERTED_MESSAGE_PATTERN, 1))).alias(
            "raw_cnt"
        ),
        F.max(when(validated, _extract_count(VALIDATED_MESSAGE_PATTERN, 1))).alias(
            "staging_cnt"
        ),
        F.max(when(validated, _extract_count(VALIDATED_MESSAGE_PATTERN, 2))).alias(
            "dw_cnt"
        ),
    )


def failure_causes(log: DataFrame) -> DataFrame:
    """Count failed runs by step and cause (the message's first line with numbers masked)."""
    first_line = substring_index(coalesce("message", lit("")), "\n", 1)
    return (
        log.filter(col("status") == "FAIL")
        .groupBy("step_name", regexp_replace(first_line, "[0-9]+", "#").alias("cause"))
        .agg(
            _run_cnt(),
            F.min("log_time").alias("first_at"),
            F.max("log_time").alias("last_at"),
        )
    )


def failure_incidents(log: DataFrame) -> DataFrame:
    """Group each step's failures into incidents by the next success, and compute the downtime."""
    events = log.filter(col("step_name").isin(*JOB_STEPS))
    failures = events.filter(col("status") == "FAIL").select(
        "step_name", "log_time", "run_id"
    )
    successes = events.filter(col("status") == "SUCCESS")
    recoveries = nearest_events(
        failures,
        successes.select("step_name", col("log_time").alias("recovered_at")),
        probe_time="log_time",
        event_time="recovered_at",
        direction="forward",
        inclusive=False,
        by=["step_name"],
    )
    started_at = F.min("log_time")
    return (
        join_lookup(failures, materialize(recoveries), ["step_name", "log_time"])
        .groupBy("step_name", "recovered_at")
        .agg(
            started_at.alias("started_at"),
            F.max("log_time").alias("last_failed_at"),
            _run_cnt(),
        )
        .select("step_name", "started_at", "last_failed_at", "recovered_at", "run_cnt")
        .withColumn(
            "downtime_seconds",
            whole_seconds_between(col("started_at"), col("recovered_at")),
        )
    )


def find_reingested_files(log: DataFrame) -> DataFrame:
    """Return files ingested by multiple runs, with their minimum and maximum row counts."""
    return (
        ingest_events(log)
        .groupBy("source_path")
        .agg(
            _run_cnt(),
            F.min("log_time").alias("first_at"),
            F.max("log_time").alias("last_at"),
            F.min("row_cnt").alias("min_rows"),
            F.max("row_cnt").alias("max_rows"),
        )
        .filter(col("run_cnt") > 1)
    )


def trace_lineage(fact: DataFrame, log: DataFrame) -> DataFrame:
    """Trace each fact row to the run that wrote it and the latest file ingested as of that time.

    All rows of a run share the same `loaded_at`, so both are looked up once per distinct timestamp.
    """
    ingests = (
        ingest_events(log)
        .groupBy(col("log_time").alias("ingested_at"))
        .agg(F.min("source_path").alias("source_path"))
    )
    runs = (
        log.filter(is_event("LOAD", "SUCCESS"))
        .groupBy(col("log_time").alias("loaded_at"))
        .agg(F.min("run_id").alias("run_id"))
    )
    lineage = nearest_events(
        fact,
        ingests,
        probe_time="loaded_at",
        event_time="ingested_at",
        direction="backward",
    ).join(runs, "loaded_at", "left")
    joined = join_lookup(fact, materialize(lineage), ["loaded_at"], "left")
    return joined.select(
        "invoice_id", "loaded_at", "run_id", "source_path", "ingested_at"
    )


def successful_ingests(log: DataFrame) -> DataFrame:
    """Return the distinct `run_id` and `ingested_at` of successful ingests."""
    successes = log.filter(is_event("INGEST", "SUCCESS"))
    return successes.select("run_id", col("log_time").alias("ingested_at")).distinct()


def publish_times(log: DataFrame) -> DataFrame:
    """Return the distinct completion times of successful transforms as `published_at`."""
    published = log.filter(is_event("PIPELINE", "SUCCESS"))
    return published.select(col("log_time").alias("published_at")).distinct()


def ingest_states(
    ingests: DataFrame, publishes: DataFrame, timeout: timedelta
) -> DataFrame:
    """Match each ingest to the next publish within `timeout`, or flag it as `stalled`."""
    next_publishes = nearest_events(
        ingests,
        publishes,
        probe_time="ingested_at",
        event_time="published_at",
        direction="forward",
    )
    on_time = next_publishes.filter(
        col("published_at") - col("ingested_at") <= lit(timeout)
    )
    states = join_lookup(ingests, materialize(on_time), ["ingested_at"], "left")
    return states.withColumn("stalled", col("published_at").isNull())


def _extract_count(pattern: str, group: int) -> Column:
    return regexp_extract("message", pattern, group).try_cast("bigint")


def _run_cnt() -> Column:
    return count_distinct("run_id").alias("run_cnt")
