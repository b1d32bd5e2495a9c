"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, with no time zone conversion."""
    seconds = (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to a later `end`."""
    return (end - start).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which converts via the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
