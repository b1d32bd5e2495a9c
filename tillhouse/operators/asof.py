"""As-of lookup of the nearest event in time, using ordering instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.functions.moments import epoch_micros
from tillhouse.operators.running import MAX, with_running_aggregate
from tillhouse.sources.scratch import materialize

# Microseconds are grouped into blocks of about 17 seconds, and those into blocks of about 13 days.
_TIME_BLOCK_BITS = (24, 16)


def nearest_events(
    probes: DataFrame,
    events: DataFrame,
    *,
    probe_time: str,
    event_time: str,
    direction: Literal["backward", "forward"],
    inclusive: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest event's columns for each distinct `by` key and non-null `probe_time`.

    The columns are null if there is no event in the given direction. An exact timestamp match
    counts only if `inclusive`. Events that share a timestamp must agree in their other columns.

    Both sides are deduplicated by key and timestamp first, so a timestamp shared by many rows
    causes no skew. Use `join_lookup` to join the result back to the probe rows.
    """
    sign = 1 if direction == "backward" else -1
    payload_cols = [name for name in events.columns if name not in by]

    def sort_key(time_col: str) -> Column:
        return sign * epoch_micros(col(time_col))

    probe_rows = (
        probes.select(*by, probe_time).distinct().withColumn("_asked", lit(True))
    )
    event_rows = events.select(
        *by,
        col(event_time).alias(probe_time),
        struct(sort_key(event_time).alias("_order"), *payload_cols).alias("_event"),
    )
    timeline = (
        probe_rows.unionByName(event_rows, allowMissingColumns=True)
        .filter(col(probe_time).isNotNull())
        .groupBy(*by, probe_time)
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
    )
    filled_timeline = with_running_aggregate(
        materialize(timeline),
        MAX,
        col("_event"),
        by=by,
        position=sort_key(probe_time),
        name="_passed",
        block_bits=_TIME_BLOCK_BITS,
    )
    nearest_event = coalesce("_event", "_passed") if inclusive else col("_passed")
    return filled_timeline.filter("_asked").select(
        *by, probe_time, *[nearest_event[name].alias(name) for name in payload_cols]
    )
