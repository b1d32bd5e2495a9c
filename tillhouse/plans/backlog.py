"""Set-based processing of a backlog of loads.

`loads` has one row per load, with `load_id` and `arrived_at`; `raw` holds their raw rows, tagged
with `load_id`. Rows are shuffled by invoice, never by load alone, so a very large load does not
cause skew. The only unpartitioned windows run over `loads`, which has one row per delivered file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillhouse import invoice
from tillhouse.functions.amounts import MONEY_OPERAND, sum_counts, to_money, sum_money
from tillhouse.operators.joins import Size, join_lookup, prefilter
from tillhouse.operators.running import SKETCH_UNION, with_running_aggregate
from tillhouse.plans import cleaning
from tillhouse.sources.scratch import materialize

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# Each task merges the sketches of 2 ** 8 loads at a time, which take at most 4 MB.
_SKETCH_BLOCK_BITS = (8,)

# Inclusive upper bound of each bucket, in days from sale to arrival.
LAG_BUCKETS = {"future": -1, "0-7": 7, "8-30": 30, "31-90": 90}


def with_load_order(loads: DataFrame) -> DataFrame:
    """Assign each load a 1-based `load_order`, sorted by arrival time and then by id."""
    window = Window.orderBy("arrived_at", "load_id")
    return loads.select(
        "load_id", row_number().over(window).alias("load_order"), "arrived_at"
    )


def validate_loads(loads: DataFrame, raw: DataFrame) -> DataFrame:
    """Return 'pass' or the first failed check for each load, with its raw and staged row counts."""
    verdicts = cleaning.validate_batches(
        cleaning.staging_candidates(raw, ["load_id"]), ["load_id"]
    )
    raw_counts = raw.groupBy("load_id").agg(count("*").alias("raw_cnt"))
    return (
        with_load_order(loads)
        .join(verdicts, "load_id", "left")
        .join(raw_counts, "load_id", "left")
        .select("load_id", "load_order", "verdict", "raw_cnt", "staging_cnt")
        .fillna({"verdict": cleaning.NO_VALID_ROWS, "raw_cnt": 0, "staging_cnt": 0})
    )


def staged_batches(
    loads: DataFrame, raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the staged rows of loads that pass validation.

    The result has `invoice_id`, the given `columns`, `load_id`, `load_order` and `loaded_at`.
    """
    cleaned = cleaning.staging_candidates(raw, ["load_id"])
    candidates = materialize(cleaned.select("load_id", "invoice_id", *columns, "fault"))
    verdicts = cleaning.validate_batches(candidates, ["load_id"])
    valid_loads = with_load_order(loads).join(
        verdicts.filter(col("verdict") == cleaning.PASS), "load_id", "left_semi"
    )
    load_metadata = materialize(
        valid_loads.withColumnRenamed("arrived_at", "loaded_at")
    )
    return join_lookup(candidates.drop("fault"), load_metadata, ["load_id"])


def count_load_changes(
    fact: DataFrame, batches: DataFrame, size: Size | None = None
) -> DataFrame:
    """Count the inserted and updated invoices per `load_order`, with their revenue changes."""
    existing = prefilter(fact, batches, "invoice_id", size).withColumn(
        "load_order", lit(0)
    )
    columns = ["invoice_id", "load_order", "total"]
    versions = existing.select(columns).unionByName(batches.select(columns))
    previous_total = lag(zeroifnull("total")).over(_invoice_window())
    is_new = col("previous").isNull()
    total = col("total")
    return (
        versions.withColumn("previous", previous_total)
        .filter(col("load_order") > 0)
        .groupBy("load_order")
        .agg(
            count_if(is_new).alias("inserted_cnt"),
            count_if(~is_new).alias("updated_cnt"),
            sum_money(when(is_new, total)).alias("inserted_revenue"),
            sum_money(total - col("previous")).alias("correction_revenue"),
        )
    )


def revenue_bridge(loads: DataFrame, raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile each load's opening and closing revenue through new invoices and corrections."""

    def to_operand(amount: Column | str) -> Column:
        return zeroifnull(amount).cast(MONEY_OPERAND)

    running_window = Window.orderBy("load_order")
    baseline = fact.agg(
        struct(count("*").alias("rows"), sum_money("total").alias("revenue"))
    )
    change = to_operand("inserted_revenue") + to_operand("correction_revenue")
    closing = to_operand("start.revenue") + to_operand(
        F.sum(change).over(running_window)
    )
    return (
        with_load_order(loads)
        .join(
            count_load_changes(fact, staged_batches(loads, raw, ["total"])),
            "load_order",
            "left",
        )
        .fillna(0, ["inserted_cnt", "updated_cnt"])
        .withColumn("start", baseline.scalar())
        .select(
            "load_id",
            "inserted_cnt",
            "updated_cnt",
            (col("start.rows") + F.sum("inserted_cnt").over(running_window)).alias(
                "dw_cnt"
            ),
            to_money(closing - change).alias("opening_revenue"),
            to_money(col("inserted_revenue")).alias("inserted_revenue"),
            to_money(col("correction_revenue")).alias("correction_revenue"),
            to_money(closing).alias("closing_revenue"),
        )
    )


def invoice_history(fact: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each invoice's updatable columns, with validity intervals.

    A batch adds a version only if it changes one of these columns.
    """
    columns = [
        "invoice_id",
        "load_order",
        "load_id",
        "loaded_at",
        *invoice.UPDATABLE_COLUMNS,
    ]
    existing = fact.withColumns(
        {"load_order": lit(0), "load_id": lit(None).cast("bigint")}
    )
    tracked_values = struct(*invoice.UPDATABLE_COLUMNS)
    window = _invoice_window()
    return (
        existing.select(columns)
        .unionByName(batches.select(columns))
        .withColumn(
            "is_change", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("is_change")
        .select(
            "invoice_id",
            row_number().over(window).alias("version_no"),
            "load_id",
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(window).alias("valid_to"),
            *invoice.UPDATABLE_COLUMNS,
        )
    )


def cleaning_funnel(loads: DataFrame, raw: DataFrame) -> DataFrame:
    """Count each load's raw rows by cleaning outcome: missing id, superseded, invalid or kept."""
    has_id = col("invoice_id").isNotNull()
    row_cnt = col("row_cnt")
    is_kept = has_id & col("is_valid")
    counts = (
        cleaning.invoice_states(raw, ["load_id"])
        .groupBy("load_id")
        .agg(
            sum_counts(row_cnt).alias("raw_cnt"),
            sum_counts(when(~has_id, row_cnt)).alias("missing_id_cnt"),
            sum_counts(when(has_id, row_cnt - 1)).alias("superseded_cnt"),
            count_if(has_id & ~is_kept).alias("invalid_cnt"),
            count_if(is_kept).alias("kept_cnt"),
            sum_money(when(is_kept, col("total"))).alias("kept_revenue"),
        )
    )
    return loads.select("load_id").join(counts, "load_id", "left").fillna(0)


def late_arrivals(loads: DataFrame, raw: DataFrame) -> DataFrame:
    """Aggregate valid invoice counts and revenue by load and sale-to-arrival lag bucket."""
    daily_totals = (
        cleaning.invoice_states(raw.filter(invoice.has_id()), ["load_id"])
        .filter("is_valid")
        .groupBy("load_id", "date")
        .agg(count("*").alias("invoice_cnt"), sum_money("total").alias("revenue"))
    )
    lag_days = datediff(col("arrived_at").cast("date"), "date")
    buckets = [
        when(lag_days <= max_days, name) for name, max_days in LAG_BUCKETS.items()
    ]
    return (
        daily_totals.join(loads, "load_id")
        .groupBy("load_id", coalesce(*buckets, lit("over_90")).alias("lag_band"))
        .agg(
            sum_counts("invoice_cnt").alias("invoice_cnt"),
            sum_money("revenue").alias("revenue"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def estimate_distinct_invoices(loads: DataFrame, raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct invoice ids, both per load and cumulatively.

    HyperLogLog sketches are mergeable, so one per load gives both counts without shuffling ids.
    """

    def estimate(sketch: Column) -> Column:
        return zeroifnull(hll_sketch_estimate(sketch))

    sketches = raw.groupBy("load_id").agg(
        count("*").alias("raw_cnt"),
        hll_sketch_agg(
            when(invoice.has_id(), col("invoice_id_text")), _SKETCH_BITS
        ).alias("ids"),
    )
    id_sketch = col("ids")
    running_sketches = with_running_aggregate(
        materialize(with_load_order(loads).join(sketches, "load_id", "left")),
        SKETCH_UNION,
        id_sketch,
        by=[],
        position=col("load_order"),
        name="earlier_ids",
        block_bits=_SKETCH_BLOCK_BITS,
    )
    return running_sketches.select(
        "load_id",
        zeroifnull("raw_cnt").alias("raw_cnt"),
        estimate(id_sketch).alias("load_invoices"),
        estimate(SKETCH_UNION.combine(col("earlier_ids"), id_sketch)).alias(
            "cumulative_invoices"
        ),
    )


def _invoice_window() -> WindowSpec:
    """Return a window over an invoice's versions. Staging guarantees at most one per load."""
    return Window.partitionBy("invoice_id").orderBy("load_order")
