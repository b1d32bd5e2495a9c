"""Revenue reports over the fact table.

Each report first reduces the invoices to a coarse grain in one aggregation. Windows and subtotals
run on that result, so a city with most of the invoices does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    row_number,
    substring,
    try_divide,
    unix_date,
)

from tillhouse.functions.amounts import sum_counts, sum_money
from tillhouse.functions.moments import month_start
from tillhouse.functions.parsing import matches_pattern

DAILY_KEYS = ("date", "city")

_STORED_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00"


def layer_report(fact: DataFrame, **layers: DataFrame) -> DataFrame:
    """Return one row with `<name>_cnt` per layer, then `dw_cnt` and `total_revenue` of `fact`."""
    counts = [
        df.agg(count("*")).scalar().alias(f"{name}_cnt") for name, df in layers.items()
    ]
    totals = fact.agg(
        count("*").alias("dw_cnt"), sum_money("total").alias("total_revenue")
    )
    return totals.select(*counts, "dw_cnt", "total_revenue")


def daily_summary(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count, units and revenue by date and city."""
    return invoices.groupBy(*DAILY_KEYS).agg(
        _invoice_cnt(), sum_counts("quantity").alias("units"), _revenue()
    )


def rollup(fact: DataFrame) -> DataFrame:
    """Roll up totals from month, city and branch (depth 3) to the grand total (depth 0)."""
    keys = ["sale_month", "city", "branch"]
    branch_totals = (
        fact.withColumn("sale_month", month_start("date"))
        .groupBy(keys)
        .agg(
            _invoice_cnt(),
            sum_counts("quantity").alias("units"),
            _revenue(),
            sum_money("gross_income").alias("gross_income"),
        )
    )
    # Spark's rollup returns no rows for empty input; a zero-count row guarantees a grand total.
    zero_row = fact.sparkSession.range(1, numPartitions=1).toDF("invoice_cnt")
    depth = len(keys) - bit_count(grouping_id())
    return (
        branch_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            depth.alias("depth"),
            *[sum_counts(name).alias(name) for name in ("invoice_cnt", "units")],
            *[sum_money(name).alias(name) for name in ("revenue", "gross_income")],
        )
        .filter((col("invoice_cnt") > 0) | (col("depth") == 0))
        .select("depth", *branch_totals.columns)
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Return each city's daily revenue with rolling 7-calendar-day and month-to-date totals."""
    week = Window.partitionBy("city").orderBy(unix_date("date")).rangeBetween(-6, 0)
    month = Window.partitionBy("city", month_start("date")).orderBy("date")
    daily = (
        fact.dropna(subset="date")
        .groupBy("city", "date")
        .agg(_invoice_cnt(), _revenue())
    )
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(week),
            "revenue_mtd": F.sum("revenue").over(month),
        }
    )


def top_product_lines(fact: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` product lines by revenue per city and month, with revenue share."""
    window = Window.partitionBy("city", "sale_month")
    rank_window = window.orderBy(desc("revenue"), "product_line")
    product_line_revenue = (
        fact.dropna(subset=["city", "date", "product_line"])
        .groupBy("city", month_start("date").alias("sale_month"), "product_line")
        .agg(_revenue())
    )
    return product_line_revenue.select(
        "city",
        "sale_month",
        row_number().over(rank_window).alias("revenue_rank"),
        "product_line",
        "revenue",
        _safe_divide(col("revenue"), F.sum("revenue").over(window)).alias(
            "revenue_share"
        ),
    ).filter(col("revenue_rank") <= places)


def payment_mix(fact: DataFrame) -> DataFrame:
    """Return payment method share, revenue, mean total and rating by customer type and gender."""
    segment_window = Window.partitionBy("customer_type", "gender")
    return fact.groupBy("customer_type", "gender", "payment").agg(
        _invoice_cnt(),
        _safe_divide(count("*"), F.sum(count("*")).over(segment_window)).alias(
            "payment_share"
        ),
        _revenue(),
        _safe_divide(sum_money("total"), count("total")).alias("avg_total"),
        _safe_divide(sum_money("rating"), count("rating")).alias("avg_rating"),
    )


def hourly_traffic(fact: DataFrame) -> DataFrame:
    """Aggregate sales by city, ISO weekday and hour, treating 24:00 as hour 0 of the next day."""
    hour = substring("time", 1, 2).try_cast("int")
    weekday = (F.weekday("date") + (hour == 24).cast("int")) % 7 + 1
    return (
        fact.filter(
            col("date").isNotNull() & matches_pattern(col("time"), _STORED_TIME_PATTERN)
        )
        .groupBy("city", weekday.alias("iso_weekday"), (hour % 24).alias("sale_hour"))
        .agg(_invoice_cnt(), _revenue())
    )


def _invoice_cnt() -> Column:
    return count("*").alias("invoice_cnt")


def _revenue() -> Column:
    return sum_money("total").alias("revenue")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
