"""Profile the fact table and detect data quality issues that load-time validation misses."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    lead,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tillhouse.functions.amounts import sum_counts, to_money
from tillhouse.functions.logic import any_true
from tillhouse.functions.moments import epoch_micros
from tillhouse.functions.text import normalize_id, normalize_label
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quantiles import histogram_median
from tillhouse.operators.reshape import labelled_union, melt
from tillhouse.sources.scratch import materialize

TAX_RATE = Decimal("0.05")
AMOUNT_TOLERANCE = Decimal("0.01")

LABEL_COLUMNS = ("city", "customer_type", "gender", "product_line")

# Invoices that match on all of these columns are duplicates of the same sale.
SALE_COLUMNS = ("city", "branch", "date", "time", "product_line", "quantity", "total")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, numeric range and maximum length.

    Columns are read and aggregated separately, which adds up to one full scan on columnar files.
    """
    profiles = {field.name: _profile_column(df, field) for field in df.schema}
    return labelled_union("column_name", profiles)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    number = value if isinstance(field.dataType, NumericType) else lit(None).cast("int")
    text = value if isinstance(field.dataType, StringType) else lit(None).cast("string")
    counts = df.groupBy(col(field.name).alias("value")).count()
    return counts.agg(
        sum_counts("count").alias("row_cnt"),
        sum_counts(when(value.isNull(), col("count"))).alias("null_cnt"),
        count(value).alias("distinct_cnt"),
        F.min(number).cast("decimal(18,6)").alias("min_number"),
        F.max(number).cast("decimal(18,6)").alias("max_number"),
        F.max(length(text)).alias("max_length"),
    )


def amount_discrepancies() -> dict[str, Column]:
    """Return expressions for how far cogs, tax and total differ from their recomputed values."""
    diffs = {
        "cogs_gap": col("unit_price") * col("quantity") - col("cogs"),
        "tax_gap": lit(TAX_RATE) * col("cogs") - col("tax_5_percent"),
        "total_gap": col("total") - col("cogs") - col("tax_5_percent"),
    }
    return {name: diff.cast("decimal(24,4)") for name, diff in diffs.items()}


def find_inconsistent_amounts(fact: DataFrame) -> DataFrame:
    """Return invoices with inconsistent amounts, e.g. after updating total but not cogs or tax."""
    diffs = amount_discrepancies()
    exceeds_tolerance = any_true(F.abs(name) > AMOUNT_TOLERANCE for name in diffs)
    return (
        fact.withColumns(diffs).filter(exceeds_tolerance).select("invoice_id", *diffs)
    )


def find_id_variants(fact: DataFrame) -> DataFrame:
    """Return ids that differ only in case or surrounding whitespace, flagging the last loaded."""
    ids = fact.select(
        "invoice_id", normalize_id(col("invoice_id")).alias("normal_id"), "loaded_at"
    )
    loaded_at = col("loaded_at")
    latest_first = struct(loaded_at.isNull(), -epoch_micros(loaded_at), "invoice_id")
    variant_groups = (
        ids.groupBy("normal_id")
        .agg(
            count("*").alias("variant_cnt"),
            F.min(latest_first)["invoice_id"].alias("latest"),
        )
        .filter(col("variant_cnt") > 1)
    )
    return join_lookup(ids, materialize(variant_groups), ["normal_id"]).select(
        "invoice_id",
        "normal_id",
        "variant_cnt",
        (col("invoice_id") == col("latest")).alias("is_latest"),
    )


def find_duplicate_sales(fact: DataFrame) -> DataFrame:
    """Return sales recorded under multiple invoice ids, with the overcounted revenue."""
    return (
        fact.dropna(subset=list(SALE_COLUMNS))
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.min("invoice_id").alias("first_invoice_id"),
            count("*").alias("invoice_cnt"),
        )
        .filter(col("invoice_cnt") > 1)
        .select(
            "first_invoice_id",
            "city",
            "branch",
            "date",
            "invoice_cnt",
            to_money(col("total") * (col("invoice_cnt") - 1)).alias("excess_revenue"),
        )
    )


def map_label_spellings(fact: DataFrame) -> DataFrame:
    """Map each label spelling to the most frequent one that differs only in case or padding."""
    labels = {name: col(name) for name in LABEL_COLUMNS}
    label_window = Window.partitionBy(
        "column_name", normalize_label(col("spelling"))
    ).orderBy(desc("invoice_cnt"), "spelling")
    return (
        melt(fact, [], "column_name", "spelling", labels)
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("invoice_cnt"))
        .withColumn("standard_spelling", first("spelling").over(label_window))
    )


def find_price_outliers(fact: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Return invoices priced more than `mad_threshold` MADs from their product line's median.

    The median and the median absolute deviation (MAD) are both exact, and are computed from a
    single histogram of prices per product line.
    """
    keys = ["product_line"]
    prices = fact.select("invoice_id", *keys, "unit_price").dropna()
    abs_deviation = F.abs(col("unit_price") - col("median_price"))
    price_counts = materialize(prices.groupBy(*keys, "unit_price").count())
    medians = materialize(
        histogram_median(price_counts, keys, "unit_price", "median_price")
    )
    deviations = (
        price_counts.join(medians, keys)
        .groupBy(*keys, "median_price", abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    stats = histogram_median(
        deviations, [*keys, "median_price"], "distance", "median_deviation"
    )
    mad = col("median_deviation")
    return (
        join_lookup(prices, materialize(stats.filter(mad > 0)), keys)
        .filter(abs_deviation > mad_threshold * mad)
        .withColumn("median_deviation", mad.cast("decimal(10,2)"))
    )


def find_date_gaps(fact: DataFrame) -> DataFrame:
    """Return the date ranges with no invoices between each city's first and last sale."""
    next_sale_date = lead("date").over(Window.partitionBy("city").orderBy("date"))
    sale_dates = fact.select("city", "date").dropna().distinct()
    return sale_dates.select(
        "city",
        date_add("date", 1).alias("gap_start"),
        date_sub(next_sale_date, 1).alias("gap_end"),
        (datediff(next_sale_date, "date") - 1).alias("day_cnt"),
    ).filter(col("day_cnt") > 0)


def estimate_total_quantiles(
    fact: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of invoice totals using one mergeable sketch per product line."""
    estimates = percentile_approx(
        "total", [pct / 100 for pct in percents], round(1 / rank_error)
    )
    product_line_stats = (
        fact.dropna(subset="total")
        .groupBy("product_line")
        .agg(count("*").alias("invoice_cnt"), estimates.alias("estimates"))
    )
    estimates_by_pct = map_from_arrays(lit(list(percents)), "estimates")
    return product_line_stats.select(
        "product_line",
        "invoice_cnt",
        explode(estimates_by_pct).alias("pct", "total_estimate"),
    ).select("product_line", "pct", "invoice_cnt", "total_estimate")
