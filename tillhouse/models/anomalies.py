"""Detect staged invoices that pass validation but are anomalous relative to the warehouse.

Each invoice feature (the `trait` column) is a value within a context, such as the price bin within
the product line. For each feature, the fact table gives the share of invoices whose value is at
least as rare. This tail probability is comparable across features and easy to explain, and it does
not flag the small cities of a skewed chain, because together they are common. Customer gender is
deliberately excluded: belonging to a minority must not make an invoice anomalous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    isnull,
    lit,
    log2,
    min_by,
    posexplode,
    struct,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.logic import holds
from tillhouse.functions.parsing import empty_to_null
from tillhouse.functions.text import normalize_label
from tillhouse.models.features import log_bin, sale_hour
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.fact_profile import AMOUNT_TOLERANCE, amount_discrepancies
from tillhouse.sources.scratch import materialize

_CONTEXT_KEYS = ("trait", "context")
_CATEGORY_COLUMNS = ("city", "product_line", "customer_type")


def score_invoices(
    fact: DataFrame, staging: DataFrame, rarity_threshold: float = 0.01
) -> DataFrame:
    """Score staged invoices for anomalies, returning one row per invoice.

    `anomaly_score` is the total surprisal of its features, in bits. `main_reason` names the rarest
    feature and `reason_share` is its tail probability; `is_anomaly` is true if that is below
    `rarity_threshold`. Label case and padding are ignored, and null values add nothing to the
    score. If a context is null, or too sparse for any value to count as rare, the value is compared
    with all contexts combined. A price without a product line is also scored against its quantity,
    because only cheap goods sell in bulk.
    """
    # An update changes price and total but not cogs, so such rows don't represent incoming data.
    baseline = fact.filter(
        ~holds(F.abs(amount_discrepancies()["cogs_gap"]) > AMOUNT_TOLERANCE)
    )
    context, count = col("context"), col("count")
    # The null context is the rollup of all contexts.
    value_counts = materialize(
        _unpivot_features(baseline)
        .groupBy(*_CONTEXT_KEYS, "value")
        .count()
        .withColumn("context", explode(array_distinct(array(context, lit(None)))))
        .groupBy(*_CONTEXT_KEYS, "value")
        .agg(F.sum(count).alias("count"))
    )
    # The window runs over a context's distinct counts, which are few even at high cardinality.
    cumulative_counts = (
        value_counts.groupBy(*_CONTEXT_KEYS, "count")
        .agg(F.sum(count).alias("rows"))
        .withColumn(
            "as_rare",
            F.sum("rows").over(Window.partitionBy(*_CONTEXT_KEYS).orderBy(count)),
        )
    )
    tail_counts = join_lookup(
        value_counts, materialize(cumulative_counts), [*_CONTEXT_KEYS, "count"]
    ).drop("count", "rows")
    context_totals = value_counts.groupBy(*_CONTEXT_KEYS).agg(
        F.sum(count).alias("seen")
    )

    is_fallback_feature = col("trait") == [*_feature_columns()].index(
        "price_for_quantity"
    )
    features = _unpivot_features(staging).filter(
        isnull("product_line") | ~is_fallback_feature
    )
    features = join_lookup(
        features.drop("product_line"), context_totals, _CONTEXT_KEYS, "left"
    )
    features = features.withColumn(
        "context", when(col("seen") * rarity_threshold >= 1, context)
    )
    features = join_lookup(
        features.drop("seen"), tail_counts, [*_CONTEXT_KEYS, "value"], "left"
    )
    features = join_lookup(features, context_totals, _CONTEXT_KEYS, "left")
    tail_prob = (zeroifnull("as_rare") + 1) / (zeroifnull("seen") + 1)
    return features.groupBy("invoice_id").agg(
        F.sum(log2(1 / tail_prob)).alias("anomaly_score"),
        lit([*_feature_columns()])[min_by("trait", tail_prob)].alias("main_reason"),
        F.min(tail_prob).alias("reason_share"),
        (F.min(tail_prob) < rarity_threshold).alias("is_anomaly"),
    )


def _feature_columns() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its context and value columns."""
    global_context = lit("")
    product_line = col("product_line")
    quantity_bin = log_bin("quantity", 0.5)
    discrepancies = {
        **amount_discrepancies(),
        "income_gap": col("gross_income") - col("tax_5_percent"),
    }
    return {
        "price_for_line": (product_line, log_bin("unit_price", 0.25)),
        "price_for_quantity": (quantity_bin, log_bin("unit_price", 0.5)),
        "quantity_for_line": (product_line, quantity_bin),
        "rating_for_line": (product_line, floor("rating")),
        "payment_for_total": (log_bin("total", 1), col("payment")),
        "branch_for_city": (col("city"), col("branch")),
        "margin": (global_context, floor(col("gross_margin_percentage") * 1000)),
        "weekday": (global_context, weekday("date")),
        "hour": (global_context, sale_hour()),
        **{name: (global_context, col(name)) for name in _CATEGORY_COLUMNS},
        **{
            name: (global_context, F.abs(diff) > AMOUNT_TOLERANCE)
            for name, diff in discrepancies.items()
        },
    }


def _unpivot_features(invoices: DataFrame) -> DataFrame:
    """Unpivot to one row per invoice and non-null feature.

    Contexts and values are hashed, since they are only compared for equality.
    """

    def hash_or_null(column: Column) -> Column:
        return when(column.isNotNull(), xxhash64(column))

    features = [
        struct(
            hash_or_null(context).alias("context"), hash_or_null(value).alias("value")
        )
        for context, value in _feature_columns().values()
    ]
    normalized = {
        name: empty_to_null(normalize_label(col(name)))
        for name in (*_CATEGORY_COLUMNS, "branch")
    }
    exploded = invoices.withColumns(normalized).select(
        "invoice_id", "product_line", posexplode(array(features)).alias("trait", "pair")
    )
    return exploded.select("invoice_id", "product_line", "trait", "pair.*").dropna(
        subset="value"
    )
