"""Impute ratings and product lines that are missing or were nulled by an update.

Both models train on the invoices before a cutoff date and predict for all others. Later invoices
that do have the value serve as a holdout set for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    try_divide,
)

from tillhouse.functions.text import normalize_label
from tillhouse.models.features import log_bin, sale_hour, split_train_test
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
RATING_NUM_FEATURES = 1024

# Minimum number of invoices a narrow price/quantity bin needs to predict the product line.
MIN_BIN_INVOICES = 10


def impute_ratings(fact: DataFrame, train_before: date) -> DataFrame:
    """Return `invoice_id`, `rating` and `predicted_rating` for every non-training invoice.

    The model is a ridge regression on city, product line, customer type, payment, hour and
    quantity. It is solved in one pass using the normal equations.
    """
    features = {
        **{
            name: normalize_label(col(name))
            for name in ("city", "product_line", "customer_type")
        },
        "payment": col("payment"),
        "hour": sale_hour(),
        "quantity": log_bin("quantity", 1).cast("string"),
    }
    train, test = split_train_test(fact.withColumns(features), "rating", train_before)
    # Pre-aggregate identical feature rows: their mean rating, weighted by count, gives the same fit.
    rating_stats = materialize(
        train.groupBy(*features).agg(
            avg(col("rating").cast("double")).alias("label"),
            count("*").alias("weight"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )
    min_rating, max_rating, n_train = rating_stats.agg(
        F.min("lowest"), F.max("highest"), F.sum("weight")
    ).first()
    lower_bound = lit(min_rating).cast("double")
    upper_bound = lit(max_rating).cast("double")
    if min_rating == max_rating:
        return test.select(
            "invoice_id", "rating", lower_bound.alias("predicted_rating")
        )

    hasher = FeatureHasher(
        numFeatures=RATING_NUM_FEATURES, inputCols=list(features), outputCol="features"
    )
    # The penalty equals about ten neutral ratings per category, so it only shrinks rare categories.
    ridge = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=10 / n_train,
        standardization=False,
    )
    predictions = ridge.fit(hasher.transform(rating_stats)).transform(
        hasher.transform(test)
    )
    clipped_rating = greatest(lower_bound, least(upper_bound, "prediction"))
    return predictions.select(
        "invoice_id", "rating", clipped_rating.alias("predicted_rating")
    )


def impute_product_lines(fact: DataFrame, train_before: date) -> DataFrame:
    """Return `invoice_id`, `product_line` and `predicted_line` for every non-training invoice.

    Product lines differ in typical price and quantity, so the prediction is the most frequent line
    in the invoice's narrow price/quantity bin. If that bin is too sparse, it falls back to a wide
    price bin, and then to the global mode.
    """
    price = coalesce("unit_price", try_divide("cogs", "quantity"))
    quantity_bin = coalesce(log_bin("quantity", 0.45), lit(-1))
    bins = {
        "narrow": concat(log_bin(price, 0.15), lit("/"), quantity_bin),
        "wide": log_bin(price, 0.3).cast("string"),
    }
    global_bin = lit("everywhere")
    is_narrow = col("band").contains("/")
    train, test = split_train_test(fact.withColumns(bins), "product_line", train_before)
    bin_modes = materialize(
        train.select(explode(array(*bins, global_bin)).alias("band"), "product_line")
        .dropna()
        .groupBy("band", "product_line")
        .count()
        .groupBy("band")
        .agg(
            min_by("product_line", struct(-col("count"), "product_line")).alias("line"),
            F.sum("count").alias("size"),
        )
        .filter((col("size") >= MIN_BIN_INVOICES) | ~is_narrow)
        .drop("size")
    )
    for name in bins:
        test = join_lookup(test, bin_modes.toDF(name, f"{name}_line"), [name], "left")
    global_mode = bin_modes.filter(col("band") == global_bin).select("line").scalar()
    prediction = coalesce(*[f"{name}_line" for name in bins], global_mode)
    return test.select("invoice_id", "product_line", prediction.alias("predicted_line"))
