"""Forecast daily revenue per city as a baseline for future loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.amounts import to_money, sum_money
from tillhouse.sources.scratch import materialize

# Half-life of the exponential decay used to weight past weeks.
HALF_LIFE_WEEKS = 8

# Invoice count at which a city's weekly seasonality and the chain-wide prior have equal weight.
SEASONALITY_PRIOR_INVOICES = 2000


def forecast_revenue(
    fact: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and forecast daily revenue from `start_date` for each city with earlier sales.

    The forecast is the city's exponentially weighted average weekly revenue times the weekday's
    share of weekly invoices. Sales on or after `start_date` do not affect it.
    """
    start = lit(str(start_date)).cast("date")
    daily_sales = materialize(
        fact.dropna(subset=["city", "date"])
        .groupBy("city", datediff("date", start).alias("day"))
        .agg(count("*").alias("invoices"), sum_money("total").alias("revenue"))
    )
    day = col("day")
    weekday = pmod("day", lit(7))
    history = daily_sales.filter(day < 0)

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weeks_ago = floor((-day - 1) / 7)
    # Include weeks without sales in the total weight, back to the city's first week.
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    weekday_counts = array(
        *[F.sum(when(weekday == n, col("invoices"))) for n in range(7)]
    )
    seasonality = struct(
        weekday_counts.alias("by_weekday"), F.sum("invoices").alias("invoices")
    )
    city_stats = history.groupBy("city").agg(
        (F.sum(F.pow(decay, weeks_ago) * col("revenue")) / total_weight).alias(
            "weekly"
        ),
        seasonality.alias("own"),
    )

    city_counts = col("own")
    chain_counts = col("chain")
    chain_share = (
        zeroifnull(chain_counts["by_weekday"][weekday]) / chain_counts["invoices"]
    )
    share = (
        zeroifnull(city_counts["by_weekday"][weekday])
        + SEASONALITY_PRIOR_INVOICES * chain_share
    ) / (city_counts["invoices"] + SEASONALITY_PRIOR_INVOICES)
    return (
        city_stats.withColumn("chain", history.agg(seasonality).scalar())
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_sales, ["city", "day"], "left")
        .select(
            "city",
            date_add(start, day).alias("date"),
            to_money(col("revenue")).alias("actual_revenue"),
            greatest(col("weekly") * share, lit(0.0)).alias("forecast_revenue"),
        )
    )
