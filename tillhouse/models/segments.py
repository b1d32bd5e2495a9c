"""Segment purchases by k-means clustering on log price and log quantity."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    log,
)

from tillhouse.models.features import log_amount
from tillhouse.sources.scratch import materialize

# Width of a grid cell, on the log scale of both features.
CELL_SIZE = 0.02

_FEATURE_COLUMNS = ("price_level", "quantity_level")


def segment_purchases(fact: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign a `segment_no` to every invoice with a price and quantity; segment 1 is the cheapest.

    K-means runs on the centroids of fine grid cells, weighted by invoice count. The fact table is
    therefore scanned only twice: once to aggregate the grid and once to assign segments.
    """
    points = fact.filter((col("unit_price") >= 0) & (col("quantity") > 0)).select(
        "invoice_id",
        log_amount("unit_price").alias(_FEATURE_COLUMNS[0]),
        log("quantity").alias(_FEATURE_COLUMNS[1]),
    )
    cells = materialize(
        points.groupBy(
            *[
                floor(col(name) / CELL_SIZE).alias(f"{name}_cell")
                for name in _FEATURE_COLUMNS
            ]
        )
        .agg(
            count("*").alias("weight"),
            *[avg(name).alias(name) for name in _FEATURE_COLUMNS],
            *[avg(col(name) ** 2).alias(f"{name}_square") for name in _FEATURE_COLUMNS],
        )
        .sortWithinPartitions(*[f"{name}_cell" for name in _FEATURE_COLUMNS])
    )
    n_cells = cells.count()
    if n_cells < 2:
        return points.select("invoice_id", lit(1).alias("segment_no"))

    scaled_features = _standardise_features(cells)
    kmeans = KMeans(
        k=min(n_segments, n_cells), weightCol="weight", seed=seed, maxIter=100, tol=0.01
    )
    model = kmeans.fit(
        cells.select(
            "weight", array_to_vector(array(scaled_features)).alias("features")
        )
    )
    distances = array(
        [
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centroid, strict=True)
            )
            for centroid in sorted(
                centroid.tolist() for centroid in model.clusterCenters()
            )
        ]
    )
    nearest_cluster = array_position(distances, array_min(distances))
    return points.select("invoice_id", nearest_cluster.cast("int").alias("segment_no"))


def _standardise_features(cells: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance over all invoices, or to 0 if constant."""

    def weighted_mean(name: str) -> Column:
        return (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)

    means = cells.agg(
        *[
            weighted_mean(name + suffix)
            for name in _FEATURE_COLUMNS
            for suffix in ("", "_square")
        ]
    ).first()
    variances = {
        name: means[f"{name}_square"] - means[name] ** 2 for name in _FEATURE_COLUMNS
    }
    return [
        (
            (col(name) - means[name]) / math.sqrt(variance)
            if variance > 1e-12
            else lit(0.0)
        )
        for name, variance in variances.items()
    ]
