"""Record linkage for invoice ids that refer to the same sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse import invoice
from tillhouse.functions.logic import all_true
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

# Raw rows that match exactly on all of these columns represent the same sale.
SALE_KEY_COLUMNS = (
    "city_text",
    "date_text",
    "time_text",
    "product_line_text",
    "total_text",
)


def cluster_linked_invoices(raw: DataFrame) -> DataFrame:
    """Return each id that shares a sale with another, with its cluster's minimum id and size.

    Links are transitive: an id that was corrected and then re-keyed connects the ids of both
    versions. Each id is linked to the sale's minimum id instead of to every other id, so there are
    never more edges than rows.
    """
    is_complete = invoice.has_id() & all_true(
        col(name) != "" for name in SALE_KEY_COLUMNS
    )
    sales = raw.filter(is_complete).select(
        *SALE_KEY_COLUMNS, col("invoice_id_text").alias("left")
    )
    duplicate_sales = (
        sales.groupBy(*SALE_KEY_COLUMNS)
        .agg(F.min("left").alias("right"), F.max("left").alias("last"))
        .filter(col("right") != col("last"))
        .drop("last")
    )
    edges = join_lookup(sales, materialize(duplicate_sales), SALE_KEY_COLUMNS)
    members = connected_components(edges.select("left", "right"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"]).select(
        col("node").alias("invoice_id"), "cluster_id", "cluster_size"
    )
