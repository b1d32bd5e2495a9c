"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`left`, `right`) with its `component`, a member node's id.

    In each iteration, every node picks the node with the lowest hash within two hops as its
    leader, and the graph is contracted to the edges between leaders. A star collapses in one
    iteration and a chain loses two thirds of its length, so few iterations are needed and each is
    smaller than the last. Each is materialized to truncate lineage. Nodes with only self-loops
    are excluded.
    """
    leader_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        for endpoint in ("left", "right"):
            joined = join_lookup(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.withColumn(endpoint, col("leader")).drop("leader")
        edges = _normalize_edges(edges)

    labels = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    left, right = col("left"), col("right")
    ordered = edges.filter(left != right).select(
        least(left, right).alias("left"), greatest(left, right).alias("right")
    )
    return materialize(ordered.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("name"))

    def pick_leader(df: DataFrame, candidate: Column) -> DataFrame:
        return materialize(
            df.groupBy("node").agg(F.min(candidate)["name"].alias("leader"))
        )

    neighbors = edges.toDF("node", "next").union(edges.select("right", "left"))
    one_hop = pick_leader(neighbors, least(sort_key("node"), sort_key("next")))
    return pick_leader(
        join_lookup(neighbors, one_hop.toDF("next", "leader"), ["next"]),
        sort_key("leader"),
    )
