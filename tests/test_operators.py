"""Test generic operators against brute force on skewed data, with broadcast and shuffle joins."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    repeat,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import collect_by_key, collect_dicts, session_setting
from tillhouse.operators.asof import nearest_events
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
    join_salted,
)
from tillhouse.operators.quantiles import histogram_median
from tillhouse.operators.running import with_row_number
from tillhouse.operators.sampling import stratified_sample
from tillhouse.sources.parquet import create_local_df


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_handles_hot_rare_null_and_unmatched_keys(spark, how):
    keys = ["hot"] * 300 + [None] * 50 + ["hot and unknown"] * 50 + [*"abcxyz"]
    values = {"hot": 1, None: 2, "a": 3, "b": None, "unused": 4}
    df = create_local_df(spark, [(key,) for key in keys], "key string")
    lookup_df = create_local_df(spark, values.items(), "key string, value int")
    expected = [
        (key, values.get(key)) for key in keys if how == "left" or key in values
    ]
    assert Counter(join_lookup(df, lookup_df, ["key"], how).collect()) == Counter(
        expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_spreads_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(key)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_lookup(df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    key = greatest(col("id"), lit(199)).alias("key")
    left_df, right_df = (
        spark.range(210).select(key, col("id").alias(name)) for name in "ab"
    )
    joined_df = join_salted(left_df, right_df, "key", tile_rows=20).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_dicts(joined_df)
    assert len(rows) == len({(row["a"], row["b"]) for row in rows}) == 200 * 200 + 10
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


def test_broadcast_limit_is_measured_in_bytes_not_rows(spark):
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "10000"):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).select(repeat(lit("x"), 10_000).alias("text"))
        )


def test_row_numbers_are_consecutive_across_blocks_and_gaps(spark, rng):
    positions = {
        rng.randrange(-(10**scale), 10**scale)
        for scale in (2, 7, 18)
        for _ in range(100)
    }
    rows = sorted((rng.choice("aab"), position) for position in positions)
    numbered_df = with_row_number(
        create_local_df(spark, rows, "g string, p bigint"),
        by=["g"],
        position=col("p"),
        name="n",
    )
    expected = [(g, p, sum(h == g and q <= p for h, q in rows)) for g, p in rows]
    assert sorted(numbered_df.collect()) == expected


def test_histogram_median_returns_lower_median(spark, rng):
    def random_price() -> Decimal:
        return Decimal(rng.choice([5, rng.randrange(-(10**9), 10**9)])) / 100

    groups = {
        str(size): [random_price() for _ in range(size)] for size in (1, 2, 3, 10, 201)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    histogram_df = (
        create_local_df(spark, rows, "g string, v decimal(10,2)")
        .groupBy("g", "v")
        .count()
    )
    expected = {
        group: sorted(values)[(len(values) - 1) // 2]
        for group, values in groups.items()
    }
    assert (
        dict(histogram_median(histogram_df, ["g"], "v", "median").collect()) == expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_finds_nearest_event_at_any_distance(
    spark, rng, direction, inclusive
):
    def generate_events(count: int) -> list[tuple[str, datetime]]:
        offsets = [
            rng.randrange(-5, 5) * 10 ** rng.choice([0, 7, 12, 15])
            for _ in range(count)
        ]
        return [
            (rng.choice("ab"), datetime(1970, 1, 1) + timedelta(microseconds=n))
            for n in offsets
        ]

    def find_nearest(group: str, probe_time: datetime) -> datetime | None:
        candidates = [
            time
            for g, time in events
            if g == group and (inclusive or time != probe_time)
        ]
        if direction == "backward":
            return max(
                (time for time in candidates if time <= probe_time), default=None
            )
        return min((time for time in candidates if time >= probe_time), default=None)

    probes = generate_events(200)
    events = generate_events(30)
    result_df = nearest_events(
        create_local_df(spark, [*probes, ("a", None)], "g string, asked timestamp_ntz"),
        create_local_df(spark, events, "g string, happened timestamp_ntz"),
        probe_time="asked",
        event_time="happened",
        direction=direction,
        inclusive=inclusive,
        by=["g"],
    )
    expected = [
        (group, probe_time, find_nearest(group, probe_time))
        for group, probe_time in set(probes)
    ]
    assert Counter(tuple(row.values()) for row in collect_dicts(result_df)) == Counter(
        expected
    )


@pytest.mark.usefixtures("either_join")
def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    edges = [(n, n + 1) for n in range(1000)] + [(2000, n) for n in range(2001, 3000)]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(150)
    ] * 2
    component_by_node: dict[int, set[int]] = {}
    for left, right in edges:
        if left != right:
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_local_df(spark, [*edges, (9000, 9000)], "left int, right int")
    )
    components = (
        result_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(tuple(nodes) for _, nodes in components) == sorted(
        {tuple(sorted(nodes)) for nodes in component_by_node.values()}
    )


@pytest.mark.usefixtures("either_join")
def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    sizes = {"huge": 30_001, "even": 200, None: 101, "single": 1, "pair": 2}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    df = create_local_df(spark, enumerate(strata), "key int, stratum string")
    ranked_rows = collect_dicts(
        df.orderBy(shiftrightunsigned(xxhash64(lit(0), "key"), 1))
    )
    expected = {}
    for stratum, size in sizes.items():
        sampled_rows = [row for row in ranked_rows if row["stratum"] == stratum][
            : math.ceil(size / 100)
        ]
        stratum_stats = {"stratum_cnt": size, "weight": size / len(sampled_rows)}
        expected |= {row["key"]: row | stratum_stats for row in sampled_rows}
    for input_df in (df, df.repartition(5)):
        assert (
            collect_by_key(
                stratified_sample(input_df, "stratum", "key", one_in=100), "key"
            )
            == expected
        )
