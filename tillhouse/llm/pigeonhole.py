"""Link similar 64-bit fingerprints by the generalised pigeonhole principle (Qin et al., ICDE 2018).

The bits are split into partitions, each with a radius of -1 or more. If the sum of `radius + 1`
exceeds the maximum Hamming distance, any two fingerprints within that distance are within the
radius in at least one bit partition. Any such allocation therefore finds every match, and the
cheapest is chosen from statistics over all fingerprints:

1. Correlated bits are grouped into the same partition, which keeps the others selective.
2. Histograms estimate the number of candidate pairs per partition and radius.
3. Dynamic programming allocates the radii. Partitions with radius -1 are skipped.

Each bit partition is bucketed by a subset of its bits (the `cell` column). A fingerprint is a
member of its home bucket and probes the buckets within the radius. Skewed buckets are split into
tiles of bounded size. Each tile verifies its candidates and emits a spanning forest of the matches
rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.texts import lengths_to_offsets, concat_ranges
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_package

BITS = 64

_HISTOGRAM_BITS = 8
_CANDIDATES_PER_BLOCK = 1 << 19

# Cost of one lookup, relative to verifying one candidate pair.
_PROBE_COST = 4


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, and how many of them may differ in a candidate pair."""

    bits: tuple[int, ...]
    radius: int


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, *, tile_rows: int = 8192
) -> DataFrame:
    """Return edges (`left`, `right`) spanning the components of pairs within `max_distance` bits.

    `fingerprints` must be materialized, with distinct 64-bit integers in `fingerprint`. Each task
    compares about `tile_rows` members at a time, regardless of how many fingerprints are similar.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    ship_package(fingerprints.sparkSession)
    n_fingerprints, partitions = plan_bit_partitions(fingerprints, max_distance)
    n_bucket_bits = math.ceil(math.log2(max(1, 4 * n_fingerprints / tile_rows)))

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(
            tile,
            partitions[key[0].as_py()],
            n_bucket_bits,
            key[1].as_py(),
            max_distance,
        )

    tiled = _assign_tiles(
        _route_to_buckets(fingerprints, partitions, n_bucket_bits), tile_rows
    )
    tiles = tiled.groupBy("part", "cell", "member_slice", "probe_slice")
    return tiles.applyInArrow(search_tile, "left bigint, right bigint")


def plan_bit_partitions(
    fingerprints: DataFrame, max_distance: int
) -> tuple[int, list[BitPartition]]:
    """Return the fingerprint count and the bit partitions with the lowest estimated search cost."""
    cooccurrences = _aggregate_bit_counts(
        fingerprints, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
    )
    n_fingerprints = int(cooccurrences[-1, -1])
    correlation = _compute_bit_correlation(cooccurrences)
    groupings = [
        group_bits(correlation, n_partitions)
        for n_partitions in range(1, max_distance + 2)
    ]
    chunks = sorted(
        {
            chunk
            for grouping in groupings
            for bits in grouping
            for chunk in batched(bits, _HISTOGRAM_BITS)
        }
    )
    histograms = _aggregate_bit_counts(
        fingerprints,
        lambda bits: _compute_histograms(bits, chunks),
        (len(chunks), 1 << _HISTOGRAM_BITS),
    )
    distributions = dict(
        zip(chunks, map(_compute_distance_distribution, histograms), strict=True)
    )

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        distance_probs = reduce(
            np.convolve,
            [distributions[chunk] for chunk in batched(bits, _HISTOGRAM_BITS)],
        )
        return [
            n_fingerprints**2 * distance_probs[: radius + 1].sum()
            + n_fingerprints
            * _PROBE_COST
            * sum(math.comb(len(bits), n) for n in range(radius + 1))
            for radius in range(max_distance + 1)
        ]

    allocations = [
        allocate_radii(list(map(estimate_costs, grouping)), max_distance)
        for grouping in groupings
    ]
    (_, radii), best_grouping = min(zip(allocations, groupings, strict=True))
    return n_fingerprints, [
        partition
        for partition in map(BitPartition, best_grouping, radii)
        if partition.radius >= 0
    ]


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[tuple[int, ...]]:
    """Partition the bits evenly, greedily adding the most correlated unassigned bit to each."""
    unassigned, partitions = list(range(BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            correlation_sums = correlation[
                np.ix_(unassigned, partition or unassigned)
            ].sum(axis=1)
            partition.append(unassigned.pop(int(correlation_sums.argmax())))
        # Put the least correlated bits first, since the leading bits form the bucket key.
        partitions.append(tuple(reversed(partition)))
    return partitions


def allocate_radii(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total `costs[partition][radius]` that finds all matches, and its radii."""
    best = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_units = [0.0, *partition_costs]
        best = {
            total: min(
                (cost + cost_by_units[total - used], (*radii, total - used - 1))
                for used, (cost, radii) in best.items()
                if used <= total
            )
            for total in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _aggregate_bit_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `count_fn` over all batches, each passed as a bit matrix with a row per fingerprint."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(math.prod(shape), np.int64)
        for batch in batches:
            raw_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
            total += count_fn(
                np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)
            ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total > 0]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(math.prod(shape))
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(shape)


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An appended column of ones gives the row count."""
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return (augmented.T @ augmented).astype(np.int64)


def _compute_bit_correlation(cooccurrences: np.ndarray) -> np.ndarray:
    """Return the absolute correlation matrix. Constant bits correlate fully with each other."""
    probs = cooccurrences / max(cooccurrences[-1, -1], 1)
    covariance = probs[:-1, :-1] - np.outer(probs[-1, :-1], probs[-1, :-1])
    stddev = np.sqrt(np.diag(covariance) + 1e-12)
    return (np.abs(covariance) + 1e-12) / np.outer(stddev, stddev)


def _compute_histograms(
    bits: np.ndarray, chunks: Sequence[tuple[int, ...]]
) -> np.ndarray:
    values = (np.packbits(bits[:, chunk], axis=1).ravel() for chunk in chunks)
    return np.array(
        [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
    )


def _compute_distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of pairs at each Hamming distance, over the bits of one histogram."""
    probs = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.bincount(distances.ravel(), np.outer(probs, probs).ravel())


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _enumerate_bit_flips(bits: Sequence[int], radius: int) -> list[tuple[int, ...]]:
    return [
        flipped
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    ]


def _route_to_buckets(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], n_bucket_bits: int
) -> DataFrame:
    """Route each fingerprint to its home bucket and higher ones within each partition's radius."""

    def route_partition(partition_id: int, partition: BitPartition) -> DataFrame:
        bits = partition.bits[:n_bucket_bits]
        flip_masks = np.array(
            [
                _build_bitmask(flipped)
                for flipped in _enumerate_bit_flips(bits, partition.radius)
            ],
            np.int64,
        )
        home_bucket = col("fingerprint").bitwiseAND(_build_bitmask(bits))
        bucket = home_bucket.bitwiseXOR(col("flip"))
        return (
            fingerprints.select("fingerprint", explode(lit(flip_masks)).alias("flip"))
            .filter(bucket >= home_bucket)
            .select(
                "fingerprint",
                lit(partition_id).alias("part"),
                bucket.alias("cell"),
                (bucket == home_bucket).alias("is_home"),
            )
        )

    return reduce(
        DataFrame.union,
        [
            route_partition(partition_id, partition)
            for partition_id, partition in enumerate(partitions)
        ],
    )


def _assign_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each bucket's members and probes into slices, with a tile per (member, probe) slice."""
    skewed_buckets = materialize(
        bucketed.groupBy("part", "cell")
        .agg(
            ceil(count_if("is_home") / tile_rows).alias("member_slices"),
            ceil(count("*") / (4 * tile_rows)).alias("probe_slices"),
        )
        .filter(greatest("member_slices", "probe_slices") > 1)
    )
    is_member = col("is_member")

    def salt_or_replicate(count_column: str, is_salted: Column) -> Column:
        n_slices = greatest(count_column, lit(1))
        salt = array(pmod(xxhash64("fingerprint"), n_slices))
        return explode(when(is_salted, salt).otherwise(sequence(lit(0), n_slices - 1)))

    member_flags = when(col("is_home"), lit([True, False])).otherwise(lit([False]))
    return (
        join_lookup(bucketed, skewed_buckets, ["part", "cell"], "left")
        .withColumn("is_member", explode(member_flags))
        .withColumn("member_slice", salt_or_replicate("member_slices", is_member))
        .withColumn("probe_slice", salt_or_replicate("probe_slices", ~is_member))
        .select(
            "part", "cell", "member_slice", "probe_slice", "is_member", "fingerprint"
        )
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_edges_in_tile(
    tile: pa.Table,
    partition: BitPartition,
    n_bucket_bits: int,
    bucket: int,
    max_distance: int,
) -> pa.Table:
    nodes, node_indices = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    is_member = tile["is_member"].to_numpy()
    members = node_indices[is_member]
    probes = node_indices[~is_member]
    key_bits = partition.bits[n_bucket_bits:]
    keys = nodes & _build_bitmask(key_bits)
    members = members[np.argsort(keys[members])]
    member_keys = keys[members]
    bucket_distances = _hamming_distance(
        nodes[probes] & _build_bitmask(partition.bits[:n_bucket_bits]), bucket
    )

    roots = np.arange(len(nodes))
    for flipped in _enumerate_bit_flips(key_bits, partition.radius):
        active_probes = probes[bucket_distances + len(flipped) <= partition.radius]
        lookup_keys = keys[active_probes] ^ _build_bitmask(flipped)
        starts = np.searchsorted(member_keys, lookup_keys)
        counts = np.searchsorted(member_keys, lookup_keys, "right") - starts
        block_ids = lengths_to_offsets(counts)[:-1] // _CANDIDATES_PER_BLOCK
        for block in np.split(
            np.arange(len(active_probes)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            left = np.repeat(active_probes[block], counts[block])
            right = members[concat_ranges(starts[block], counts[block])]
            is_match = _hamming_distance(nodes[left], nodes[right]) <= max_distance
            roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"left": nodes[has_parent], "right": nodes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each edge. Paths in `roots` are fully compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
