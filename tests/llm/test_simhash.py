"""Test SimHash fingerprints, pigeonhole search and connected components against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    corpus,
    lowered,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    make_text_chunk,
    split_words,
)
from tests.support import collect_by_key, collect_dicts
from tillhouse.llm import pigeonhole, queries, simhash
from tillhouse.sources.parquet import create_local_df


def fingerprint_by_brute_force(text):
    words = split_words(lowered(text))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))


def find_components_by_brute_force(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return find_component_roots(len(values), np.argwhere(np.triu(adjacency)).tolist())


def make_fingerprint_table(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return signed, create_local_df(spark, zip(signed), "fingerprint bigint")


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(4, 8192), (4, 64), (7, 256), (0, 64)]
)
def test_linked_components_match_brute_force(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)

    def flip_random_bits(value, bits):
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_distance + 2))
        )

    values = [rng.getrandbits(64) for _ in range(600)] + [0, 2**64 - 1]
    for _ in range(1200):
        values.append(flip_random_bits(rng.choice(values), range(64)))
    values = list(
        {*values, *[flip_random_bits(values[0], range(0, 64, 4)) for _ in range(600)]}
    )
    signed, fingerprints_df = make_fingerprint_table(spark, values)
    links = pigeonhole.link_fingerprints(
        fingerprints_df, max_distance, tile_rows=tile_rows
    ).collect()
    node_ids = {value: n for n, value in enumerate(signed)}
    roots = find_component_roots(
        len(values), [(node_ids[left], node_ids[right]) for left, right in links]
    )
    assert roots == find_components_by_brute_force(values, max_distance)


def test_allocate_radii_minimises_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5)).cumsum(axis=1) ** 2
    valid = [radii for radii in product(range(-1, 5), repeat=3) if sum(radii) + 3 == 5]
    best = min(
        valid, key=lambda radii: sum(costs[n, r] for n, r in enumerate(radii) if r >= 0)
    )
    assert pigeonhole.allocate_radii(costs, 4)[1] == best


def test_correlated_bits_are_grouped_together():
    correlation = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * 0.9
    bit_groups = pigeonhole.group_bits(correlation, 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [fingerprint_by_brute_force(doc["text"]) for doc in docs]
    roots = find_components_by_brute_force(fingerprints, 4)
    groups = collect_by_key(queries.near_duplicate_groups(spark, sample_dir), "doc_id")
    assert len(set(roots)) < len(set(fingerprints)) < len(docs)
    assert [tuple(groups[doc["doc_id"]].values())[1:] for doc in docs] == [
        (f"{value:016x}", docs[root]["doc_id"])
        for value, root in zip(fingerprints, roots, strict=True)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    original = generate_prose("original", 3000)
    rows = make_edge_case_rows(0) + [
        (21, original),
        (20, original.upper() + " more"),
        (None, original),
    ]
    docs = corpus(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    id_counts = Counter(row["doc_id"] for row in collect_dicts(deduplicated_df))
    assert id_counts == Counter([0, 3, 4, 5, 6, 7, -5, None, 20])


def test_edge_case_fingerprints_match_brute_force():
    texts = [text for _, text in make_edge_case_rows(0)]
    actual = simhash.fingerprint_texts(make_text_chunk(texts), 4)["fingerprint"].view(
        np.uint64
    )
    assert actual.tolist() == list(map(fingerprint_by_brute_force, texts))
    assert simhash.fingerprint_texts(make_text_chunk([None]), 4)[
        "fingerprint"
    ].tolist() == [0]


def test_drop_near_duplicates_handles_empty_corpus(spark):
    assert simhash.drop_near_duplicates(corpus(spark, [])).isEmpty()
