"""Tests for per-source targets and hash-threshold sampling, using a sort-based reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tests.llm.support import corpus, make_edge_case_rows, split_words
from tests.support import collect_dicts, get_physical_plan
from tillhouse.llm import queries, recipe
from tillhouse.llm.mixing import CorpusMix, cyclic_weights, named_weights


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"Z": 10, "a": 500, "é": 190, None: 300}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    decisions = collect_dicts(
        recipe.plan_mix(corpus(spark, rows, "source string")).decisions()
    )
    targets = {row["source"]: row["target"] for row in decisions}
    assert targets == pytest.approx({"Z": 20, "a": 500, "é": 380, None: 600})


def test_threshold_sampling_matches_sorting_and_is_monotonic_in_budget(
    spark, either_join
):
    rng = random.Random(1)
    rows = [(n, None, rng.choice("aaaabcd"), rng.randrange(50)) for n in range(20_000)]
    docs = corpus(spark, rows, "source string, tokens int")
    mix = CorpusMix(
        docs, cyclic_weights([3, 1, 2]), budgets=[0.1, 0.7, 1.5], size=col("tokens")
    )
    sort_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    decisions = collect_dicts(mix.decisions().orderBy(sort_key, "budget"))
    for group in group_rows(decisions, "source", "budget").values():
        prefix_sums = [0, *accumulate(row["size"] for row in group * 2)]
        min_error = min(
            abs(prefix_sum - group[0]["target"]) for prefix_sum in prefix_sums
        )
        assert abs(
            sum(row["taken"] for row in group) - group[0]["target"]
        ) == pytest.approx(min_error)
    for group in group_rows(decisions, "doc_id").values():
        assert (
            0
            <= group[0]["taken"]
            <= group[1]["taken"]
            <= group[2]["taken"]
            <= 2 * group[0]["size"]
        )


def test_mix_emits_planned_copies_and_preserves_columns(spark):
    rows = [
        (*row, (None, "x")[n % 2]) for n, row in enumerate(make_edge_case_rows(0) * 2)
    ]
    rows.append((99, "", "void"))
    docs = corpus(spark, rows, "source string")
    mix = recipe.plan_mix(docs)
    decisions = collect_dicts(mix.decisions())
    sampled_df = mix.documents()
    assert sorted(row["size"] for row in decisions) == sorted(
        len(split_words(row[1])) for row in rows
    )
    expected = Counter(row["doc_id"] for row in decisions for _ in range(row["copies"]))
    assert (
        Counter(row["doc_id"] for row in collect_dicts(sampled_df)) == expected
        and 99 not in expected
    )
    assert sampled_df.columns == docs.columns and "Sort" not in get_physical_plan(
        sampled_df
    )


def test_source_with_null_or_duplicate_ids_meets_target(spark):
    ids = {"missing": None, "same": 7}
    rows = [(ids[source], f"text {n}", source) for source in ids for n in range(500)]
    docs = corpus(spark, rows, "source string")
    sampled_rows = collect_dicts(
        CorpusMix(docs, cyclic_weights([1]), budgets=[0.4]).documents()
    )
    assert Counter(row["source"] for row in sampled_rows) == {
        "missing": 200,
        "same": 200,
    }


def test_excludes_unweighted_sources_and_caps_oversized_budget(spark):
    docs = corpus(spark, [(1, "a b", "kept"), (2, "c d e", "other")], "source string")
    decisions = collect_dicts(
        CorpusMix(docs, named_weights({"kept": 1.0}), budgets=[9]).decisions()
    )
    assert {row["doc_id"]: row["taken"] for row in decisions} == {1: 4, 2: 0}


def test_empty_corpus_yields_empty_mix(spark):
    assert recipe.plan_mix(corpus(spark, [], "source string")).documents().isEmpty()


def test_source_mix_query_meets_targets_within_half_max_document_size(
    spark, sample_dir
):
    source_groups = group_rows(
        collect_dicts(queries.source_mix(spark, sample_dir)), "source"
    ).values()
    total_size = sum(row["size"] for group in source_groups for row in group)
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        1.5 * total_size
    )
    for group in source_groups:
        error = sum(row["taken"] for row in group) - group[0]["target"]
        assert abs(error) <= max(row["size"] for row in group) / 2
