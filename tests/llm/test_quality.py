"""Quality filter tests: statistics against brute force, and boosted trees on held-out rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    read_sample_table,
    make_text_chunk,
    split_words,
)
from tests.support import collect_by_key, get_physical_plan
from tillhouse.llm import quality
from tillhouse.llm.boosting import fit_forest
from tillhouse.llm.corpus import read_table
from tillhouse.sources.parquet import create_local_df


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "a b a b a ",
    "\n",
    "\r",
    "é#",
    "😀",
    "\xa0",
    "\x1c",
    "c\nc\n",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_counts_match_brute_force(texts):
    metrics = quality.HeuristicRules().measure(make_text_chunk(texts))
    actual = zip(
        *[metrics[name] for name in (*quality.COUNTS, "base_failed")], strict=True
    )
    assert list(actual) == list(map(counts_by_brute_force, texts))


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1]) > 0.6
    ) * 1.0

    def compute_deltas(forest, feature_index):
        samples = np.repeat(rng.random((50, 3)), 40, axis=0)
        samples[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probability(samples).reshape(50, 40))

    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        (unconstrained.probability(features) > 0.5) == labels
    ).mean() > 0.9 and compute_deltas(unconstrained, 0).min() < 0
    assert (
        compute_deltas(constrained, 0).min()
        >= 0
        >= compute_deltas(constrained, 1).max()
        and compute_deltas(constrained, 0).max() > 0
    )


def test_quality_model_has_low_error_rates_on_held_out_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    model = quality.fit_quality_model(docs, labels, max_training_rows=1500)
    predictions = collect_by_key(quality.score_quality(docs, model), "doc_id")
    confusion_matrix = Counter(
        (label["quality"], predictions[label["doc_id"]]["kept"])
        for label in read_sample_table(data_dir, "labels")
        if label["doc_id"] % 2 and not predictions[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_edge_case_rows_fall_back_to_base_rules_without_usable_labels(spark):
    rows = make_edge_case_rows(0)
    docs = corpus(spark, rows)
    labels = create_local_df(
        spark, [(-5, None), (None, 0), (0, 0)], "doc_id bigint, quality int"
    )
    model = quality.fit_quality_model(docs, labels)
    scored_df = quality.score_quality(docs, model).drop("probability")
    expected = [(doc_id, *counts_by_brute_force(text)) for doc_id, text in rows]
    assert Counter(map(tuple, scored_df.collect())) == Counter(
        (*row, not row[-1]) for row in expected
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert filtered_df.count() == sum(not row[-1] for row in expected) == 4
    empty_df = corpus(spark, [])
    assert quality.score_quality(
        empty_df, quality.fit_quality_model(empty_df, labels)
    ).isEmpty()
