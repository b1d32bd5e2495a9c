"""Test segment search against brute force, and toxicity on held-out rows. Insults are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import collect_by_key, collect_dicts
from tillhouse.llm import queries, toxicity
from tillhouse.llm.segments import maximal_segments
from tillhouse.sources.parquet import create_local_df

INSULTS = ("grumbok", "grumbokish", "snarfle", "zibwit")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_segments_by_brute_force(scores, low, high):
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left, right = (
        find_segments_by_brute_force(scores, *bounds)
        for bounds in ((low, start), (end, high))
    )
    return [*left, (start, end, total), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    actual = [
        (segment.start, segment.end, segment.score)
        for segment in maximal_segments(scores)
    ]
    assert actual == find_segments_by_brute_force(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def inject_insults(text):
        words = enumerate(text.split())
        return " ".join(
            rng.choice(INSULTS) if n % 25 == 9 else word for n, word in words
        )

    examples = [(generate_prose(n, 100), 0) for n in range(400)] + [
        (text, 0) for _, text in make_edge_case_rows(0)
    ]
    examples += [(inject_insults(generate_prose(-n, 100)), 1) for n in range(1, 50)] + [
        ("unlabelled", None)
    ]
    duplicated_text = inject_insults(generate_prose("copied", 100)) + " bystander"
    examples += [(f"{duplicated_text} copy{n}", 1) for n in range(60)]
    docs = corpus(spark, [(n, text) for n, (text, _) in enumerate(examples)] * 2)
    labels = create_local_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    return toxicity.fit_toxicity_model(docs, labels)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumbok é SNARFLE", "zibwit, you grumbokling"]
    text = f"😀 {generate_prose('a', 3000)} {passages[0]} {generate_prose('b', 3000)} {passages[1]}! {generate_prose('c', 9)}"
    scored = collect_by_key(
        toxicity.score_toxicity(corpus(spark, [(1, text), (2, "a bystander")]), model),
        "doc_id",
    )
    assert [
        text[span["start"] : span["end"]] for span in scored[1]["passages"]
    ] == passages
    assert scored[1]["score"] > 0.5 > scored[2]["score"] and not scored[2]["passages"]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored = collect_dicts(
        toxicity.score_toxicity(corpus(spark, make_edge_case_rows(0)), model)
    )
    assert len(scored) == len(make_edge_case_rows(0))
    assert all(0 < row["score"] < 0.5 and not row["passages"] for row in scored)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (None, 1)]])
def test_model_without_labelled_words_detects_no_toxicity(spark, labels):
    docs = corpus(spark, [(1, None), (2, " "), (None, "grumbok")])
    empty_model = toxicity.fit_toxicity_model(
        docs, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert not any(
        row["passages"]
        for row in collect_dicts(toxicity.score_toxicity(docs, empty_model))
    )
    assert (
        toxicity.score_toxicity(corpus(spark, [(1, "grumbok")]), empty_model)
        .first()
        .score
        < 0.5
    )
    assert toxicity.score_toxicity(corpus(spark, []), empty_model).isEmpty()


def test_held_out_accuracy(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    scored = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    # Some low-quality documents are labelled toxic even though no insults remain in their text.
    confusion_matrix = Counter(
        (label["toxic"], scored[label["doc_id"]]["predicted"])
        for label in read_sample_table(data_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
        and (label["quality"] or not label["toxic"])
    )
    assert (
        max(confusion_matrix[1, 0], confusion_matrix[0, 1])
        < 0.03 * confusion_matrix[1, 1]
    )
