"""Language model tests: counts against brute force, normalisation and held-out perplexity."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    corpus,
    lowered,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    split_words,
)
from tests.support import collect_by_key, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tillhouse.llm.log_bilinear import Examples, LogBilinear, Trainer


def tokenize(text):
    return [*split_words(lowered(text)), None]


def assert_counts_match_brute_force(row, text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (row["n_tokens"], row["n_known"]) == (
        len(tokens),
        sum(t in counts for t in tokens),
    )
    base_score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
    )
    assert row["base_score"] == pytest.approx(base_score, rel=1e-9)


def test_log_bilinear_model_learns_two_token_context_and_stays_normalised():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 11, (20_000, 2))
    ids = np.column_stack([contexts, (contexts[:, 0] + 1) % 11]).ravel()
    model = LogBilinear.untrained(np.bincount(ids), context=2, dimensions=16, seed=0)
    trainer = Trainer(model, learning_rate=0.2, n_noise=8, seed=(0,))
    trainer.learn(model.examples(ids, np.arange(0, len(ids) + 1, 3)), batch_size=128)
    candidates = Examples(np.tile([7, 3], (11, 1)), np.arange(11))
    probabilities = np.exp(trainer.model.log_probabilities(candidates))
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[4] > 0.8


def test_edge_case_scores_match_between_join_and_head_token_lookup(spark):
    train_rows = [
        (n, generate_prose(n, 200)) for n in range(100, 130)
    ] + make_edge_case_rows(0)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    rows = [*make_edge_case_rows(0), (50, "never seen " + generate_prose(50, 99))]
    texts, scores = dict(rows), []
    for head_tokens in (60, 10_000):
        config = TrainingConfig(vocabulary=50, head_tokens=head_tokens, phases=1)
        model = train_language_model(corpus(spark, train_rows), config)
        scored = collect_dicts(
            score_texts(corpus(spark, rows), model).orderBy("doc_id")
        )
        assert len(scored) == len(rows)
        for row in scored:
            assert_counts_match_brute_force(row, texts[row["doc_id"]], counts)
        scores.append([row["score"] for row in scored])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5) and max(scores[0]) < 0


def test_training_and_scoring_handle_empty_corpus(spark):
    model = train_language_model(corpus(spark, []))
    (row,) = collect_dicts(score_texts(corpus(spark, [(1, "word")]), model))
    assert_counts_match_brute_force(row, "word", Counter())
    assert row["score"] == pytest.approx(math.log10(0.25))
    assert score_texts(corpus(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc in docs
        if doc["doc_id"] not in held_out_ids
        for token in tokenize(doc["text"])
    )
    scored = collect_by_key(queries.language_model_scores(spark, sample_dir), "doc_id")
    for doc in docs:
        row = scored[doc["doc_id"]]
        assert (row["held_out"], row["train_tokens"]) == (
            doc["doc_id"] in held_out_ids,
            counts.total(),
        )
        assert_counts_match_brute_force(row, doc["text"], counts)
    score, base_score, n_tokens = (
        sum(scored[doc_id][name] for doc_id in held_out_ids)
        for name in ("score", "base_score", "n_tokens")
    )
    assert 10 ** ((base_score - score) / n_tokens) < 0.7
