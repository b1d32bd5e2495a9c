"""End-to-end pipeline tests on synthetic documents with injected defects."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_prose, split_words
from tests.support import collect_dicts
from tillhouse.llm.corpus import read_table
from tillhouse.sources.parquet import create_local_df
from tillhouse.sources.scratch import materialize


def write_tables(spark, data_dir, documents, labels, items):
    tables = {
        "documents": corpus(spark, documents, "source string"),
        "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = generate_prose("item", 40)
    clean = {n: generate_prose(n, 100) for n in (*range(100), None)}
    low_quality = {
        n: generate_prose(n, 100).replace(" ", "$$$ ") for n in range(100, 130)
    }
    low_quality |= dict(enumerate(EDGE_CASE_TEXTS, 130))
    duplicates = {200: clean[1], 201: clean[2].upper()}
    contaminated = {300: f"{generate_prose(300, 99)} {benchmark_text}"}
    texts = clean | low_quality | duplicates | contaminated
    rows = [(*row, (None, "a", "b")[n % 3]) for n, row in enumerate(texts.items())]
    labels = [(n, int(n in clean)) for n in range(0, 130, 2)]
    data_dir = write_tables(
        spark, tmp_path, [*rows, rows[0]], labels, [(1, benchmark_text)]
    )

    docs = input_df = read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(collect_dicts(docs))
    filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row["doc_id"] for row in stage_rows) for stage_rows in results
    )
    assert filtered == Counter([0, *clean, *duplicates, *contaminated])
    assert deduplicated == Counter([*clean, *contaminated])
    assert decontaminated == Counter(list(clean))
    assert sum(len(split_words(row["text"])) for row in results[3]) == pytest.approx(
        15_150, abs=150
    )
    assert tokenized == mixed and max(mixed.values()) == 2
    assert all(row["token_ids"][-1] == 2 for row in results[4])


def test_empty_tables_yield_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
