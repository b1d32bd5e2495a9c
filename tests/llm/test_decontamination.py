"""Tests that compare winnowing-based decontamination with a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import (
    assert_native_plan,
    corpus,
    lowered,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import (
    collect_by_key,
    collect_dicts,
    get_physical_plan,
    session_setting,
)
from tillhouse.llm import decontamination, queries
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tillhouse.sources.parquet import create_local_df

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


def search_by_brute_force(texts, items):
    """Yield each text's word count, matched word positions and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        yield len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.fixture(params=["broadcast", "bloom filter", "shuffle"])
def any_join(spark, request):
    if request.param != "broadcast":
        request.getfixturevalue("no_broadcast")
    limit = {"broadcast": "10000000", "bloom filter": "1000", "shuffle": "-1"}[
        request.param
    ]
    with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
        yield


def test_finds_all_ngram_matches(spark, any_join):
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B,", "c-d", "É", "é"], k=n_words))

    items = [(n, " ".join(words_of(generate_text(n))[:n])) for n in range(2, 30)]
    items += [
        (1, "One!"),
        (100, "a " * 20),
        (100, generate_prose(1, 30)),
        (None, generate_prose(2, 30)),
    ]
    items += [(101, None), (102, "..."), (103, items[-1][1][:99]), items[20]]
    excerpts = [(text or "")[rng.randrange(6) :] for _, text in items * 3]
    rows = [
        (n, f"{generate_text(n % 9)} {excerpt} {generate_text(n % 7)}")
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(500, "a " * 5000), *make_edge_case_rows(1000)]
    results = decontamination.find_contamination(
        corpus(spark, rows), create_local_df(spark, items, ITEMS_SCHEMA)
    )
    assert_native_plan(results)
    results = collect_by_key(results, "doc_id")
    expected = search_by_brute_force([text for _, text in rows], items)
    for (doc_id, _), (n_words, hit_positions, item_ids) in zip(
        rows, expected, strict=True
    ):
        row = results[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            n for passage in row["passages"] for n in range(*passage.values())
        ] == hit_positions


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, item + " x" * 247),
        (2, item + " x" * 248),
        (None, item),
        (None, "x"),
        (3, None),
    ]
    docs = corpus(spark, rows * 2)
    clean_df = decontamination.drop_contaminated(
        docs, create_local_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in collect_dicts(clean_df)] == [
        rows[1],
        *rows[3:],
    ] * 2


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_items_df = create_local_df(spark, [], ITEMS_SCHEMA)
    items_df = create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            corpus(spark, [(1, "a")]), empty_items_df
        ).count()
        == 1
    )
    assert decontamination.find_contamination(corpus(spark, []), items_df).isEmpty()


def test_overlap_query_matches_brute_force_and_splits_each_text_once(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_table(sample_dir, "benchmark")
    ]
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert get_physical_plan(overlap_df).count("split(") == 1
    results = collect_by_key(overlap_df, "doc_id")
    assert any(row["contaminated"] for row in results.values())
    expected = search_by_brute_force([doc["text"] for doc in docs], items)
    for doc, (n_words, hit_positions, item_ids) in zip(docs, expected, strict=True):
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        actual = tuple(results[doc["doc_id"]].values())[1:]
        assert actual == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            contaminated,
        )
