"""Test encoding, token files and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    make_text_chunk,
)
from tests.support import (
    collect_by_key,
    collect_dicts,
    get_physical_plan,
    session_setting,
    work_done,
)
from tillhouse.llm import queries, recipe, token_counts, tokenizer
from tillhouse.llm.token_files import Layout, TokenFiles
from tillhouse.llm.tokenizer import Vocabulary

BYTE_LEVEL = recipe.TOKENIZER_FILE
WORD_LEVEL = "word_bpe_49k.json"
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    for name in (BYTE_LEVEL, WORD_LEVEL)
}
VOCABULARIES = {name: Vocabulary.load(name) for name in REFERENCE_TOKENIZERS}
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u1680\u2003\u3000aZé1.'😀…",
    " ",
    "\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_with_reference(text, name=BYTE_LEVEL):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False)


def assert_encoding_matches_reference(texts, name=BYTE_LEVEL):
    encoded = VOCABULARIES[name].encode(make_text_chunk(texts), with_offsets=True)
    text_offset = 0
    for row, text in enumerate(texts):
        row_slice = slice(*encoded.bounds[row : row + 2])
        expected = encode_with_reference(text, name)
        assert encoded.ids[row_slice].tolist() == expected.ids
        spans = zip(
            encoded.starts[row_slice] - text_offset,
            encoded.ends[row_slice] - text_offset,
            strict=True,
        )
        assert list(spans) == expected.offsets
        text_offset += len(text or "")


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_ids_and_offsets_match_reference(name, texts):
    assert_encoding_matches_reference(texts, name)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MAX_REMEMBERED_BYTES", 1000)
    for seed in range(4):
        assert_encoding_matches_reference([generate_prose(seed, 8000)])


def test_special_tokens_can_be_encoded_as_plain_text():
    vocabulary = Vocabulary.load(BYTE_LEVEL, special_as_text=True)
    ids = vocabulary.encode(make_text_chunk(["a <|endoftext|>"])).ids.tolist()
    assert (
        50256 not in ids
        and REFERENCE_TOKENIZERS[BYTE_LEVEL].decode(ids) == "a <|endoftext|>"
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_are_sorted_and_support_pushdown(
    spark, tmp_path, encoding, stored_as
):
    rows = [
        (7 * n, generate_prose(n, 300)) for n in range(200, 0, -1)
    ] + make_edge_case_rows(2000)
    rows.append((3, generate_prose("fills a row group", 60_000)))
    files = TokenFiles(spark, str(tmp_path / "ids"))
    layout = Layout(encoding, row_group_bytes=1 << 16, page_documents=8)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        files.write(corpus(spark, rows), VOCABULARIES[BYTE_LEVEL], 2, layout)
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = [[*encode_with_reference(text).ids, 2] for _, text in rows]
    stream = [token for ids in expected for token in ids]

    parts = [
        pq.ParquetFile(path)
        for path in sorted(Path(files.folder).glob("tokens/*.parquet"))
    ]
    assert len(parts) > 1 and max(part.num_row_groups for part in parts) > 1
    assert [
        ids for part in parts for ids in part.read()["token_ids"].to_pylist()
    ] == expected
    row_group = parts[1].metadata.row_group(0)
    assert row_group.column(0).has_column_index and row_group.column(4).has_offset_index
    assert stored_as in row_group.column(4).encodings

    documents = collect_dicts(files.documents().orderBy("start"))
    assert [row["doc_id"] for row in documents] == [doc_id for doc_id, _ in rows]
    for row in documents:
        assert stream[row["start"] : row["start"] + row["n_tokens"]] == row["token_ids"]
    for start, stop in (
        (5, 40_000),
        (200_001, 300_000),
        (len(stream), len(stream) + 9),
    ):
        range_rows = collect_dicts(files.between(start, stop).orderBy("start"))
        assert [token for row in range_rows for token in row["token_ids"]] == stream[
            start:stop
        ]
    with work_done(spark) as metrics:
        middle = documents[100]["start"]
        assert [
            row["doc_id"] for row in collect_dicts(files.between(middle, middle + 1))
        ] == [rows[100][0]]
    assert metrics["read"] < len(rows) / 4
    plan = get_physical_plan(files.documents().filter("doc_id = 7").select("start"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_corpus_produces_empty_token_files(spark):
    assert recipe.write_token_files(corpus(spark, [])).checksums().isEmpty()


def test_token_queries_match_reference_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    checksums = collect_by_key(queries.token_file_checksums(spark, data_dir), "doc_id")
    counts = collect_by_key(queries.section_token_counts(spark, data_dir), "doc_id")
    start = 0
    for doc in sorted(
        read_sample_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode_with_reference(doc["text"]).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert list(checksums[doc["doc_id"]].values()) == [
            doc["doc_id"],
            start,
            len(ids),
            checksum,
        ]
        start += len(ids)
        doc_counts = counts[doc["doc_id"]]
        section_counts = [
            doc_counts[f"{name}_tokens"] for name in ("lead", "body", "closing")
        ]
        assert sum(section_counts) == doc_counts["n_tokens"] == len(ids) - 1


def assign_tokens_by_brute_force(text, sections, rule, name):
    section_by_offset = {}
    valid_sections = [
        (s["start"], n) for n, s in enumerate(sections) if s and None not in s.values()
    ]
    for _, index in sorted((max(start, 0), index) for start, index in valid_sections):
        for offset in range(sections[index]["start"], sections[index]["end"]):
            section_by_offset.setdefault(offset, index)
    section_counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for span in encode_with_reference(text, name).offsets:
        overlaps = Counter(
            section_by_offset[offset]
            for offset in range(*span)
            if offset in section_by_offset
        )
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        for index, overlap in overlaps.items():
            assigned_index = {"first": [*overlaps][0], "last": [*overlaps][-1]}.get(
                rule
            )
            if rule == "largest":
                assigned_index = max(overlaps, key=overlaps.get)
            section_counts[index] += (
                overlap / overlaps.total()
                if assigned_index is None
                else assigned_index == index
            )
    return section_counts, n_crossing, n_outside


@pytest.mark.parametrize(
    ("rule", "name"),
    [
        ("last", WORD_LEVEL),
        *[(rule, BYTE_LEVEL) for rule in ("first", "largest", "proportional")],
    ],
)
def test_section_token_counts_match_brute_force(spark, rule, name):
    rng = random.Random(rule)

    def make_random_section():
        start = rng.randrange(-3, 70)
        end = rng.choice([None, start - 1, start + 1, start + 2, start + 3, start + 20])
        return rng.choice([None, *[{"name": "s", "start": start, "end": end}] * 9])

    texts = [*EDGE_CASE_TEXTS, *[generate_prose(n, 12) + " 😀é" for n in range(60)]]
    rows = [
        (n, text, [make_random_section() for _ in range(rng.randrange(30))])
        for n, text in enumerate(texts)
    ]
    docs = corpus(
        spark,
        [*rows, (None, "no sections", None)],
        "spans array<struct<name: string, start: int, end: int>>",
    )
    content = token_counts.SectionedText(col("text"), col("spans"))
    counts = collect_by_key(
        token_counts.count_tokens(docs, content, VOCABULARIES[name], rule), "doc_id"
    )
    assert counts[None]["n_outside"] == counts[None]["n_tokens"] == 2
    for doc_id, text, sections in rows:
        section_counts, n_crossing, n_outside = assign_tokens_by_brute_force(
            text, sections, rule, name
        )
        actual = counts[doc_id]
        assert [s["tokens"] if s else 0 for s in actual["sections"]] == pytest.approx(
            section_counts
        )
        assert (actual["n_crossing"], actual["n_outside"]) == (n_crossing, n_outside)


def test_fields_are_tokenized_after_concatenation(spark):
    rows = [
        (1, "inter", "national"),
        (1, "inter", "national"),
        (2, None, " a" * 100_000),
    ]
    content = token_counts.concat_fields(
        {"a": col("text"), "b": col("rest")}, separator=""
    )
    docs = corpus(spark, rows, "rest string")
    counts_df = token_counts.count_tokens(docs, content, VOCABULARIES[BYTE_LEVEL])
    actual = counts_df.select("n_tokens", "n_crossing", "sections.tokens").collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, [0, 1]),
        (1, 1, [0, 1]),
        (100_000, 0, [0, 100_000]),
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    empty_df = corpus(spark, [], "rest string")
    assert token_counts.count_tokens(
        empty_df, content, VOCABULARIES[BYTE_LEVEL]
    ).isEmpty()
