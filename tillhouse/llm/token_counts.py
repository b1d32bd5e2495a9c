"""Counts tokens per field or section of a document, so that the counts sum to the document total.

Encoding each field separately gives different tokens than a model will see, because tokens can
cross field boundaries. Instead, each document is encoded once, token spans are joined to the
sections they overlap, and an explicit rule allocates tokens that overlap several, all in one scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    lit,
    nullifzero,
    regexp_instr,
    struct,
    substring_index,
    when,
    zip_with,
)

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    make_text_udf,
)
from tillhouse.llm.tokenizer import CHUNK_BYTES, Vocabulary

# How to allocate a token that overlaps several sections: to the first, to the last, to the one with
# the largest overlap in code points (the first, on a tie), or to each in proportion to its overlap.
AllocationRule = Literal["first", "last", "largest", "proportional"]

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, tokens array<double>"
)


class SectionedText(NamedTuple):
    """A text and its sections as (`name`, `start`, `end`): 0-based, half-open code point ranges."""

    text: Column
    sections: Column


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n\n"
) -> SectionedText:
    """Concatenate fields into a text with one section per field, treating nulls as empty."""
    values = [null_to_empty(value) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_make_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return SectionedText(concat_ws(separator, *values), array(*sections))


def split_prose_sections(text: Column) -> SectionedText:
    """Split prose into lead (first sentence or line), body and closing (last line if multiline)."""
    text = null_to_empty(text)
    length = F.length(text)
    lead_end = coalesce(nullifzero(regexp_instr(text, lit(r"[.!?]\s|\n"))) + 1, length)
    last_line_start = length - F.length(substring_index(text, "\n", -1))
    body_end = when(last_line_start == 0, length).otherwise(
        greatest(last_line_start, lead_end)
    )
    offsets = (lit(0), lead_end, body_end, length)
    return SectionedText(
        text,
        array(*map(_make_section, ("lead", "body", "closing"), offsets, offsets[1:])),
    )


def count_tokens(
    docs: DataFrame,
    content: SectionedText,
    vocabulary: Vocabulary,
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_crossing`, `n_outside` and `sections` for each row.

    Each section gains a `tokens` count. These counts plus `n_outside` (tokens in no section) sum to
    `n_tokens` under every rule. `n_crossing` counts the tokens that overlap several sections.

    Sections may be in any order and are clipped to the text. Overlapping text is assigned to the
    section that starts first or, on a tie, is listed first. Null sections, sections with a null
    bound, and null or empty texts have no tokens. Each row is counted independently, even if its id
    is null or duplicated.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"unknown rule {rule!r}")
    compute = partial(_count_section_tokens, vocabulary, rule)
    count_udf = make_text_udf(docs.sparkSession, compute, _COUNTS_SCHEMA, CHUNK_BYTES)
    sections = zip_with(
        "sections",
        "counted.tokens",
        lambda section, tokens: section.withField("tokens", tokens),
    )
    return (
        docs.select(
            "doc_id",
            content.text.alias("text"),
            content.sections.cast(_SECTIONS_SCHEMA).alias("sections"),
        )
        .withColumn("counted", count_udf("text", "sections"))
        .select(
            "doc_id",
            "counted.n_tokens",
            "counted.n_crossing",
            "counted.n_outside",
            sections.alias("sections"),
        )
    )


def _make_section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_section_tokens(
    vocabulary: Vocabulary, rule: AllocationRule, texts: TextBatch, sections: pa.Array
) -> dict[str, object]:
    tokens = vocabulary.encode(texts, with_offsets=True)
    n_sections = pc.fill_null(sections.value_lengths(), 0).to_numpy()
    starts, ends, section_idx = _disjoint_spans(
        texts, sections.flatten(), parent_indices(n_sections)
    )

    # Tokens and spans are both sorted, so each span overlaps a contiguous range of tokens.
    range_starts = np.searchsorted(tokens.ends, starts, "right")
    range_stops = np.maximum(np.searchsorted(tokens.starts, ends), range_starts)
    # Tokens at either end may be shared with adjacent spans. Inner tokens overlap only this span.
    inner_starts = np.clip(np.append(0, range_stops)[:-1], range_starts, range_stops)
    inner_stops = np.clip(
        np.append(range_starts, len(tokens.ids))[1:], inner_starts, range_stops
    )
    shared_starts = np.column_stack([range_starts, inner_stops]).ravel()
    shared_counts = np.column_stack(
        [inner_starts - range_starts, range_stops - inner_stops]
    ).ravel()
    span_idx = parent_indices(shared_counts) // 2
    token_idx = concat_ranges(shared_starts, shared_counts)
    overlap_starts = np.maximum(starts[span_idx], tokens.starts[token_idx])
    overlap = np.minimum(ends[span_idx], tokens.ends[token_idx]) - overlap_starts

    crossing_tokens, crossing_idx = np.unique(token_idx, return_inverse=True)
    allocated = np.zeros(n_sections.sum())
    allocated[section_idx] = inner_stops - inner_starts
    np.add.at(
        allocated,
        section_idx[span_idx],
        _allocation_weights(rule, crossing_idx, span_idx, overlap),
    )
    n_tokens = np.diff(tokens.bounds)
    n_inside = (
        np.bincount(parent_indices(n_sections), allocated, len(texts))
        .round()
        .astype(np.int64)
    )
    return {
        "n_tokens": n_tokens,
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, tokens.bounds)),
        "n_outside": n_tokens - n_inside,
        "tokens": list_array(allocated, lengths_to_offsets(n_sections)),
    }


def _disjoint_spans(
    texts: TextBatch, sections: pa.Array, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted, disjoint, non-empty spans as chunk offsets, with their section indices."""
    text_offsets = texts.code_points_before()[texts.bounds]
    lengths = np.diff(text_offsets)[text_idx]
    starts, ends = (
        text_offsets[text_idx]
        + np.clip(pc.fill_null(pc.struct_field(sections, name), default), 0, lengths)
        for name, default in (("start", len(texts.data)), ("end", 0))
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    starts = np.maximum(starts, np.append(0, np.maximum.accumulate(ends))[:-1])
    is_nonempty = starts < ends
    return starts[is_nonempty], ends[is_nonempty], order[is_nonempty]


def _allocation_weights(
    rule: AllocationRule,
    crossing_idx: np.ndarray,
    span_idx: np.ndarray,
    overlap: np.ndarray,
) -> np.ndarray:
    """Return the fraction of the token allocated to the span for each (crossing token, span)."""
    if rule == "proportional":
        return overlap / np.bincount(crossing_idx, overlap)[crossing_idx]
    sort_key = {"first": span_idx, "last": -span_idx, "largest": -overlap}[rule]
    order = np.lexsort((span_idx, sort_key, crossing_idx))
    weights = np.zeros(len(crossing_idx))
    weights[order[np.diff(crossing_idx[order], prepend=-1) != 0]] = 1
    return weights
