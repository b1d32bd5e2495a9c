"""Score document quality with heuristic rules and boosted trees over text statistics.

The features are language-agnostic and use no word lists. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tillhouse.llm.boosting import BoostingConfig, Forest, fit_forest
from tillhouse.llm.corpus import labelled_sample
from tillhouse.llm.texts import (
    WHITE_SPACE,
    TextSpans,
    TextBatch,
    parent_indices,
    make_text_udf,
)

# Model features and their monotonic constraints: increasing (1), decreasing (-1) or none (0).
FEATURES = {
    "log_words": 1,
    "symbols_per_word": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "digit_share": -1,
    "letter_share": 1,
    "capital_share": 0,
    "stops_per_word": 0,
    "mean_word_chars": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "words_per_line": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Byte classes to count. A non-ASCII code point counts as one lowercase letter.
_BYTE_CLASSES = {
    "other": b"",
    "uncounted": WHITE_SPACE + bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "digit": string.digits.encode(),
    "capital": string.ascii_uppercase.encode(),
    "small": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "stop": b".!?",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if value in members
        ),
        0,
    )
    for value in range(256)
)
_LINE_BYTES = bytes(value != ord("\n") for value in range(256))
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class HeuristicRules:
    """Rules that reject texts with too few words, or too many words in repeated n-grams."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30

    def measure(self, texts: TextBatch) -> dict[str, np.ndarray]:
        """Compute the `COUNTS`, `FEATURES` and `base_failed` flag for each text."""
        words = texts.runs()
        word_ids, _ = words.encoded()
        n_words = words.counts
        text_indices = parent_indices(words.counts)
        byte_counts = _count_byte_classes(texts)
        word_chars = np.diff(texts.bounds) - byte_counts["uncounted"]
        n_lines, n_dup_lines = _count_lines(texts, words)
        is_repeated = _in_repeated_ngram(text_indices, word_ids, self.window_words)
        n_repeat_words = np.bincount(text_indices[is_repeated], minlength=len(texts))
        is_short = words.ends - words.starts <= _SHORT_WORD_BYTES
        per_word, per_char, per_line = 1 / np.maximum([n_words, word_chars, n_lines], 1)
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": byte_counts["symbol"],
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "base_failed": (n_words < self.min_words) | too_repetitive,
            "log_words": np.log1p(n_words),
            "symbols_per_word": byte_counts["symbol"] * per_word,
            "repeat_word_share": n_repeat_words * per_word,
            "dup_line_share": n_dup_lines * per_line,
            "digit_share": byte_counts["digit"] * per_char,
            "letter_share": (byte_counts["small"] + byte_counts["capital"]) * per_char,
            "capital_share": byte_counts["capital"] * per_char,
            "stops_per_word": byte_counts["stop"] * per_word,
            "mean_word_chars": word_chars * per_word,
            "short_word_share": np.bincount(
                text_indices[is_short], minlength=len(texts)
            )
            * per_word,
            "distinct_word_share": _count_distinct(text_indices, word_ids, len(texts))
            * per_word,
            "words_per_line": n_words * per_line,
        }


@dataclass(frozen=True)
class QualityModel:
    """Heuristic rules plus a tree ensemble that classifies the texts that pass them."""

    rules: HeuristicRules
    forest: Forest
    min_probability: float = 0.5

    def judge(self, texts: TextBatch) -> dict[str, np.ndarray]:
        """Return the `HeuristicRules.measure` output plus each text's `probability` and `kept`."""
        metrics = self.rules.measure(texts)
        probability = self.forest.probability(
            np.column_stack([metrics[f] for f in FEATURES])
        )
        is_accepted = ~metrics["base_failed"] & (probability >= self.min_probability)
        return {**metrics, "probability": probability, "kept": is_accepted}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rules: HeuristicRules = HeuristicRules(),
    boosting: BoostingConfig = BoostingConfig(),
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit a model to `labels.quality` (1 is good) using at most `max_training_rows` documents.

    Only their features are collected to the driver. Null labels and texts that fail the heuristic
    rules are ignored. With no training examples, the model accepts all texts that pass the rules.
    """
    schema = ", ".join(
        ["base_failed boolean", *[f"{name} double" for name in FEATURES]]
    )
    metrics_udf = make_text_udf(docs.sparkSession, rules.measure, schema)
    examples = (
        labelled_sample(docs, labels, "quality", max_training_rows)
        .select("doc_id", "label", metrics_udf("text").alias("measured"))
        .select("doc_id", "label", "measured.*")
        .toArrow()
        .sort_by("doc_id")
    )
    passes_rules = ~examples["base_failed"].to_numpy()
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES])[
        passes_rules
    ]
    targets = examples["label"].to_numpy()[passes_rules]
    return QualityModel(
        rules, fit_forest(features, targets, list(FEATURES.values()), boosting)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, the `COUNTS`, `base_failed`, `kept` and `probability` for each row.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in any n-gram that repeats within the text. Null
    and empty texts have all-zero counts, so they fail the minimum word count. Rows are scored
    independently, including those with null or duplicate ids.
    """
    scored = docs.select("doc_id", _predict_quality(docs, model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their original columns."""
    return docs.filter(_predict_quality(docs, model)["kept"])


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    count_fields = ", ".join(f"{name} bigint" for name in COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, probability double"
    return make_text_udf(docs.sparkSession, model.judge, schema)("text")


def _count_byte_classes(texts: TextBatch) -> dict[str, np.ndarray]:
    n_classes = len(_BYTE_CLASSES)
    bin_indices = np.repeat(n_classes * np.arange(len(texts)), np.diff(texts.bounds))
    bin_indices += np.frombuffer(texts.data.translate(_BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(bin_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T, strict=True))


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)


def _count_lines(texts: TextBatch, words: TextSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = texts.runs(_LINE_BYTES)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = parent_indices(lines.counts)[has_words]
    line_ids = lines.encoded()[0][has_words]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - _count_distinct(text_indices, line_ids, len(texts))


def _in_repeated_ngram(
    text_indices: np.ndarray, word_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. Matches are exact, not just by hash."""
    is_repeated = np.zeros(len(word_ids), np.bool_)
    if len(word_ids) < ngram_size:
        return is_repeated
    starts = np.flatnonzero(
        text_indices[: len(text_indices) - ngram_size + 1]
        == text_indices[ngram_size - 1 :]
    )
    keys = np.empty((len(starts), ngram_size + 1), np.int32)
    keys[:, 0], keys[:, 1:] = (
        text_indices[starts],
        sliding_window_view(word_ids, ngram_size)[starts],
    )
    key_type = pa.binary(keys.itemsize * (ngram_size + 1))
    ngrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
