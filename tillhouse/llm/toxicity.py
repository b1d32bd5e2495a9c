"""Detect toxic passages as maximal-scoring segments of token log-odds.

A word's log-odds compare the toxic rate of the texts that contain it with the base rate, under a
Dirichlet prior. The prior comes from the other words with the same stem, so rare and unseen
inflections back off to their stem. Out-of-vocabulary words share one slightly negative score, which
lets a passage span short gaps but not long ones. A linear scan then finds every maximal segment, so
a short passage is not diluted by a long document.

Each segment gets a p-value from an extreme-value null distribution fitted on clean texts, and a
document's evidence is the sum of its segments' surprisals. Both the null distribution and the
calibration from evidence to probability are fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expm1,
    inline,
    lit,
    log,
    log1p,
    median,
    pmod,
    row_number,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.boosting import sigmoid
from tillhouse.llm.corpus import labelled_sample
from tillhouse.llm.segments import maximal_segments
from tillhouse.llm.texts import (
    TextSpans,
    TextBatch,
    lengths_to_offsets,
    make_byte_mask,
    chunks,
    list_array,
    parent_indices,
    make_text_udf,
)
from tillhouse.sources.scratch import materialize, temporary_results

_TOKEN_BYTES = make_byte_mask(lambda value: value >= 0x80 or chr(value).isalnum())
_SCAN_SCHEMA = "n_tokens bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"

# Odd multipliers, each of which defines one MinHash permutation of a text's word trigram hashes.
_MINHASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(7)], np.uint64
)

# Minimum penalty that an out-of-vocabulary word applies to a segment's score.
_MIN_DRIFT = 0.01

# Prior weight, in observed segments, of the theoretical decay of 1 that holds for true log-odds.
_PRIOR_SEGMENTS = 10


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model.

    `prior_texts` is the weight of the Dirichlet prior. A word or stem enters the lexicon if it
    reaches `min_log_odds`, and the model keeps the `max_entries` most frequent entries.
    """

    max_training_rows: int = 50_000
    max_entries: int = 100_000
    prior_texts: float = 5.0
    min_log_odds: float = 2.0
    stem_chars: int = 5
    folds: int = 5


@dataclass(frozen=True)
class Lexicon:
    """Log-odds lookup by word, falling back to the stem and then to a default value."""

    words: pa.Array
    word_odds: np.ndarray
    stems: pa.Array
    stem_odds: np.ndarray
    stem_chars: int
    other_odds: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word."""
        odds = np.full(len(words), self.other_odds)
        stems = pc.utf8_slice_codeunits(words, 0, self.stem_chars)
        for keys, vocab, values in (
            (stems, self.stems, self.stem_odds),
            (words, self.words, self.word_odds),
        ):
            indices = pc.fill_null(pc.index_in(keys, vocab), -1).to_numpy()
            odds[indices >= 0] = values[indices[indices >= 0]]
        return odds

    def scan(self, texts: TextBatch) -> dict[str, object]:
        """Return each text's `n_tokens` and maximal `segments`, with offsets in code points."""
        tokens, token_ids, vocab = _tokenize(texts)
        odds = self.log_odds(vocab)[token_ids]
        # No segment starts or ends inside a run of negative scores, so collapse each run to its sum.
        hits = np.flatnonzero(odds > 0)
        gap_scores = np.diff(np.cumsum(np.minimum(odds, 0))[hits], prepend=0)
        scores = np.column_stack([gap_scores, odds[hits]])
        hit_bounds = np.searchsorted(hits, tokens.bounds)
        char_offsets = texts.code_points_before()
        segments: list[list[tuple[int, int, float]]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_bounds)):
            hit_slice = slice(*hit_bounds[row : row + 2])
            text_start = char_offsets[texts.bounds[row]]
            for segment in maximal_segments(scores[hit_slice].ravel()[1:].tolist()):
                first, last = hits[hit_slice][[segment.start // 2, segment.end // 2]]
                start, end = (
                    char_offsets[[tokens.starts[first], tokens.ends[last]]] - text_start
                )
                segments[row].append((start, end, round(segment.score, 6)))
        return {"n_tokens": tokens.counts, "segments": segments}


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of high segment scores in clean text (Karlin and Altschul, 1990).

    In `n` tokens, `n * rate * exp(-decay * (s - floor))` segments are expected to reach the score
    `s`, so the maximum score follows a Gumbel distribution.
    """

    floor: float
    rate: float
    decay: float

    def surprisal(self, log_odds: Column, n_tokens: Column) -> Column:
        """Return the negative log of a segment's p-value."""
        log_expected = log(self.rate * n_tokens) - self.decay * (log_odds - self.floor)
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, scan_result: Column) -> Column:
        """Return log1p of the total surprisal of a text's segments."""
        total = aggregate(
            scan_result.segments,
            lit(0.0),
            lambda acc, segment: acc
            + self.surprisal(segment.log_odds, scan_result.n_tokens),
        )
        return log1p(total)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Return `doc_id`, `score` (the probability of being toxic) and `passages` for each row.

    Passages are the segments with a p-value of at most `max_p_value`, given as zero-based,
    end-exclusive code point offsets. Scores depend only on the text, so duplicate rows score the
    same and null ids are allowed. A null or empty text gets no passages and the lowest score.
    """
    scan_result = col("scanned")

    def with_p_value(segment: Column) -> Column:
        surprisal = model.chance.surprisal(segment.log_odds, scan_result.n_tokens)
        return segment.withField("p_value", exp(-surprisal))

    scan_udf = make_text_udf(docs.sparkSession, model.lexicon.scan, _SCAN_SCHEMA)
    logit = model.intercept + model.slope * model.chance.evidence(scan_result)
    passages = transform(scan_result.segments, with_p_value)
    return docs.select("doc_id", scan_udf("text").alias("scanned")).select(
        "doc_id",
        (1 / (1 + exp(-logit))).alias("score"),
        F.filter(passages, lambda passage: passage.p_value <= max_p_value).alias(
            "passages"
        ),
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model to `labels.toxic` on at most `settings.max_training_rows` documents.

    Near-duplicates share one unit of weight; otherwise every rare word in a heavily duplicated
    toxic text would look toxic. Null labels are ignored. Without toxic examples, the model finds
    no passages and scores below 0.5.
    """
    spark = docs.sparkSession
    with temporary_results():
        examples = _build_weighted_examples(docs, labels, settings)
        *fold_lexicons, lexicon = _fit_lexicons(examples, settings)
        scan_udf = make_text_udf(
            spark, partial(_scan_out_of_fold, fold_lexicons), _SCAN_SCHEMA
        )
        scan_result = scan_udf("text", "fold").alias("scanned")
        out_of_fold = materialize(
            examples.select("doc_id", "label", "weight", scan_result)
        )
        null_dist = _fit_null_distribution(
            out_of_fold.filter(col("label") == 0), settings.min_log_odds
        )
        evidence = null_dist.evidence(col("scanned")).alias("evidence")
        points = (
            out_of_fold.select("doc_id", evidence, "label", "weight")
            .toArrow()
            .sort_by("doc_id")
        )
    coefs = _fit_logistic_regression(
        *[points[name].to_numpy() for name in ("evidence", "label", "weight")]
    )
    return ToxicityModel(lexicon, null_dist, *coefs)


def _tokenize(texts: TextBatch) -> tuple[TextSpans, np.ndarray, pa.Array]:
    """Return the alphanumeric token spans, their vocabulary ids, and the lowercased vocabulary."""
    tokens = texts.lowered().runs(_TOKEN_BYTES)
    token_ids, raw_vocab = tokens.encoded()
    encoded = pc.utf8_lower(raw_vocab.cast(pa.string())).dictionary_encode()
    return tokens, encoded.indices.to_numpy()[token_ids], encoded.dictionary


def _compute_minhash(texts: TextBatch) -> dict[str, pa.Array]:
    """Compute each text's MinHash signature over word trigrams; empty if it has no words."""
    tokens, token_ids, vocab = _tokenize(texts)
    hashes = np.fromiter(map(xxh64_intdigest, vocab.to_pylist()), np.uint64)[token_ids]
    positions = np.arange(len(hashes)) - np.repeat(tokens.bounds[:-1], tokens.counts)
    trigrams = sum(np.roll(hashes << lag, lag) * (positions >= lag) for lag in range(3))
    starts = tokens.bounds[:-1][tokens.counts > 0]
    min_hashes = [
        np.minimum.reduceat(trigrams * multiplier, starts)
        for multiplier in _MINHASH_MULTIPLIERS
    ]
    offsets = lengths_to_offsets(len(_MINHASH_MULTIPLIERS) * (tokens.counts > 0))
    return {
        "values": list_array(
            np.column_stack(min_hashes).ravel().view(np.int64), offsets
        )
    }


def _build_weighted_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled documents and assign each a `weight` and a `fold`.

    The weight is the inverse of the near-duplicate count. Near-duplicates tend to share a fold.
    """
    signature = make_text_udf(
        docs.sparkSession, _compute_minhash, "values array<bigint>"
    )("text")["values"]
    sample = labelled_sample(docs, labels, "toxic", settings.max_training_rows)
    sample = materialize(sample.withColumn("sketch", signature))
    min_hashes = sample.select("doc_id", explode("sketch").alias("value"))
    hash_counts = min_hashes.groupBy("value").agg(count("*").alias("copies"))
    # Both tables are safe to broadcast: they hold a few numbers per row of the bounded sample.
    weights = (
        min_hashes.join(
            broadcast(hash_counts.filter(col("copies") > 1)), "value", "left"
        )
        .fillna({"copies": 1})
        .groupBy("doc_id")
        .agg(
            (1 / median("copies")).alias("weight"),
            pmod(F.hash(F.max(struct("copies", "value"))), lit(settings.folds)).alias(
                "fold"
            ),
        )
    )
    return sample.join(broadcast(materialize(weights)), "doc_id")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted `toxic` and `clean` document frequencies, per fold and chunk."""
    for batch in batches:
        for rows, texts in chunks(batch["text"], 4 << 20):
            label, weight, fold = (
                batch[name][rows].to_numpy() for name in ("label", "weight", "fold")
            )
            tokens, token_ids, vocab = _tokenize(texts)
            pairs = np.sort(parent_indices(tokens.counts) * len(vocab) + token_ids)
            text_ids, word_ids = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], max(len(vocab), 1)
            )
            keys = fold[text_ids].astype(np.int64) * len(vocab) + word_ids
            toxic, clean = (
                np.bincount(keys, (weight * (label == target))[text_ids])
                for target in (1, 0)
            )
            observed_keys = np.flatnonzero(toxic + clean)
            observed_folds, observed_word_ids = np.divmod(
                observed_keys, max(len(vocab), 1)
            )
            yield pa.record_batch(
                {
                    "word": vocab.take(observed_word_ids),
                    "fold": observed_folds,
                    "toxic": pa.array(toxic[observed_keys], pa.float64()),
                    "clean": pa.array(clean[observed_keys], pa.float64()),
                }
            )


def _fit_lexicons(examples: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    lexicon_ids = range(settings.folds + 1)
    partial_counts = examples.select("text", "label", "weight", "fold").mapInArrow(
        _count_words, "word string, fold bigint, toxic double, clean double"
    )
    count_exprs = {
        f"{label}_{lexicon_id}": F.sum(
            when(col("fold") != lexicon_id, col(label)).otherwise(0.0)
        )
        for lexicon_id in lexicon_ids
        for label in ("toxic", "clean")
    }
    word_counts = materialize(
        partial_counts.groupBy("word")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn("stem", substring("word", 1, settings.stem_chars))
    )
    totals = word_counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_exprs]
    ).first()
    stem_window = Window.partitionBy("stem").orderBy("word")
    full_stem_window = stem_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_counts = word_counts.withColumns(
        {"opens_stem": row_number().over(stem_window) == 1}
        | {f"stem_{name}": F.sum(name).over(full_stem_window) for name in count_exprs}
    )
    candidates = [
        entry
        for lexicon_id in lexicon_ids
        for entry in _lexicon_entries(lexicon_id, totals, settings)
    ]
    entries = (
        word_counts.select(inline(array_compact(array(*candidates))))
        .orderBy(desc(col("toxic") + col("clean")), "key", "lexicon", "is_stem")
        .limit(len(lexicon_ids) * settings.max_entries)
        .toArrow()
    )

    def build_lexicon(lexicon_id: int) -> Lexicon:
        top_entries = entries.filter(pc.field("lexicon") == lexicon_id)[
            : settings.max_entries
        ]
        words = top_entries.filter(~pc.field("is_stem"))
        stems = top_entries.filter(pc.field("is_stem"))
        toxic_oov_log_prob, clean_oov_log_prob = (
            np.log1p(
                -words[label].to_numpy().sum() / (totals[f"{label}_{lexicon_id}"] + 1)
            )
            for label in ("toxic", "clean")
        )
        return Lexicon(
            words["key"].combine_chunks(),
            words["log_odds"].to_numpy(),
            stems["key"].combine_chunks(),
            stems["log_odds"].to_numpy(),
            settings.stem_chars,
            min(round(toxic_oov_log_prob - clean_oov_log_prob, 6), -_MIN_DRIFT),
        )

    return list(map(build_lexicon, lexicon_ids))


def _lexicon_entries(
    lexicon_id: int, totals: Row, settings: ToxicitySettings
) -> list[Column]:
    """Build the word and stem entry columns for one lexicon; each is null where not needed."""
    toxic_total = totals[f"toxic_{lexicon_id}"]
    clean_total = totals[f"clean_{lexicon_id}"]
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    toxic, clean, stem_toxic, stem_clean = (
        col(f"{name}_{lexicon_id}")
        for name in ("toxic", "clean", "stem_toxic", "stem_clean")
    )

    def posterior(toxic: Column, clean: Column, prior: Column | float) -> Column:
        return (toxic + settings.prior_texts * prior) / (
            toxic + clean + settings.prior_texts
        )

    def log_odds(rate: Column) -> Column:
        return log(rate / (1 - rate)) - float(np.log(base_rate / (1 - base_rate)))

    def build_entry(key: str, odds: Column, toxic: Column, clean: Column) -> Column:
        return struct(
            lit(lexicon_id).alias("lexicon"),
            lit(key == "stem").alias("is_stem"),
            col(key).alias("key"),
            F.round(odds, 6).alias("log_odds"),
            toxic.alias("toxic"),
            clean.alias("clean"),
        )

    stem_odds = log_odds(posterior(stem_toxic, stem_clean, base_rate))
    word_prior = posterior(stem_toxic - toxic, stem_clean - clean, base_rate)
    word_odds = log_odds(posterior(toxic, clean, word_prior))
    # Also include a non-toxic word if it would otherwise fall back to a toxic stem's score.
    include_stem = stem_odds >= settings.min_log_odds
    include_word = (toxic + clean > 0) & (
        include_stem | (word_odds >= settings.min_log_odds)
    )
    return [
        when(include_word, build_entry("word", word_odds, toxic, clean)),
        when(
            include_stem & col("opens_stem"),
            build_entry("stem", stem_odds, stem_toxic, stem_clean),
        ),
    ]


def _scan_out_of_fold(
    lexicons: Sequence[Lexicon], texts: TextBatch, folds: pa.Array
) -> dict[str, object]:
    """Scan each text with the lexicon that was fitted without its fold."""
    n_tokens = np.zeros(len(texts), np.int64)
    segments = [None] * len(texts)
    for fold, lexicon in enumerate(lexicons):
        rows = np.flatnonzero(folds.to_numpy() == fold)
        scan_result = lexicon.scan(texts.take(rows))
        n_tokens[rows] = scan_result["n_tokens"]
        for row, row_segments in zip(rows, scan_result["segments"], strict=True):
            segments[row] = row_segments
    return {"n_tokens": n_tokens, "segments": segments}


def _fit_null_distribution(clean_examples: DataFrame, floor: float) -> NullDistribution:
    """Fit an exponential tail to the clean texts' segment scores at or above `floor`."""
    peaks = F.filter("scanned.segments.log_odds", lambda score: score >= floor)
    excess = aggregate(peaks, lit(0.0), lambda acc, score: acc + score - floor)
    stats = (col("scanned.n_tokens"), size(peaks), excess)
    n_tokens, n_peaks, total_excess = clean_examples.agg(
        *[zeroifnull(F.sum(col("weight") * stat)) for stat in stats]
    ).first()
    decay = (n_peaks + _PRIOR_SEGMENTS) / (total_excess + _PRIOR_SEGMENTS)
    return NullDistribution(floor, (n_peaks + 1) / (n_tokens + 1), decay)


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its intercept and slope.

    The fit has a small L2 penalty. One synthetic clean example with zero evidence keeps such texts
    below 0.5 when labels are scarce.
    """
    design = np.column_stack([np.ones(len(labels) + 1), np.append(evidence, 0)])
    labels = np.append(labels, 0)
    weights = np.append(weights, 1)
    ridge = 0.05 * np.eye(2)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (labels - probs)) - ridge @ coefs
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge
        coefs += np.linalg.solve(hessian, gradient)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
