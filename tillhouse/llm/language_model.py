"""Trains a log-bilinear language model on a whole corpus, and scores texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The network's
vocabulary holds the most frequent tokens plus one out-of-vocabulary (OOV) token. The OOV
probability is distributed over the other words by smoothed count, with some mass reserved for
unseen words.

Token counts stay in a DataFrame because the number of distinct tokens grows with the corpus. Only
the most frequent tokens (the head) are sent to tasks, which keeps hot keys out of the join that
looks up counts for rarer words. Training runs for one epoch, split into phases. In each phase,
every task trains a copy of the model on its partition, and the parameters are averaged in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.amounts import sum_counts
from tillhouse.llm.log_bilinear import Examples, LogBilinear, Trainer
from tillhouse.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    chunks,
    list_array,
    make_text_udf,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_package

# Words are never empty, so this token cannot collide with one.
END_TOKEN = b""

# Pseudocount added to every token's count. All unseen words share a single pseudocount.
SMOOTHING = 0.1

_CHUNK_BYTES = 4 << 20
_BANDS_PER_DOUBLING = 8
_SCORING_TOKENS = 1 << 18
_PARAMETERS_PER_BLOCK = 1024
_PARAMETER_BLOCK_SCHEMA = "block bigint, weight bigint, parameters array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    `head_tokens` only limits how many token counts are sent to tasks and does not affect results.
    The batch size is reduced from `max_batch_tokens` if the corpus would otherwise yield fewer
    than `min_steps` steps.
    """

    vocabulary: int = 10_000
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 48
    learning_rate: float = 0.08
    phases: int = 2
    max_batch_tokens: int = 32_768
    min_steps: int = 256
    head_tokens: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """`END_TOKEN` followed by the most frequent words in rank order, with their counts.

    The first `n_modelled` tokens use their rank as id. All others share the OOV id `n_modelled`.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_modelled: int

    def rank(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the token ranks, each text's offsets into them, and the words not in the head.

        Words not in the head get the rank `len(self.tokens)`.
        """
        words = texts.lowered().runs()
        ranks = pc.fill_null(
            pc.index_in(words.values, self.tokens), len(self.tokens)
        ).to_numpy()
        rare_words = words.values.filter(ranks == len(self.tokens))
        return (
            np.insert(ranks, words.bounds[1:], 0),
            lengths_to_offsets(words.counts + 1),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its training token `counts` (`n_tokens` total, `n_distinct` unique)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: HeadVocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in the corpus and train a language model on them.

    A null or empty text counts as one end token, and rows are not deduplicated. With an empty
    corpus, the vocabulary contains only the end and OOV tokens.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_end = col("token") == END_TOKEN
    n_tokens, n_distinct, n_texts = counts.agg(
        sum_counts("count"), count("*"), sum_counts(when(is_end, col("count")))
    ).first()
    n_head = max(settings.head_tokens, settings.vocabulary)
    top_words = (
        counts.filter(
            ~is_end
            & (col("count") >= _find_count_threshold(counts.filter(~is_end), n_head))
        )
        .orderBy(desc("count"), "token")
        .limit(n_head)
        .toArrow()
    )
    tokens = pa.chunked_array([[END_TOKEN], *top_words["token"].chunks], pa.binary())
    head = HeadVocabulary(
        tokens.cast(pa.large_binary()).combine_chunks(),
        np.append(n_texts, top_words["count"].to_numpy()),
        min(len(tokens), settings.vocabulary - 1),
    )
    smoothed = np.append(
        head.counts[: head.n_modelled] + SMOOTHING,
        _unmodelled_mass(head, n_tokens, n_distinct),
    )
    network = LogBilinear.untrained(
        smoothed, settings.context, settings.dimensions, settings.seed
    )
    batch_tokens = min(
        settings.max_batch_tokens, max(64, n_tokens // settings.min_steps)
    )
    for phase in range(settings.phases):
        phase_texts = texts.filter(
            pmod(xxhash64("text"), lit(settings.phases)) == phase
        )
        train_fn = partial(
            _train_partition, network, head, settings, batch_tokens, phase
        )
        network = _average_parameters(
            network, phase_texts.mapInArrow(train_fn, _PARAMETER_BLOCK_SCHEMA)
        )
    return LanguageModel(counts, n_tokens, n_distinct, head, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the whole text, and `base_score` is the smoothed
    unigram baseline. `n_known` counts the tokens seen in training. A null or empty text counts as
    one end token. Rows are scored independently, even if their ids are null or duplicated.
    """
    schema = "n_tokens bigint, n_known bigint, count_logs double, model_logs double, rare array<binary>"
    unmodelled_mass = _unmodelled_mass(model.head, model.n_tokens, model.n_distinct)
    score_fn = partial(_score_by_head, model.network, model.head, unmodelled_mass)
    head_scores = make_text_udf(docs.sparkSession, score_fn, schema, _CHUNK_BYTES)(
        "text"
    )
    scored = materialize(
        docs.select("doc_id", head_scores.alias("by_head")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "by_head.*"
        )
    )
    # Words outside the head were scored as unseen. Correct the scores of those seen in training.
    token_correction = log10(col("count") / SMOOTHING + 1)
    corrections = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(token_correction).alias("gain"))
    )
    correction = zeroifnull("gain")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (col("count_logs") + correction - log_total * col("n_tokens")).alias(
            "base_score"
        ),
        (col("model_logs") + correction).alias("score"),
    )


def _find_count_threshold(counts: DataFrame, top_k: int) -> int:
    """Return a minimum count that keeps the `top_k` most frequent words and few others.

    Without this prefilter, every partition would send `top_k` words to the one task that ranks them.
    """
    bucket = floor(_BANDS_PER_DOUBLING * log2("count"))
    histogram = counts.groupBy(bucket).agg(F.min("count"), count("*")).collect()
    for _, min_count, n_words in sorted(histogram, reverse=True):
        if (top_k := top_k - n_words) <= 0:
            return min_count
    return 1


def _unmodelled_mass(head: HeadVocabulary, n_tokens: int, n_distinct: int) -> float:
    """Return the total smoothed count of all OOV words, both seen and unseen."""
    n_words = max(n_distinct - head.n_modelled, 0) + 1
    return n_tokens - int(head.counts[: head.n_modelled].sum()) + SMOOTHING * n_words


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in chunks(batch["text"], _CHUNK_BYTES):
            words, counts = texts.lowered().runs().values.value_counts().flatten()
            yield pa.record_batch({"token": words.cast(pa.binary()), "count": counts})
            yield pa.record_batch({"token": [END_TOKEN], "count": [len(texts)]})


def _train_partition(
    network: LogBilinear,
    head: HeadVocabulary,
    settings: TrainingConfig,
    batch_tokens: int,
    phase: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and emit parameter blocks, with its token count as their weight."""
    seed = (settings.seed, phase, TaskContext.get().partitionId())
    trainer = Trainer(network, settings.learning_rate, settings.noise_samples, seed)
    n_tokens = 0
    for batch in batches:
        for _, texts in chunks(batch["text"], _CHUNK_BYTES):
            ranks, offsets, _ = head.rank(texts)
            examples = network.examples(np.minimum(ranks, head.n_modelled), offsets)
            trainer.learn(examples, batch_tokens)
            n_tokens += len(ranks)
    if n_tokens:
        parameters = trainer.model.parameters
        starts = np.arange(0, len(parameters), _PARAMETERS_PER_BLOCK)
        blocks = list_array(parameters, np.append(starts, len(parameters)))
        yield pa.record_batch(
            {
                "block": starts,
                "weight": np.full(len(starts), n_tokens),
                "parameters": blocks,
            }
        )


def _average_parameters(network: LogBilinear, blocks: DataFrame) -> LogBilinear:
    def average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight_sum = 0.0, 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            total += weights @ batch["parameters"].flatten().to_numpy().reshape(
                len(batch), -1
            )
            weight_sum += weights.sum()
        parameters = list_array(
            (total / weight_sum).astype(np.float32), np.array([0, len(total)])
        )
        yield pa.record_batch(
            {
                "block": batch["block"][:1],
                "weight": [weight_sum],
                "parameters": parameters,
            }
        )

    averaged = (
        blocks.groupBy("block")
        .applyInArrow(average_block, _PARAMETER_BLOCK_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    if not averaged.num_rows:
        return network
    return replace(
        network, parameters=pc.list_flatten(averaged["parameters"]).to_numpy()
    )


def _score_by_head(
    network: LogBilinear, head: HeadVocabulary, unmodelled_mass: float, texts: TextBatch
) -> dict[str, object]:
    """Score texts, treating words outside the head as unseen and returning them in `rare`."""
    ranks, offsets, rare_words = head.rank(texts)
    contexts, targets = network.examples(np.minimum(ranks, head.n_modelled), offsets)
    blocks = (
        slice(i, i + _SCORING_TOKENS) for i in range(0, len(ranks), _SCORING_TOKENS)
    )
    network_log_probs = np.concatenate(
        [
            network.log_probabilities(Examples(contexts[block], targets[block]))
            for block in blocks
        ]
    )
    counts = np.append(head.counts, 0)
    log_counts = np.log10(counts + SMOOTHING)
    oov_log_probs = log_counts - math.log10(unmodelled_mass)
    oov_log_probs[: head.n_modelled] = 0

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    n_rare = sum_per_text(ranks == len(head.tokens))
    return {
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_text((counts > 0)[ranks]),
        "count_logs": sum_per_text(log_counts[ranks]),
        "model_logs": sum_per_text(
            network_log_probs / math.log(10) + oov_log_probs[ranks]
        ),
        "rare": list_array(rare_words.cast(pa.binary()), lengths_to_offsets(n_rare)),
    }
