"""A log-bilinear language model over token ids (Mnih and Hinton, 2007), implemented in NumPy.

The context embeddings are projected linearly to a predicted embedding, and a token's score is the
dot product of that prediction with its output embedding. Ids are ranked by frequency and split into
equal-sized classes, and the softmax is factored into the class and the token within that class.
Exact normalisation thus takes two small matrix products instead of one over the whole vocabulary.

Training skips normalisation: both factors use noise-contrastive estimation (NCE; Mnih and Teh,
2012), which discriminates the true target from a few noise samples drawn by frequency.

Batches are sorted by target, with one column per example, so each class is a contiguous slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.boosting import sigmoid

# Small enough for a block of logits to fit in the CPU cache.
_BLOCK_EXAMPLES = 1024

# A logit whose exponential underflows to 0. Unlike -inf, it is safe in a matrix product.
_MASKED_LOGIT = -1e30


class Examples(NamedTuple):
    """Target token ids, each with a row of preceding context ids, most recent first."""

    contexts: np.ndarray
    targets: np.ndarray


class _Weights(NamedTuple):
    """Views into the flat parameter array. The last column of an output embedding is its bias."""

    inputs: np.ndarray
    positions: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. `frequencies[class, member]` is its noise distribution and prior."""

    frequencies: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model to the unigram distribution of `counts`, which must be positive."""
        class_size = math.isqrt(len(counts) - 1) + 1
        frequencies = np.zeros(math.ceil(len(counts) / class_size) * class_size)
        frequencies[: len(counts)] = counts / counts.sum()
        frequencies = frequencies.reshape(-1, class_size)
        n_parameters = sum(
            map(math.prod, _weight_shapes(frequencies, context, dimensions))
        )
        model = cls(
            frequencies, context, dimensions, np.zeros(n_parameters, np.float32)
        )
        weights = model._views(model.parameters)
        weights.inputs[:] = np.random.default_rng(seed).normal(
            0, 0.1, weights.inputs.shape
        )
        weights.positions[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        return model

    def examples(self, token_ids: np.ndarray, offsets: np.ndarray) -> Examples:
        """Build one example per token of concatenated texts, padding starts with a reserved id."""
        positions = np.arange(len(token_ids)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        context_columns = [
            np.where(positions >= lag, np.roll(token_ids, lag), self.frequencies.size)
            for lag in range(1, self.context + 1)
        ]
        return Examples(np.column_stack(context_columns), token_ids)

    def log_probabilities(self, examples: Examples) -> np.ndarray:
        """Return the natural logarithm of each target's normalised probability.

        Normalisation dominates the cost and contexts repeat, so the class normaliser is computed
        once per distinct context, and the within-class one once per distinct (class, context) pair.
        """
        weights = self._views(self.parameters)
        contexts, context_indices = _distinct_rows(
            examples.contexts, self.frequencies.size + 1
        )
        predictions = np.ascontiguousarray(self._predict(weights, contexts)[1].T)
        class_vectors = _add_noise_bias(weights.classes, self.frequencies.sum(axis=1))
        member_vectors = _add_noise_bias(weights.members, self.frequencies)

        class_ids = examples.targets.astype(np.int64) // self.frequencies.shape[1]
        pairs, pair_indices = np.unique(
            class_ids << 32 | context_indices, return_inverse=True
        )
        pair_contexts = pairs & 0xFFFFFFFF
        log_normalisers = _log_sum_exp(predictions, class_vectors)[pair_contexts]
        for class_id, class_slice in self._class_slices(pairs >> 32):
            class_predictions = predictions.take(pair_contexts[class_slice], axis=0)
            log_normalisers[class_slice] += _log_sum_exp(
                class_predictions, member_vectors[class_id]
            )

        token_vectors = (class_vectors[:, None] + member_vectors).reshape(
            -1, self.dimensions + 1
        )
        log_probs = -log_normalisers[pair_indices]
        for block in _block_slices(len(log_probs)):
            target_vectors = token_vectors.take(examples.targets[block], axis=0)
            block_predictions = predictions.take(context_indices[block], axis=0)
            log_probs[block] += np.einsum("ij,ij->i", block_predictions, target_vectors)
        return log_probs

    def gradient(
        self, examples: Examples, n_noise: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the NCE objective, in the same layout as `parameters`.

        The model probability is the noise probability times `exp(score)`, so the noise cancels out.
        """
        weights = self._views(self.parameters)
        flat_gradient = np.zeros_like(self.parameters)
        gradient = self._views(flat_gradient)
        _, (contexts, targets) = self._sorted(examples)
        context_vectors, predictions = self._predict(weights, contexts)
        class_ids = targets // self.frequencies.shape[1]

        # Systematic sampling is unbiased like independent sampling, with much lower variance.
        quantiles = (np.arange(n_noise) + rng.random()) / n_noise
        pred_grads = _accumulate_positive_gradients(
            predictions, class_ids, weights.classes, n_noise, gradient.classes
        )
        pred_grads += _accumulate_positive_gradients(
            predictions, targets, weights.members, n_noise, gradient.members
        )
        class_probs = self.frequencies.sum(axis=1)
        _accumulate_noise_gradients(
            predictions,
            weights.classes,
            class_probs,
            quantiles,
            pred_grads,
            gradient.classes,
        )
        for class_id, class_slice in self._class_slices(class_ids):
            noise_args = (
                weights.members[class_id],
                self.frequencies[class_id],
                quantiles,
            )
            _accumulate_noise_gradients(
                predictions[:, class_slice],
                *noise_args,
                pred_grads[:, class_slice],
                gradient.members[class_id],
            )

        gradient.positions[:] = context_vectors @ pred_grads[:-1].T
        grads_by_position = np.split(weights.positions @ pred_grads[:-1], self.context)
        for token_ids, input_grads in zip(
            contexts.T.astype(np.intp, order="C"), grads_by_position, strict=True
        ):
            for dimension, row in enumerate(input_grads):
                gradient.inputs[:, dimension] += np.bincount(
                    token_ids, row, len(weights.inputs)
                )
        return flat_gradient

    def _views(self, flat: np.ndarray) -> _Weights:
        shapes = _weight_shapes(self.frequencies, self.context, self.dimensions)
        parts = np.split(flat, np.cumsum(list(map(math.prod, shapes)))[:-1])
        return _Weights(*map(np.reshape, parts, shapes))

    def _sorted(self, examples: Examples) -> tuple[np.ndarray, Examples]:
        sort_keys = examples.targets.astype(np.min_scalar_type(self.frequencies.size))
        order = np.argsort(sort_keys, kind="stable")
        return order, Examples(
            examples.contexts.take(order, axis=0), examples.targets[order]
        )

    def _predict(
        self, weights: _Weights, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked context embeddings, and predictions with a final bias row of ones."""
        context_vectors = (
            weights.inputs.take(contexts, axis=0).reshape(-1, len(weights.positions)).T
        )
        predictions = np.ones((self.dimensions + 1, len(contexts)), np.float32)
        np.matmul(weights.positions.T, context_vectors, out=predictions[:-1])
        return context_vectors, predictions

    def _class_slices(self, class_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
        offsets = np.searchsorted(
            class_ids, np.arange(len(self.frequencies) + 1)
        ).tolist()
        for class_id, (start, stop) in enumerate(pairwise(offsets)):
            if start < stop:
                yield class_id, slice(start, stop)


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(
        self,
        model: LogBilinear,
        learning_rate: float,
        n_noise: int,
        seed: Sequence[int],
    ):
        self.model = replace(model, parameters=model.parameters.copy())
        self._learning_rate = learning_rate
        self._n_noise = n_noise
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.parameters)

    def learn(self, examples: Examples, batch_size: int) -> None:
        """Train for one epoch over the examples, in shuffled mini-batches."""
        order = self._random.permutation(len(examples.targets))
        for indices in np.array_split(order, max(1, round(len(order) / batch_size))):
            batch = Examples(
                examples.contexts.take(indices, axis=0), examples.targets[indices]
            )
            gradient = self.model.gradient(batch, self._n_noise, self._random)
            self._squares += gradient * gradient
            self.model.parameters[:] += (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )


def _weight_shapes(
    frequencies: np.ndarray, context: int, dimensions: int
) -> list[tuple[int, ...]]:
    return [
        (frequencies.size + 1, dimensions),
        (context * dimensions, dimensions),
        (len(frequencies), dimensions + 1),
        (*frequencies.shape, dimensions + 1),
    ]


def _block_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_EXAMPLES)
        for start in range(0, count, _BLOCK_EXAMPLES)
    )


def _distinct_rows(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of an id matrix, and each input row's index into them."""
    inverse = np.zeros(len(ids), np.int64)
    for column in ids.T:
        encoded = pa.array(inverse * n_ids + column).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.int64)
    distinct_indices = np.empty(inverse.max(initial=-1) + 1, np.intp)
    distinct_indices[inverse] = np.arange(len(ids))
    return ids.take(distinct_indices, axis=0), inverse


def _add_noise_bias(vectors: np.ndarray, noise_probs: np.ndarray) -> np.ndarray:
    """Return output embeddings with log noise probabilities added to the bias, masking padding."""
    vectors = vectors.copy()
    vectors[..., -1] += np.log(
        noise_probs,
        out=np.full(noise_probs.shape, _MASKED_LOGIT),
        where=noise_probs > 0,
    )
    return vectors


def _log_sum_exp(predictions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of the logits for each row of `predictions`."""
    result = np.empty(len(predictions))
    for block in _block_slices(len(predictions)):
        logits = vectors @ predictions[block].T
        max_logits = logits.max(axis=0)
        logits -= max_logits
        result[block] = max_logits + np.log(np.exp(logits, out=logits).sum(axis=0))
    return result


def _accumulate_positive_gradients(
    predictions: np.ndarray,
    targets: np.ndarray,
    vectors: np.ndarray,
    n_noise: int,
    gradient: np.ndarray,
) -> np.ndarray:
    """Add the positive-sample term to `gradient`, and return the gradient of the predictions.

    `targets` must be sorted.
    """
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    target_vectors = vectors.reshape(-1, len(predictions))[targets[starts]]
    pred_grads = np.repeat(
        target_vectors.T, np.diff(starts, append=len(targets)), axis=1
    )
    logit_grads = sigmoid(
        math.log(n_noise) - np.einsum("ij,ij->j", predictions, pred_grads)
    )
    target_grads = np.add.reduceat(logit_grads * predictions, starts, axis=1)
    gradient.reshape(-1, len(predictions))[targets[starts]] += target_grads.T
    pred_grads *= logit_grads
    return pred_grads


def _accumulate_noise_gradients(
    predictions: np.ndarray,
    vectors: np.ndarray,
    noise_probs: np.ndarray,
    quantiles: np.ndarray,
    pred_grads: np.ndarray,
    gradient: np.ndarray,
) -> None:
    """Sample noise at `quantiles` and subtract its contribution from `pred_grads` and `gradient`.

    All examples share the samples. The sigmoid is computed in place, as `(1 + tanh(x / 2)) / 2`.
    """
    cdf = np.cumsum(noise_probs)
    sample_counts = np.bincount(np.searchsorted(cdf, quantiles * cdf[-1]))
    sampled_ids = np.flatnonzero(sample_counts)
    scale = (sample_counts[sampled_ids, None] / 2).astype(np.float32)
    halved_vectors = vectors[sampled_ids] / 2
    scaled_vectors = vectors[sampled_ids] * scale
    halved_vectors[:, -1] -= math.log(len(quantiles)) / 2
    for block in _block_slices(predictions.shape[1]):
        logit_grads = halved_vectors @ predictions[:, block]
        np.tanh(logit_grads, out=logit_grads)
        logit_grads += 1
        pred_grads[:, block] -= scaled_vectors.T @ logit_grads
        gradient[sampled_ids] -= scale * (logit_grads @ predictions[:, block].T)
