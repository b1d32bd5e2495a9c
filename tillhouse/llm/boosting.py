"""Gradient-boosted binary classifier with monotonic constraints, stored as flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CUTS_PER_KIND = 96


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `penalty` is the L2 regularisation weight on leaf values."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A row moves from a node to `child`, or to `child + 1` if its `feature` exceeds `threshold`.
    Leaves point to themselves and have an infinite threshold, so traversal can be vectorised
    over all rows and trees in exactly `depth` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Feature values must be finite."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest by minimising logistic loss with Newton steps on binned features.

    `constraints` gives each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for none. With no training rows, the model
    always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(constraints), settings)
    logits = np.full(len(labels), bias)
    roots = []
    for _ in range(settings.trees):
        probs = sigmoid(logits)
        roots.append(len(builder.nodes))
        logits += builder.add_tree(labels - probs, probs * (1 - probs))
    columns = map(np.array, zip(*builder.nodes, strict=True))
    return Forest(bias, settings.depth, np.array(roots), *columns)


class _Node(NamedTuple):
    feature: int
    threshold: float
    child: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Builds trees and appends their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingConfig
    ):
        self.nodes: list[_Node | None] = []
        self._directions = constraints
        self._settings = settings
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Build one tree and return its contribution to each row's logit.

        A split on a constrained feature uses the midpoint of its child values as an upper bound
        for one subtree and a lower bound for the other, which keeps the whole tree monotonic.
        """
        stats = np.stack([residuals, hessians, np.ones_like(residuals)])
        logit_updates = np.zeros_like(residuals)
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            can_split = depth < self._settings.depth
            split = (
                self._best_split(rows, stats[:, rows], bounds) if can_split else None
            )
            if split is None:
                value, _ = self._leaf(stats[:, rows].sum(axis=1), bounds)
                logit_updates[rows] = step = self._settings.learning_rate * value
                self.nodes[node] = _Node(0, np.inf, node, step)
                continue
            child = len(self.nodes)
            self.nodes += [None, None]
            threshold = self._cuts[split.feature][split.last_left_bin]
            self.nodes[node] = _Node(split.feature, threshold, child, 0.0)
            lower = (bounds[0], split.middle_value)
            upper = (split.middle_value, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[self._directions[split.feature]]
            left_mask = self._bins[rows, split.feature] <= split.last_left_bin
            stack.append((child, rows[left_mask], depth + 1, left_bounds))
            stack.append((child + 1, rows[~left_mask], depth + 1, right_bounds))
        return logit_updates

    def _leaf(
        self, stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its gain (twice the loss reduction)."""
        residual = stats[0]
        hessian = stats[1] + self._settings.penalty
        value = np.clip(residual / hessian, *bounds)
        return value, value * (2 * residual - hessian * value)

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        bins = np.ascontiguousarray(self._bins[rows].T)
        n_bins = 2 * _CUTS_PER_KIND + 1
        left = np.cumsum(
            [[np.bincount(ids, stat, n_bins) for ids in bins] for stat in stats], axis=2
        )
        parent = left[:, :, -1:]
        right = parent - left
        (left_value, left_gain), (right_value, right_gain), (_, parent_gain) = (
            self._leaf(node_stats, bounds) for node_stats in (left, right, parent)
        )
        is_valid = (self._directions[:, None] * (right_value - left_value) >= 0) & (
            np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        )
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        if gains.max() <= self._settings.min_gain:
            return None
        # Thresholds in the same gap between values tie on gain. The middle one generalises best.
        feature = int(gains.max(axis=1).argmax())
        best_bins = np.flatnonzero(gains[feature] == gains.max())
        idx = int(best_bins[len(best_bins) // 2])
        return _Split(
            feature, idx, (left_value[feature, idx] + right_value[feature, idx]) / 2
        )


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: quantiles for dense regions and a uniform grid for gaps."""
    if not len(column):
        return column
    quantile_levels = np.linspace(0, 1, _CUTS_PER_KIND)
    uniform_grid = np.linspace(*np.quantile(column, [0.001, 0.999]), _CUTS_PER_KIND)
    return np.union1d(np.quantile(column, quantile_levels), uniform_grid)
