"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_bin: int
    middle: float


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves from a node to its ``left`` child, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so all rows traverse all trees in ``depth``
    vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with log loss on binned features."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 256
    l2: float = 1.0
    min_gain: float = 0.01

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble with monotonic ``constraints``: 1 is non-decreasing, -1 non-increasing.

        With no training rows, the ensemble predicts 0.5.
        """
        edges = [self._edges(column) for column in features.T]
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        nodes, roots = [], []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            grad_hess = np.stack([labels - probs, probs * (1 - probs)])
            tree, updates = self._grow(
                binned, edges, grad_hess, np.array(constraints), len(nodes)
            )
            roots.append(len(nodes))
            nodes += tree
            margins += updates
        return TreeEnsemble(
            *map(np.array, zip(*nodes)), np.array(roots), self.depth, bias
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges at the midpoints between adjacent quantiles."""
        sorted_values = np.sort(column)
        quantiles = np.unique(sorted_values[:: len(column) // self.bins + 1])
        return (quantiles[:-1] + quantiles[1:]) / 2

    def _grow(
        self,
        binned: np.ndarray,
        edges: Sequence[np.ndarray],
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        root: int,
    ) -> tuple[list[_Node], np.ndarray]:
        """Grow one tree and return its nodes and each row's margin update.

        Nodes are numbered breadth-first from ``root``. A split on a constrained feature bounds its
        children at the midpoint of their values, so that no later split can reverse their order.
        """
        tree, updates = [], np.zeros(len(binned))
        queue = [(np.arange(len(binned)), 0, (-np.inf, np.inf))]
        for rows, level, bounds in queue:
            split = None
            if level < self.depth:
                split = self._best_split(
                    binned[rows], grad_hess[:, rows], constraints, bounds
                )
            if split is None:
                value = (
                    self.learning_rate
                    * self._leaf(*grad_hess[:, rows].sum(axis=1), bounds)[0]
                )
                updates[rows] = value
                tree.append(_Node(0, np.inf, root + len(tree), value))
                continue
            feature, last_bin, midpoint = split
            tree.append(
                _Node(feature, edges[feature][last_bin], root + len(queue), 0.0)
            )
            halves = [(bounds[0], midpoint), (midpoint, bounds[1])]
            child_bounds = (
                halves[:: constraints[feature]]
                if constraints[feature]
                else [bounds, bounds]
            )
            is_left = binned[rows, feature] <= last_bin
            queue += [
                (rows[is_left], level + 1, child_bounds[0]),
                (rows[~is_left], level + 1, child_bounds[1]),
            ]
        return tree, updates

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction."""
        value = np.clip(gradient / (hessian + self.l2), *bounds)
        return value, gradient * value - (hessian + self.l2) * value**2 / 2

    def _best_split(
        self,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        bounds: tuple[float, float],
    ) -> _Split | None:
        n_rows, n_features = binned.shape
        flat_bins = (binned + np.arange(n_features) * self.bins).ravel()

        def build_cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
            sums = np.bincount(flat_bins, weights, n_features * self.bins)
            return sums.reshape(n_features, self.bins).cumsum(axis=1)

        totals = grad_hess.sum(axis=1)
        left_counts = build_cumulative_histogram(None)
        left_sums = np.stack(
            [
                build_cumulative_histogram(np.repeat(stat, n_features))
                for stat in grad_hess
            ]
        )
        left_value, left_gain = self._leaf(*left_sums, bounds)
        right_value, right_gain = self._leaf(
            *(totals[:, None, None] - left_sums), bounds
        )
        is_monotone = constraints[:, None] * (right_value - left_value) >= 0
        gain = left_gain + right_gain - self._leaf(*totals, bounds)[1]
        gain[~is_monotone | (left_counts == 0) | (left_counts == n_rows)] = -np.inf
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < self.min_gain:
            return None
        return _Split(*best, (left_value[best] + right_value[best]) / 2)
