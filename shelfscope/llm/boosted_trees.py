"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on binned features with second-order gains (Chen and Guestrin, 2016). A split on a
constrained feature must order its child values accordingly, and their midpoint bounds every
descendant leaf, so each tree and hence the ensemble is monotonic in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-6
_MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with the nodes of all trees stored in flat arrays.

    A row goes to node ``left`` if its feature value is at most the threshold, else to ``left + 1``.
    A leaf has an infinite threshold, and its ``left`` points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorized over rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit an ensemble to finite features and 0/1 labels. With no rows, every prediction is 0.5.

    ``constraints`` gives the monotonic constraint for each feature: the predicted probability is
    non-decreasing (1), non-increasing (-1) or unconstrained (0).
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)]
    )
    constraints = np.array(constraints)
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)

    nodes, roots = [], []
    for _ in range(trees):
        probs = sigmoid(margins)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)])
        roots.append(len(nodes))
        node_queue = [(np.arange(len(labels)), 0, -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE)]
        for row_indices, level, low, high in node_queue:
            node_grad_hess = grad_hess[:, row_indices]
            split = level < depth and _find_best_split(
                bins[row_indices], node_grad_hess, constraints, low, high
            )
            if not split:
                leaf_value = (
                    learning_rate
                    * _newton_step(node_grad_hess.sum(axis=1), low, high)[0]
                )
                margins[row_indices] += leaf_value
                nodes.append((0, np.inf, len(nodes), leaf_value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (
                    feature,
                    bin_edges[feature][split_bin],
                    roots[-1] + len(node_queue),
                    0.0,
                )
            )
            increasing_bounds = [(low, midpoint), (midpoint, high)]
            bounds = {
                1: increasing_bounds,
                -1: increasing_bounds[::-1],
                0: [(low, high)] * 2,
            }[constraints[feature]]
            left_mask = bins[row_indices, feature] <= split_bin
            for mask, (child_low, child_high) in zip((left_mask, ~left_mask), bounds):
                node_queue.append((row_indices[mask], level + 1, child_low, child_high))
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), depth, base_margin)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at evenly spaced quantiles and the widest gaps."""
    values = np.unique(column)
    gap_indices = np.arange(len(values) - 1)
    if len(values) > _NUM_BINS:
        quantiles = np.quantile(
            column, np.linspace(0, 1, _NUM_BINS // 2), method="lower"
        )
        widest_gaps = np.diff(values).argsort(kind="stable")[1 - _NUM_BINS // 2 :]
        gap_indices = np.union1d(
            values.searchsorted(quantiles).clip(max=gap_indices[-1]), widest_gaps
        )
    return (values[gap_indices] + values[gap_indices + 1]) / 2


def _newton_step(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within bounds and its gain, given gradient and hessian sums."""
    gradient = sums[0]
    hessian = sums[1] + _L2_REGULARIZATION
    value = np.clip(-gradient / hessian, low, high)
    return value, -value * (gradient + hessian * value / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return (feature, last left bin, midpoint of child values), or None if the gain is too low."""
    histograms = [
        [np.bincount(column, weights, _NUM_BINS) for column in bins.T]
        for weights in grad_hess
    ]
    left_sums = np.cumsum(histograms, axis=2)
    total_sums = left_sums[:, :, -1:]
    left_value, left_gain = _newton_step(left_sums, low, high)
    right_value, right_gain = _newton_step(total_sums - left_sums, low, high)
    is_valid = constraints[:, None] * (right_value - left_value) >= 0
    is_valid &= (left_sums[1] > 0) & (left_sums[1] < total_sums[1])
    gains = np.where(
        is_valid, left_gain + right_gain - _newton_step(total_sums, low, high)[1], 0
    )
    best_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_index] <= _MIN_SPLIT_GAIN:
        return None
    return *best_index, (left_value[best_index] + right_value[best_index]) / 2
