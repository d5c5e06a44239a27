"""Gradient-boosted decision trees (Friedman, 2001) that compile to a single SQL expression.

Spark ML tree models score a vector column. These models score array elements within a row, which
avoids exploding a document's candidates and shuffling to regroup them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_CUTS = 48


class Split(NamedTuple):
    """An internal node; ``low`` is taken if the feature is at most ``cut``. Leaves are floats."""

    feature: int
    cut: float
    low: "Split | float"
    high: "Split | float"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    is_left = features[:, node.feature] <= node.cut
    return np.where(
        is_left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _tree_to_sql(node: Split | float, features: str) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    left = _tree_to_sql(node.low, features)
    right = _tree_to_sql(node.high, features)
    return f"IF({features}[{node.feature}] <= {node.cut!r}D, {left}, {right})"


def _grow_tree(
    bins: np.ndarray,
    bin_edges: list,
    grad_hess: np.ndarray,
    max_depth: int,
    learning_rate: float,
):
    """Fit a tree to the per-sample gradients and Hessians, the two rows of ``grad_hess``."""
    grad_sum, hess_sum = grad_hess.sum(axis=1)
    best_gain = grad_sum**2 / (hess_sum + 1) + 0.5
    best_split = None
    for feature, edges in enumerate(bin_edges if max_depth else []):
        left_grad, left_hess = (
            np.bincount(bins[:, feature], weights, len(edges)).cumsum()
            for weights in grad_hess
        )
        right_gains = (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + 1)
        gains = left_grad**2 / (left_hess + 1) + right_gains
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return round(float(-learning_rate * grad_sum / (hess_sum + 1)), 4)
    feature, split_bin = best_split
    is_left = bins[:, feature] <= split_bin
    children = (
        _grow_tree(
            bins[mask], bin_edges, grad_hess[:, mask], max_depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(feature, float(bin_edges[feature][split_bin]), *children)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log-odds is ``scale * sum(tree outputs) + shift``."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.margins(features) + self.shift)

    def probability_sql(self, features: str) -> str:
        """Return SQL that computes :meth:`probabilities` for the array named ``features``."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features) for tree in self.trees)
        margin = f"aggregate(array({tree_exprs}), 0D, (total, leaf) -> total + leaf)"
        return f"0.5D + 0.5D * tanh(({self.scale!r}D * {margin} + {self.shift!r}D) / 2)"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out data using Platt scaling (Platt, 1999)."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return BoostedTrees(self.trees, *weights.round(6).tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit boosted trees to boolean ``labels`` using logistic loss and Newton-step leaf values."""
    quantiles = np.linspace(0, 1, _MAX_CUTS)
    bin_edges = [
        np.unique(np.quantile(np.unique(c), quantiles, method="lower"))
        for c in features.T
    ]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    trees, margins = [], np.zeros(len(labels))
    for _ in range(rounds):
        probs = _sigmoid(margins)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        trees.append(_grow_tree(bins, bin_edges, grad_hess, max_depth, learning_rate))
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))
