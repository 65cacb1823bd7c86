"""Gradient-boosted trees over small integer features, calibrated and compiled into one SQL expression.

Spark aggregates the labelled rows into distinct feature patterns with per-label counts. The trees are trained on
those counts using the second-order gain from Chen and Guestrin, "XGBoost" (KDD 2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


class Pattern(NamedTuple):
    """A distinct combination of feature values with its total and positive row counts."""

    values: Sequence[int]
    rows: int
    positives: int


class Split(NamedTuple):
    """A decision tree node. The ``low`` branch is taken when the feature is at most ``bound``. Leaves are floats."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts the probability ``sigmoid(slope * (sum of tree outputs) + shift)``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, values: Sequence[int]) -> float:
        return sum(_predict_tree(tree, values) for tree in self.trees)

    def probability(self, values: Sequence[int]) -> float:
        return _sigmoid(self.slope * self.margin(values) + self.shift)

    def sql(self, features: Sequence[str]) -> str:
        """Build the SQL expression for the predicted probability from each feature's SQL expression."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return (
            f"0.5D + 0.5D * tanh(0.5D * ({self.slope}D * ({margin}) + {self.shift}D))"
        )


def fit_boosted_trees(
    patterns: Sequence[Pattern],
    n_trees: int = 30,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss, training each tree on the residuals of the previous ones."""
    margins, trees = [0.0] * len(patterns), []
    for _ in range(n_trees):
        derivatives = [
            _logistic_loss_derivatives(p.rows, p.positives, margin)
            for p, margin in zip(patterns, margins)
        ]
        trees.append(
            _grow_tree(
                [(p.values, *gh) for p, gh in zip(patterns, derivatives)],
                depth,
                learning_rate,
            )
        )
        margins = [
            margin + _predict_tree(trees[-1], p.values)
            for p, margin in zip(patterns, margins)
        ]
    return Forest(tuple(trees))


def calibrate(forest: Forest, held_out: Sequence[Pattern]) -> Forest:
    """Fit Platt scaling on held-out patterns, weakly regularized towards a slope of 1 and a shift of 0."""
    margins = [forest.margin(pattern.values) for pattern in held_out]
    slope, shift = 1.0, 0.0
    for _ in range(40):
        terms = [
            (m, *_logistic_loss_derivatives(p.rows, p.positives, slope * m + shift))
            for p, m in zip(held_out, margins)
        ]
        slope -= (
            0.5
            * (sum(m * g for m, g, _ in terms) + slope - 1)
            / (sum(m * m * h for m, _, h in terms) + 1)
        )
        shift -= (
            0.5
            * (sum(g for _, g, _ in terms) + shift)
            / (sum(h for _, _, h in terms) + 1)
        )
    return replace(forest, slope=slope, shift=shift)


def find_precision_threshold(
    forest: Forest, held_out: Sequence[Pattern], precision: float
) -> float:
    """Return the lowest threshold that achieves ``precision`` on held-out rows, searching from 0.5 in steps of 0.01."""
    scored = [(forest.probability(pattern.values), pattern) for pattern in held_out]
    for percent in range(50, 100):
        flagged = [
            pattern for probability, pattern in scored if probability > percent / 100
        ]
        if sum(pattern.positives for pattern in flagged) >= precision * sum(
            pattern.rows for pattern in flagged
        ):
            return percent / 100
    return 1.0


def _grow_tree(
    rows: list[tuple[Sequence[int], float, float]], depth: int, learning_rate: float
) -> Split | float:
    """Recursively build a tree from rows of (feature values, gradient, Hessian)."""
    gradient = sum(row[1] for row in rows)
    hessian = sum(row[2] for row in rows)
    best_gain = gradient**2 / (hessian + _L2_PENALTY) + _MIN_SPLIT_GAIN
    best_split = None
    for feature in range(len(rows[0][0]) if depth and rows else 0):
        gradients = defaultdict(float)
        hessians = defaultdict(float)
        for values, g, h in rows:
            gradients[values[feature]] += g
            hessians[values[feature]] += h
        g = h = 0.0
        for threshold in sorted(gradients)[:-1]:
            g = g + gradients[threshold]
            h = h + hessians[threshold]
            gain = g**2 / (h + _L2_PENALTY) + (gradient - g) ** 2 / (
                hessian - h + _L2_PENALTY
            )
            if gain > best_gain:
                best_gain, best_split = gain, (feature, threshold)
    if best_split is None:
        return -learning_rate * gradient / (hessian + _L2_PENALTY)
    feature, threshold = best_split
    low, high = (
        [row for row in rows if (row[0][feature] <= threshold) == is_low]
        for is_low in (True, False)
    )
    return Split(
        feature,
        threshold,
        _grow_tree(low, depth - 1, learning_rate),
        _grow_tree(high, depth - 1, learning_rate),
    )


def _logistic_loss_derivatives(
    rows: int, positives: int, margin: float
) -> tuple[float, float]:
    """Return the gradient and Hessian of the logistic loss with respect to the margin."""
    probability = _sigmoid(margin)
    return rows * probability - positives, rows * probability * (1 - probability)


def _predict_tree(tree: Split | float, values: Sequence[int]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if values[tree.feature] <= tree.bound else tree.high
    return tree


def _tree_to_sql(tree: Split | float, features: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"if({features[tree.feature]} <= {tree.bound}, {low}, {high})"


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(0.5 * margin)
