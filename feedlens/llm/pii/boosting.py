"""Gradient-boosted decision trees, trained on NumPy arrays and evaluated as Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.common.training import logistic_loss, minimize, sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """An internal node. Values <= ``threshold`` go to ``low``; each child is another split or a leaf value."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit ``count`` trees in sequence, each to the gradient and Hessian of the current ensemble's log loss."""
    bin_edges = [_cut_points(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T)
        ],
        axis=1,
    )
    flat_bins = bins + _BINS * np.arange(len(bin_edges))
    trees, margins = [], np.zeros(len(labels))

    def score_leaf(grad, hess):
        return grad**2 / (hess + _LEAF_PENALTY)

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Tree:
        probabilities = sigmoid(margins[rows])
        grad, hess = (
            np.bincount(
                flat_bins[rows].ravel(),
                weights.repeat(len(bin_edges)),
                _BINS * len(bin_edges),
            )
            .reshape(-1, _BINS)
            .cumsum(1)
            for weights in (
                probabilities - labels[rows],
                probabilities * (1 - probabilities),
            )
        )
        totals = grad[0, -1], hess[0, -1]
        gains = (
            score_leaf(grad, hess)
            + score_leaf(totals[0] - grad, totals[1] - hess)
            - score_leaf(*totals)
        )
        feature, split_bin = divmod(int(gains.argmax()), _BINS)
        if not remaining_depth or gains[feature, split_bin] < _MIN_SPLIT_GAIN:
            return float(-learning_rate * totals[0] / (totals[1] + _LEAF_PENALTY))
        is_low = bins[rows, feature] <= split_bin
        return Split(
            feature,
            float(bin_edges[feature][split_bin]),
            grow_tree(rows[is_low], remaining_depth - 1),
            grow_tree(rows[~is_low], remaining_depth - 1),
        )

    for _ in range(count):
        trees.append(grow_tree(np.arange(len(labels)), depth))
        margins += predict_margins(trees[-1:], features)
    return trees


def _cut_points(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) > _BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
        )
    return (values[1:] + values[:-1]) / 2


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of all tree outputs) for each row of ``features``."""

    def predict_tree(tree: Tree):
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.threshold,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a SQL expression that sums the tree outputs, given a SQL expression for the feature array."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features_expr}[{tree.feature}] <= {tree.threshold!r}D, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(to_sql, [0.0, *trees]))}), 0D, (total, leaf) -> total + leaf)"


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: maps margins to probabilities with a logistic function (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out examples. Label smoothing keeps the fit stable when the classes are separable."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = logistic_loss(params[0] * margins + params[1], targets)
            return loss, np.array([errors @ margins, errors.sum()])

        return cls(*minimize(objective, np.array([1.0, 0.0])).tolist())

    def of_array(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        return sigmoid(self.slope * margins + self.intercept)

    def of_column(self, margin: Column) -> Column:
        """Return the calibrated probability as a Spark column expression."""
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold that minimizes cost on these examples, where a false positive costs 1.

    Ties go to the threshold closest to the Bayes-optimal one for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.array(
        sorted(
            [bayes_threshold, *np.linspace(0.05, 0.95, 19)],
            key=lambda t: abs(t - bayes_threshold),
        )
    )
    predicted = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            (
                (predicted & ~labels).sum(1)
                + false_negative_cost * (~predicted & labels).sum(1)
            ).argmin()
        ]
    )
