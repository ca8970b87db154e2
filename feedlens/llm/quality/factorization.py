"""A second-order factorisation machine on sparse rows (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from feedlens.llm.common.arrays import (
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
)
from feedlens.llm.common.training import logistic_loss

_BATCH_ROWS = 32
_MIN_STEPS = 400


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: column indices (``features``), ``values`` and entry counts per row (``sizes``)."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        entries = concat_ranges(group_offsets(self.sizes)[indices], self.sizes[indices])
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[indices]
        )


@dataclass
class FactorizationMachine:
    """A linear model plus pairwise feature interactions, weighted by the dot product of their latent ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log odds of each row, in time linear in its number of features."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = group_sums(scaled, rows.sizes)
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        unary = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            self.bias
            + group_sums(unary, rows.sizes)
            + np.einsum("ij,ij->i", sums, sums) / 2,
            scaled,
            sums,
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
        learning_rate: float = 0.05,
        weight_decay: float = 1e-3,
    ) -> "FactorizationMachine":
        """Minimise the log loss with minibatch AdaGrad. Small samples train for extra epochs so they converge."""
        rng = np.random.default_rng(0)
        parameters = np.column_stack(
            [np.zeros(n_features), rng.normal(0, 0.05, (n_features, rank))]
        )
        parameters[np.bincount(rows.features, minlength=n_features) == 0] = 0
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            parameters[:, 0],
            parameters[:, 1:],
        )
        squared_grad_sums = np.ones(n_features)
        n_batches = -(-len(labels) // _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                batch = rows.take(batch_indices)
                margins, scaled, sums = model._forward(batch)
                row_ids = group_indices(batch.sizes)
                weight_grads = (
                    logistic_loss(margins, labels[batch_indices])[1][row_ids]
                    * batch.values
                )[:, None]
                order = np.argsort(batch.features, kind="stable")
                feature_ids, counts = np.unique(batch.features, return_counts=True)
                gradient = group_sums(
                    np.hstack([weight_grads, weight_grads * (sums[row_ids] - scaled)])[
                        order
                    ],
                    counts,
                )
                gradient += weight_decay * parameters[feature_ids]
                squared_grad_sums[feature_ids] += (gradient**2).mean(axis=1)
                parameters[feature_ids] -= (
                    learning_rate
                    * gradient
                    / np.sqrt(squared_grad_sums[feature_ids])[:, None]
                )
        return model
