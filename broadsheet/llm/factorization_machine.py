"""A second-order factorisation machine for sparse rows (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.words import counts_to_offsets, positions_in_runs, run_indices


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format.

    Row ``i`` holds the entries from ``offsets[i]`` to ``offsets[i + 1]``. Each row must have at least one
    entry and no duplicate features.
    """

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        row_sizes = np.diff(self.offsets)[row_indices]
        entry_indices = np.repeat(
            self.offsets[row_indices], row_sizes
        ) + positions_in_runs(row_sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            counts_to_offsets(row_sizes),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` along its last axis within each row."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias and one column of ``weights`` per feature: its linear weight, then its latent factors.

    The interaction weight of two features is the dot product of their latent factors.
    """

    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        steps: int = 800,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        weight_decay: float = 0.002,
    ) -> "FactorizationMachine":
        """Minimise logistic loss using mini-batch Adagrad with weight decay. With no rows, the model predicts 0.5."""
        if not len(labels):
            return cls(0.0, np.zeros((rank + 1, n_features)))
        rng = np.random.default_rng(0)
        weights = np.vstack(
            [np.zeros(n_features), rng.normal(0, 0.01, (rank, n_features))]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        squared_gradient_sum = np.ones_like(weights)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            residuals, gradient = cls(bias, weights).gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            squared_gradient_sum += gradient**2
            weights = weights * (1 - weight_decay) + learning_rate * gradient / np.sqrt(
                squared_gradient_sum
            )
            bias += learning_rate * residuals.mean()
        return cls(bias, weights)

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's log odds in time linear in the number of entries.

        The sum of pairwise products is half the difference between the squared sum and the sum of squares.
        """
        terms = self.weights[:, rows.features] * rows.values
        row_sums = rows.sums(terms)
        return (
            self.bias
            + row_sums[0]
            + 0.5
            * (
                (row_sums[1:] ** 2).sum(axis=0)
                - rows.sums((terms[1:] ** 2).sum(axis=0))
            )
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.log_odds(rows) / 2)

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's residual and the gradient of the log likelihood with respect to ``weights``."""
        residuals = labels - self.probabilities(rows)
        row_indices = run_indices(np.diff(rows.offsets))
        terms = self.weights[1:, rows.features] * rows.values
        entry_gradients = np.vstack(
            [np.ones(len(row_indices)), rows.sums(terms)[:, row_indices] - terms]
        ) * (residuals[row_indices] * rows.values)
        return residuals, np.array(
            [
                np.bincount(rows.features, grad, self.weights.shape[1])
                for grad in entry_gradients
            ]
        )
