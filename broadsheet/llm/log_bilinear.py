"""Class-factored log-bilinear language model (Mnih and Teh, 2012; Baltescu and Blunsom, 2015).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a
predicted vector. Its dot products with the output embeddings score the next symbol's class, and then the
symbol within that class. Training uses noise-contrastive estimation (NCE) at both levels and needs no
normalization. Scoring normalizes both exactly, using about 1% of the dot products of a full softmax.
"""

from dataclasses import dataclass

import numpy as np

from broadsheet.llm.words import counts_to_offsets, positions_in_runs, run_indices

# Number of same-class examples that share noise samples, so training can use batched matrix multiplication.
GROUP_SIZE = 32
_BLOCK_CELLS = 1 << 17


@dataclass(frozen=True)
class Hyperparameters:
    """Model dimensions and training settings."""

    symbols: int = 16_384
    classes: int = 64
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 8
    batch_tokens: int = 4096
    learning_rate: float = 0.3


class LogBilinear:
    """Log-bilinear model over symbols with positive ``counts``. All weights are views of the ``parameters`` array.

    Scores are offsets from the unigram distribution, which is also the noise distribution. An untrained model
    is therefore equivalent to the unigram model.
    """

    def __init__(
        self,
        config: Hyperparameters,
        counts: np.ndarray,
        parameters: np.ndarray | None = None,
    ):
        self.shape, self.n_symbols = config, len(counts)
        # Balance classes by the sum of sqrt(count), so frequent symbols end up in small classes.
        sqrt_counts = np.sqrt(counts)
        buckets = (
            (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * config.classes
        ).astype(int)
        self.class_of = np.unique(buckets, return_inverse=True)[1].astype(np.int16)
        self.bounds = counts_to_offsets(np.bincount(self.class_of))
        self.cumulative = counts_to_offsets(counts)
        class_counts = np.diff(self.cumulative[self.bounds])
        self.log_noise = np.log(
            np.append(counts / class_counts[self.class_of], class_counts / counts.sum())
        )

        dim = config.dimensions
        sizes = [
            len(counts) * dim,
            config.context * dim * dim,
            len(self.log_noise) * (dim + 1),
        ]
        if parameters is None:
            init_std = np.repeat([0.1, (config.context * dim) ** -0.5, 0], sizes)
            parameters = np.random.default_rng(0).normal(0, init_std)
        self.parameters = parameters.astype(np.float32)
        inputs, positions, outputs = np.split(self.parameters, np.cumsum(sizes)[:-1])
        self.inputs = inputs.reshape(-1, dim)
        self.positions = positions.reshape(-1, dim)
        # One row per symbol, followed by one row per class. The last column is the bias.
        self.outputs = outputs.reshape(-1, dim + 1)
        self._squares = [
            np.ones((len(table), 1), np.float32)
            for table in (self.inputs, self.positions, self.outputs)
        ]

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of noise-contrastive estimation over the shuffled examples."""
        order = rng.permutation(len(symbols))
        classes = self.class_of[symbols[order]]
        sizes = np.bincount(classes)
        starts = counts_to_offsets(-(-sizes // GROUP_SIZE) * GROUP_SIZE)
        padded_rows = np.full(starts[-1], -1)
        padded_rows[starts[run_indices(sizes)] + positions_in_runs(sizes)] = order[
            np.argsort(classes, kind="stable")
        ]
        groups = rng.permutation(padded_rows.reshape(-1, GROUP_SIZE))
        for batch in np.array_split(
            groups, -(-len(padded_rows) // self.shape.batch_tokens)
        ):
            self._step(
                contexts[batch], symbols[batch], (batch >= 0).astype(np.float32), rng
            )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's normalized probability given its context."""
        order = np.argsort(self.class_of[symbols], kind="stable")
        starts = counts_to_offsets(np.bincount(self.class_of[symbols]))
        outputs = self.outputs.copy()
        outputs[:, -1] += self.log_noise
        log_probs = np.empty(len(symbols))
        for class_id, (low, high) in enumerate(
            zip(self.bounds, self.bounds[1 : len(starts)])
        ):
            block_size = _BLOCK_CELLS // max(high - low, len(self.bounds)) + 1
            for start in range(starts[class_id], starts[class_id + 1], block_size):
                rows = order[start : min(start + block_size, starts[class_id + 1])]
                predicted = self._predict(self._context_vectors(contexts[rows]))
                class_log_probs = _log_softmax(
                    outputs[self.n_symbols :] @ predicted.T, class_id
                )
                log_probs[rows] = class_log_probs + _log_softmax(
                    outputs[low:high] @ predicted.T, symbols[rows] - low
                )
        return log_probs

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(-1, len(self.positions))

    def _predict(self, vectors: np.ndarray) -> np.ndarray:
        predicted = np.ones((len(vectors), self.shape.dimensions + 1), np.float32)
        predicted[:, :-1] = vectors @ self.positions
        return predicted

    def _step(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        mask: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one training step on a batch of example groups. ``mask`` is 0 for padding entries."""
        k = self.shape.noise_samples
        classes = self.class_of[symbols[:, :1]].astype(np.int64)

        def sample_noise(low, high) -> np.ndarray:
            samples = rng.integers(
                self.cumulative[low], self.cumulative[high], (len(symbols), k)
            )
            return np.searchsorted(self.cumulative, samples, side="right") - 1

        def nce_posterior(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(k))))

        # Each group shares its true class, followed by noise classes and noise symbols from the true class.
        class_rows = self.n_symbols + np.hstack(
            [classes, self.class_of[sample_noise(0, -1)]]
        )
        shared_rows = np.hstack(
            [class_rows, sample_noise(self.bounds[classes], self.bounds[classes + 1])]
        )
        shared = self.outputs.take(shared_rows, axis=0)
        targets = self.outputs.take(symbols, axis=0)
        vectors = self._context_vectors(contexts)
        predicted = self._predict(vectors).reshape(targets.shape)

        shared_errors = -nce_posterior(predicted @ shared.transpose(0, 2, 1))
        shared_errors[..., 0] += 1
        shared_errors *= mask[..., None]
        target_errors = (
            (1 - nce_posterior(np.einsum("gsd,gsd->gs", predicted, targets))) * mask
        )[..., None]
        predicted_grad = (shared_errors @ shared + target_errors * targets).reshape(
            len(vectors), -1
        )[:, :-1]

        input_grad = np.zeros_like(self.inputs)
        output_grad = np.zeros_like(self.outputs)
        _scatter_add_rows(input_grad, contexts, predicted_grad @ self.positions.T)
        _scatter_add_rows(
            output_grad, shared_rows, shared_errors.transpose(0, 2, 1) @ predicted
        )
        _scatter_add_rows(output_grad, symbols, target_errors * predicted)
        self._ascend([input_grad, vectors.T @ predicted_grad, output_grad])

    def _ascend(self, gradients: list[np.ndarray]) -> None:
        """Apply an Adagrad gradient ascent update with one step size per row."""
        for table, sum_squares, gradient in zip(
            (self.inputs, self.positions, self.outputs), self._squares, gradients
        ):
            sum_squares += np.einsum("rd,rd->r", gradient, gradient)[:, None]
            gradient *= self.shape.learning_rate / np.sqrt(sum_squares)
            table += gradient


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column of ``logits`` at the row given by ``targets``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
