"""A small convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, convolutions of several widths, global max pooling and a softmax
output that gives the class probabilities. See Kim, "Convolutional Neural
Networks for Sentence Classification" (2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
_WINDOW_BATCH_SIZE = 16


class ByteNetwork:
    """A byte-level CNN with forward and backward passes. Each window is a padded row of bytes."""

    def __init__(
        self,
        n_classes: int,
        rng: np.random.Generator,
        widths: Sequence[int] = (1, 2, 3, 5),
        filters_per_width: int = 16,
        embedding_size: int = 8,
    ):
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * embedding_size
        # All filters share one matrix, so narrower filters are masked to zero beyond their width.
        self.support = np.arange(self.reach * embedding_size)[:, None] < fan_in
        initial_weights = {
            "embedding": rng.normal(0, 0.3, (PADDING + 1, embedding_size)),
            "filters": rng.normal(size=self.support.shape)
            * self.support
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(0, len(fan_in) ** -0.5, (len(fan_in), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window. Requires at least one window."""
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        batches = (
            self._grams(windows[start : start + _WINDOW_BATCH_SIZE]) for start in starts
        )
        pooled = np.concatenate(
            [self._responses(ngrams).max(axis=0) for ngrams in batches]
        )
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight array."""
        weights = self.weights
        ngrams = self._grams(windows)
        rows = np.arange(len(windows))
        activations = self._responses(ngrams)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ weights["output"].T * (features > 0)

        # Max pooling passes gradients only to the n-gram with each filter's highest activation.
        max_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        inputs = weights["embedding"][max_ngrams].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            max_ngrams.size, -1
        )
        grad_embedding = [
            np.bincount(max_ngrams.ravel(), grad, PADDING + 1) for grad in grad_inputs.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": np.einsum("wfi,wf->if", inputs, grad_pooled) * self.support,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Run ``steps`` of Adam on (windows, labels) batches with linear learning rate decay."""
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, batch in zip(range(1, steps + 1), batches, strict=False):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return byte n-grams of the maximum filter width, indexed by position and window."""
        padded = np.full(
            (windows.shape[1] + self.reach - 1, len(windows)), PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        return sliding_window_view(padded, self.reach, axis=0)

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(-1, len(self.support))
        )
        return (inputs @ self.weights["filters"]).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
