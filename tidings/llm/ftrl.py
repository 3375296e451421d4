"""FTRL-Proximal multinomial logistic regression (McMahan et al., KDD 2013) and temperature scaling."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(1 / 50, 50, 201)


@dataclass(frozen=True)
class Ftrl:
    """Elastic-net FTRL with per-weight learning rates ``alpha / (beta + sqrt(n))``.

    The state has shape ``[2, feature, class]``: adjusted gradient sums ``z`` and sums of squared
    gradients ``n``, following the paper's notation.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularised weights. A weight is exactly zero unless ``|z|`` exceeds ``l1``."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: Iterable[tuple[np.ndarray, np.ndarray, int]]
    ) -> None:
        """Update ``state`` in place from examples of (distinct feature indices, values, label)."""
        for features, values, label in examples:
            z, n = active_state = state.take(features, axis=1)
            weights = self.weights(active_state)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            updated_n = n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
            state[:, features] = z + gradient - sigma * weights, updated_n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that maximises the likelihood of held-out labels (Guo et al., 2017).

    As in Platt scaling, targets are smoothed to (n + 1) / (n + 2) for n examples. Otherwise a sample
    with no misclassifications would push the predicted confidence to 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)
    shifted = logits - logits.max(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = shifted / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
