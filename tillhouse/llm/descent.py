"""Gradient descent for small models with a few thousand weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a loss using full-batch Adam with linear learning rate decay. ``lowest`` is the weights' lower bound."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return weights
