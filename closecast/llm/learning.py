"""Shared utilities for the small models: the sigmoid function and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def descend(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place using Adam with gradient clipping.

    The learning rate decays linearly towards zero over the second half of the steps.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        grads = gradient_fn()
        norm = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        )
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - step / (n_steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad / norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(grad / norm) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
