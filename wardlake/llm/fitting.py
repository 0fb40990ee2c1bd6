"""Utilities for fitting this package's small models on size-bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to every parameter with learning rate `rate`."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities along an axis."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def calibrate(
    scores: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 0.1,
) -> list[float]:
    """Fit Platt scaling and return the intercept and slopes that map score columns to log-odds."""
    design = np.column_stack([np.ones(len(labels)), scores])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        gradient = design.T @ (weights * (probs - labels)) + ridge * coefs
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        # Halve the Newton step, since a full step can overshoot on nearly separable classes.
        coefs -= np.linalg.solve(hessian + ridge * np.eye(len(coefs)), gradient) / 2
    return coefs.tolist()
