"""A small logistic regression in numpy, for models with a handful of inputs."""

from __future__ import annotations

import numpy as np


def probability(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large inputs."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, target: np.ndarray, ridge: float = 0.1, steps: int = 2000) -> np.ndarray:
    """Weights that minimise the ridge-penalised log loss of `target` (0 to 1) given `x`.

    Each step divides the gradient by an upper bound of the curvature, so the loss never rises,
    even where the classes can be separated.
    """
    weights = np.zeros(x.shape[1])
    inverse = np.linalg.inv(x.T @ x / 4 + ridge * np.eye(x.shape[1]))
    for _ in range(steps):
        change = inverse @ (x.T @ (probability(x @ weights) - target) + ridge * weights)
        weights -= change
        if np.abs(change).max() < 1e-5:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of the truth."""
    positive, negative = truth.sum(), (~truth).sum()
    target = np.where(truth, (positive + 1) / (positive + 2), 1 / (negative + 2))
    slope, offset = fit_logistic(np.stack([margins, np.ones_like(margins)], axis=1), target, ridge=1e-3)
    return float(slope), float(offset)
