"""Logistic regression on a small matrix of features."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_constant(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1))])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of the features and a constant, by Newton's method. Without both labels, only the constant counts."""
    x, weights = with_constant(features), np.zeros(features.shape[1] + 1)
    if len(labels) == 0 or labels.min() == labels.max():
        weights[-1] = 0.0 if len(labels) == 0 else 5.0 * (2 * labels[0] - 1)
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights
