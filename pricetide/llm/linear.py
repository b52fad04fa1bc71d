"""Small linear models fitted on bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 200, rate: float = 0.2) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, fitted by Adam on all rows at once.

    Without rows, or with one class only, the intercept alone states the (smoothed) rate.
    """
    weights = np.zeros(x.shape[1] + 1)
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return weights
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        error = sigmoid(x @ weights[:-1].astype(x.dtype) + weights[-1]) - y
        gradient = np.append(error.astype(x.dtype) @ x / len(y) + decay * weights[:-1], error.mean())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        weights -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return weights
