"""Logistic regression on a bounded sample, by Newton's method with a ridge."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, turns: int = 15) -> np.ndarray:
    """Weights for the columns of ``features`` and, last, the intercept; ``target`` holds probabilities."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(turns):
        p = sigmoid(x @ weights)
        slope = x.T @ (target - p) - penalty * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
