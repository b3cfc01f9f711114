"""Multinomial logistic regression on a bounded training set in memory."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the columns of each row."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_softmax(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 500) -> np.ndarray:
    """Weights (features x classes) that predict the class probabilities ``targets``, by accelerated gradient steps."""
    rows = len(features)
    # The largest eigenvalue of the second moments bounds the curvature, so the step length is safe.
    curvature = np.linalg.norm(features.T @ features / rows, 2) / 2 + penalty
    weights = ahead = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(steps):
        slope = features.T @ (softmax(features @ ahead) - targets) / rows + penalty * ahead
        before, weights = weights, ahead - slope / curvature
        ahead = weights + step / (step + 3) * (weights - before)
    return weights
