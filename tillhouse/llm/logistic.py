"""Logistic regression for a small number of features."""

import numpy as np

MAX_ITERATIONS = 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    prior_precision: float,
) -> np.ndarray:
    """Return the maximum a posteriori (MAP) weights under a Gaussian prior, or `prior_mean` if there are no rows.

    Each iteration maximises the Jaakkola-Jordan quadratic lower bound, so unlike Newton's method it cannot
    overshoot when the classes are separable.
    """
    weights = np.asarray(prior_mean, float)
    rhs = features.T @ (labels - 0.5) + prior_precision * weights
    for _ in range(MAX_ITERATIONS):
        margins = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = (features.T * (np.tanh(margins / 2) / (2 * margins))) @ features
        previous_weights = weights
        weights = np.linalg.solve(
            curvature + prior_precision * np.eye(len(weights)), rhs
        )
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights
