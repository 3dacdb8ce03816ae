"""Logistic regression for training samples of bounded size."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 300


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_binary(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    weights: np.ndarray | float = 1.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit coefficients for targets in [0, 1] using damped Newton steps. Add a column of ones to fit a bias.

    The ridge penalty shrinks the coefficients towards `prior` (zero by default), so an empty sample returns the prior.
    """
    prior = np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        return (features @ coefficients.astype(features.dtype)).astype(float)

    def loss(coefficients: np.ndarray) -> float:
        logits = compute_logits(coefficients)
        return np.sum(
            weights * (np.logaddexp(0, logits) - targets * logits)
        ) + ridge / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(compute_logits(coefficients))
        current_loss = loss(coefficients)
        gradient = (weights * (probs - targets)).astype(
            features.dtype
        ) @ features + ridge * (coefficients - prior)
        scaled = (
            features
            * np.sqrt(weights * probs * (1 - probs)).astype(features.dtype)[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(prior)), gradient)
        while gradient @ step > 1e-3 and loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
        if gradient @ step <= 1e-3:
            break
    return coefficients


def fit_sparse_multiclass(
    features: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit L1-regularised multinomial logistic regression by accelerated proximal gradient descent.

    Returns one column of coefficients per class, many of them exactly zero. Features must be non-negative.
    """
    one_hot = np.eye(labels.max() + 1, dtype=features.dtype)[labels]
    # Row sums of the Gram matrix bound the curvature, which gives a safe step size for each feature.
    step_sizes = (2 / np.maximum(features.T @ features.sum(axis=1), 1))[:, None]
    coefficients = lookahead = np.zeros(
        (features.shape[1], one_hot.shape[1]), features.dtype
    )
    for step in range(_GRADIENT_STEPS):
        updated = lookahead - step_sizes * (
            features.T @ (softmax(features @ lookahead) - one_hot)
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1_penalty, 0
        )
        coefficients, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - coefficients
        )
    return coefficients
