"""Logistic regression on a small in-memory dataset, used as a model's output layer."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    counts: np.ndarray | float = 1.0,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimize log loss with an L2 ``penalty`` centered on ``prior``.

    ``targets`` may be probabilities, and ``counts`` gives the number of examples per row. Newton
    steps are halved until the loss decreases, and fitting stops when no step decreases it.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = np.zeros(features.shape[1]) + prior
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) >= compute_loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-8:
                return weights
        weights = weights - step
