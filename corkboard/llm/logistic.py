"""Logistic regression on a bounded sample, with probability calibration."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LinearModel:
    """Linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sums each row in the same order regardless of batching.
        return (features * self.weights).sum(axis=1) + self.bias


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
) -> LinearModel:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    feature_means = features.mean(axis=0, dtype=np.float64)
    design = np.column_stack([features - feature_means, np.ones(len(features))])
    penalties = np.append(np.full(len(feature_means), penalty), 1e-2)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - targets) + penalties * weights
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], float(weights[-1] - weights[:-1] @ feature_means))


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling to map columns of held-out logits to a single calibrated logit."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    return fit_logistic(
        logits, np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    )
