"""Ridge logistic regression and Platt calibration for the bounded training sets of the quality classifier."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 12
_CONJUGATE_GRADIENT_STEPS = 15


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LinearModel(NamedTuple):
    """A linear model that scores each row of a feature matrix."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit a logistic regression to ``targets`` in [0, 1] using Newton's method.

    The returned model predicts log-odds. The ``ridge`` penalty applies to standardized features.
    """
    design = np.ones((len(features), features.shape[1] + 1), np.float32)
    design[:, 1:] = features
    mean = design[:, 1:].mean(axis=0)
    std = design[:, 1:].std(axis=0) + 1e-3
    design[:, 1:] -= mean
    design[:, 1:] /= std
    penalty = np.array([1e-3, *[ridge] * len(mean)], np.float32)
    weights, targets = np.zeros(len(penalty), np.float32), targets.astype(np.float32)

    def compute_loss(candidate_weights: np.ndarray) -> float:
        logits = (design @ candidate_weights).astype(float)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ candidate_weights**2 / 2

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient, curvature = (probs - targets) @ design + penalty * weights, probs * (
            1 - probs
        )
        step = _solve_conjugate_gradient(
            lambda vector: (curvature * (design @ vector)) @ design + penalty * vector,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    unscaled_weights = weights[1:].astype(float) / std
    return LinearModel(unscaled_weights, float(weights[0] - unscaled_weights @ mean))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= max(1e-3 * (rhs @ rhs), 1e-8):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def calibrate(
    model: LinearModel, margins: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Calibrate the log-odds of ``model`` with Platt scaling, using its ``margins`` on held-out labelled rows."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    (slope,), intercept = fit_logistic(margins[:, None], targets, ridge=1e-3)
    return LinearModel(slope * model.weights, slope * model.bias + intercept)
