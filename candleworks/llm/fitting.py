"""Lightweight optimizers for models whose training statistics Spark has already aggregated to a bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with backtracking line search. `objective` returns (loss, gradient)."""
    params = x0
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-9 * (1 + abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression. Targets may be soft labels from 0 to 1."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * (weights @ weights) / 2
        )
        return (
            loss,
            (sample_weights * (sigmoid(logits) - targets)) @ features + ridge * weights,
        )

    return minimize(objective, np.zeros(features.shape[1]), steps=500)
