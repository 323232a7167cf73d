"""Numerical helpers shared by the lightweight classifiers: the logistic function and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute `1 / (1 + exp(-values))` without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Find a local minimum from `params` within `max_iter` steps. The smooth `objective` returns (value, gradient)."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while True:
            if not -(gradient @ step) > _TOLERANCE * max(abs(value), 1):
                return params
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if step @ (gradient_delta := next_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        else:
            history.clear()
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction = direction * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for step, gradient_delta in history:
        direction = (
            direction
            + (alphas.pop() - gradient_delta @ direction / (step @ gradient_delta))
            * step
        )
    return direction
