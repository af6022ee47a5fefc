"""Projected L-BFGS for minimizing a smooth function subject to lower bounds on the weights.

See Nocedal and Wright, "Numerical Optimization", chapter 7.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    lower_bounds: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize ``objective`` until a step's relative improvement falls below ``tolerance``.

    ``objective`` returns the value and the gradient. ``preconditioner`` estimates the diagonal of
    the inverse Hessian.
    """
    point = initial_point
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    while True:
        is_free = (point > lower_bounds) | (gradient < 0)
        direction = (
            -_apply_inverse_hessian(gradient * is_free, history, preconditioner)
            * is_free
        )
        while True:
            step = np.maximum(point + direction, lower_bounds) - point
            new_value, new_gradient = objective(point + step)
            if new_value <= value + _SUFFICIENT_DECREASE * min(gradient @ step, 0.0):
                break
            direction /= 2
            if -(gradient @ direction) <= tolerance * value:
                return point

        if value - new_value <= tolerance * value:
            return point + step
        gradient_delta = (new_gradient - gradient) * is_free
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        point = point + step
        value = new_value
        gradient = new_gradient


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    vector = vector * preconditioner
    if history:
        step, gradient_delta = history[-1]
        vector *= (
            step @ gradient_delta / (gradient_delta * preconditioner @ gradient_delta)
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        vector += step * (alpha - gradient_delta @ vector / (step @ gradient_delta))
    return vector
