"""L-BFGS optimiser used to fit the two conditional random fields."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Objective, num_params: int, ridge: float, tolerance: float
) -> np.ndarray:
    """Minimise a convex loss plus a ridge penalty with L-BFGS, starting from zero.

    `objective` returns the loss and gradient. Stops once a step's relative loss improvement is at most `tolerance`.
    """

    def penalised_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params)
        return loss + ridge / 2 * _dot(params, params), gradient + ridge * params

    params, history = np.zeros(num_params), deque(maxlen=HISTORY_SIZE)
    loss, gradient = penalised_objective(params)
    while _dot(gradient, gradient) > 1e-12:
        step = _search_direction(gradient, history)
        new_loss, new_gradient = penalised_objective(params + step)
        while new_loss > loss + SUFFICIENT_DECREASE * _dot(gradient, step) + 1e-9:
            step /= 2
            new_loss, new_gradient = penalised_objective(params + step)
        if len(history) > 2 and loss - new_loss <= tolerance * loss:
            return params + step
        history.append((step, new_gradient - gradient))
        params, loss, gradient = params + step, new_loss, new_gradient
    return params


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction = (
            direction
            + (
                alphas.pop()
                - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
            )
            * step
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose results vary with the thread count."""
    return float(np.einsum("i,i->", left, right))
