"""L-BFGS optimizer shared by the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of steps."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-4, max_steps: int = 5000
) -> np.ndarray:
    """Run L-BFGS until the relative decrease in loss over ten steps is within `tolerance`.

    `objective` returns the loss and gradient at a point. Raises `ConvergenceError` if
    `max_steps` is reached before convergence.
    """
    x, (loss, gradient), history = x0, objective(x0), deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([np.inf] * _HISTORY_SIZE)
    for _ in range(max_steps):
        recent_losses.append(loss)
        if recent_losses.popleft() - loss <= tolerance * max(abs(loss), 1):
            return x
        direction = _search_direction(gradient, history)
        step_size = 1.0
        while step_size > _MIN_STEP_SIZE:
            next_loss, next_gradient = objective(x + step_size * direction)
            if next_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 4
        else:
            return x
        delta_x = step_size * direction
        delta_grad = next_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        else:
            history.clear()
        x = x + delta_x
        loss = next_loss
        gradient = next_gradient
    raise ConvergenceError(
        f"the loss was still falling after {max_steps} steps, at {loss:.6g}"
    )


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from recent curvature using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction = direction - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction
