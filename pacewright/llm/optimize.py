"""Minimize a smooth loss where each evaluation may require a full pass over the data."""

from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    scales: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``scales`` estimates the inverse Hessian diagonal."""
    x, (loss, gradient) = x0, objective(x0)
    history, direction = [], -scales * gradient
    for _ in range(max_evaluations - 1):
        trial_loss, trial_gradient = objective(x + direction)
        if not trial_loss <= loss + 1e-4 * gradient @ direction:
            direction = direction / 3
            continue
        grad_diff = trial_gradient - gradient
        if grad_diff @ direction <= 1e-9:
            break
        history.append((direction, grad_diff))
        x = x + direction
        loss = trial_loss
        gradient = trial_gradient
        direction = -_apply_inverse_hessian(gradient, history, scales)
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: list, scales: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * scales * (step @ grad_diff) / (grad_diff @ (scales * grad_diff))
    for step, grad_diff in history:
        vector = vector + step * (
            alphas.pop() - grad_diff @ vector / (step @ grad_diff)
        )
    return vector
