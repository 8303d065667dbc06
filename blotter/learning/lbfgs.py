"""L-BFGS with a strong Wolfe line search, configured like MLlib's solver.

The driver holds only weight vectors. Each evaluation of the objective runs a Spark job over all training rows.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-6
_STEP_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    size: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, float]:
    """Minimize a loss-and-gradient ``objective`` starting from ``weights``. Return the final weights and loss."""
    loss, gradient = objective(weights)
    min_improvement, n_iter = TOLERANCE * loss, 0
    history = deque(maxlen=_STEP_HISTORY_SIZE)
    losses = deque([math.inf], _LOSS_HISTORY_SIZE)
    while n_iter < max_iterations:
        if max(losses) - loss <= min_improvement or np.linalg.norm(gradient) <= max(
            TOLERANCE * loss, 1e-8
        ):
            break
        direction = _compute_search_direction(gradient, history)
        initial = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        accepted = _search(
            objective,
            weights,
            direction,
            initial,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        )
        if accepted:
            history.append((accepted.size * direction, accepted.gradient - gradient))
            weights = weights + accepted.size * direction
            loss = accepted.loss
            gradient = accepted.gradient
            losses.append(loss)
            n_iter += 1
        elif history:
            history.clear()
        else:
            break
    return weights, float(loss)


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    initial: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Bracket and zoom in on a step that meets the strong Wolfe conditions. Return None if no trial meets them."""
    best = initial
    bound = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and initial.slope < 0:
        loss, gradient = objective(weights + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient @ direction, gradient)
        was_unbracketed = bound is None
        if (
            not loss <= initial.loss + _WOLFE_C1 * step_size * initial.slope
            or loss >= best.loss
        ):
            bound = trial
        elif abs(trial.slope) <= -_WOLFE_C2 * initial.slope:
            return trial
        else:
            if trial.slope * (1 if was_unbracketed else bound.size - best.size) >= 0:
                bound = best
            best = trial
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if was_unbracketed and bound else trials_left - 1
        )
        step_size = (
            _interpolate_cubic(*sorted((best, bound), key=lambda t: t.size))
            if bound
            else 1.5 * step_size
        )
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolant through two trials, clamped away from both endpoints."""
    width = right.size - left.size
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.size - width * (
        np.clip(fraction, 0.1, 0.9) if np.isfinite(fraction) else 0.5
    )
