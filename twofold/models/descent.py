"""Minimization of a smooth convex loss where each evaluation is a distributed pass."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 40
MIN_STEP_SIZE = 1e-6
SUFFICIENT_DECREASE = 1e-4

_log = logging.getLogger(__name__)


class LossEvaluation(NamedTuple):
    """The loss, gradient and Hessian (or an estimate of its diagonal) at one point."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class OptimizationResult:
    """The final point, iteration count and convergence status of an optimization."""

    point: np.ndarray
    n_iterations: int
    converged: bool


Objective = Callable[[np.ndarray], Generator[Any, Any, LossEvaluation]]


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> Generator[Any, Any, OptimizationResult]:
    """Minimize with Newton's method if a Hessian is available, otherwise with L-BFGS.

    This is a solver for ``Blocks.solve``. It converges once a step's expected decrease is at most
    ``tolerance * max(loss, 1)``.
    """
    point, current = initial_point, (yield from objective(initial_point))
    history: deque = deque(maxlen=LBFGS_HISTORY_SIZE)
    for iteration in range(1, max_iterations + 1):
        direction = -_precondition_gradient(current, history)
        expected_decrease = -current.gradient @ direction
        if expected_decrease <= tolerance * max(current.loss, 1):
            return OptimizationResult(point + direction, iteration, True)
        step_size = 1.0
        candidate = yield from objective(point + direction)
        while (
            not candidate.loss
            <= current.loss - SUFFICIENT_DECREASE * step_size * expected_decrease
        ):
            step_size /= 4
            if step_size < MIN_STEP_SIZE:
                return OptimizationResult(point, iteration, False)
            candidate = yield from objective(point + step_size * direction)
        step = step_size * direction
        grad_delta = candidate.gradient - current.gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        point, current = point + step, candidate
    _log.warning(
        "a fit was cut short after %d iterations without converging", max_iterations
    )
    return OptimizationResult(point, max_iterations, False)


def _precondition_gradient(
    current: LossEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian or its L-BFGS approximation."""
    if current.curvature.ndim == 2:
        return np.linalg.lstsq(current.curvature, current.gradient)[0]
    direction, alphas = current.gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= current.curvature
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / current.curvature))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
