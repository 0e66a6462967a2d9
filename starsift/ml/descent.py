"""Optimizers that compute steps for minimizing a smooth convex function plus a weighted L1 penalty.

Each pass over the data yields the gradient, the Hessian diagonal, and the Hessian block for a few leading coordinates.
If that block covers every coordinate, the step is an exact proximal Newton step. Otherwise the full Hessian is never
materialized, and the block and diagonal are the initial approximation for a limited-memory quasi-Newton step. This
works well on principal components, where the first few dominate and the rest are nearly uncorrelated.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 24


class GradientInfo(NamedTuple):
    """Derivatives at `point` from one pass over the data. `block` is the Hessian of the `leading` coordinates."""

    point: np.ndarray
    gradient: np.ndarray
    diagonal: np.ndarray
    leading: np.ndarray
    block: np.ndarray


class NewtonOptimizer:
    """Proximal Newton optimizer for problems where the full Hessian is available."""

    def __init__(self, l1: np.ndarray):
        self._l1 = l1

    def aim(self, grad_info: GradientInfo) -> None:
        """Compute the search direction from a point accepted by the line search."""
        self._slope, self._step = (
            grad_info,
            _minimise_quadratic(grad_info, self._l1) - grad_info.point,
        )

    def trial(self, step_size: float) -> tuple[np.ndarray, float]:
        """Return the trial point for `step_size` and the expected decrease in the objective."""
        start = self._slope.point
        expected_decrease = (
            self._l1 @ (np.abs(start) - np.abs(start + self._step))
            - self._slope.gradient @ self._step
        )
        return start + step_size * self._step, step_size * expected_decrease


class QuasiNewtonOptimizer:
    """Orthant-wise quasi-Newton (OWL-QN) optimizer. Memory and time per step are linear in the dimension.

    Each step stays in its starting orthant, where the L1 norm is linear, and skips zero coefficients whose gradient is
    within the L1 penalty. See Andrew and Gao, "Scalable Training of L1-Regularized Log-Linear Models" (2007).
    """

    def __init__(self, l1: np.ndarray):
        self._l1 = l1
        self._slope = None
        self._moves = deque(maxlen=_HISTORY_SIZE)

    def aim(self, grad_info: GradientInfo) -> None:
        if self._slope is not None:
            self._moves.append(
                (
                    grad_info.point - self._slope.point,
                    grad_info.gradient - self._slope.gradient,
                )
            )
        exceeds_penalty = np.abs(grad_info.gradient) > self._l1
        self._orthant = np.where(
            grad_info.point != 0,
            np.sign(grad_info.point),
            -np.sign(grad_info.gradient) * exceeds_penalty,
        )
        is_free = (self._orthant != 0) | (self._l1 == 0)
        self._slope, self._descent = (
            grad_info,
            -(grad_info.gradient + self._l1 * self._orthant) * is_free,
        )
        self._step = self._solved(is_free)

    def trial(self, step_size: float) -> tuple[np.ndarray, float]:
        point = self._slope.point + step_size * self._step
        point[(self._l1 > 0) & (point * self._orthant < 0)] = 0
        return point, step_size * self._descent @ self._step

    def _solved(self, is_free: np.ndarray) -> np.ndarray:
        """Compute the search direction with the L-BFGS two-loop recursion over the free coordinates."""
        history = [
            (s * is_free, y * is_free, s @ (y * is_free)) for s, y in self._moves
        ]
        history = [
            (s, y, curvature)
            for s, y, curvature in history
            if curvature > 1e-8 * np.abs(s) @ np.abs(y)
        ]
        residual, alphas = self._descent.copy(), []
        for s, y, curvature in reversed(history):
            alphas.append(s @ residual / curvature)
            residual -= alphas[-1] * y
        step = residual / self._slope.diagonal
        block_mask = is_free[self._slope.leading]
        block_indices = self._slope.leading[block_mask]
        step[block_indices] = np.linalg.solve(
            self._slope.block[np.ix_(block_mask, block_mask)], residual[block_indices]
        )
        for s, y, curvature in history:
            step += (alphas.pop() - y @ step / curvature) * s
        return step


def _minimise_quadratic(grad_info: GradientInfo, l1: np.ndarray) -> np.ndarray:
    """Minimize the local quadratic model plus a weighted L1 penalty using an active-set method.

    With the signs fixed, the problem is a linear system. A step stops early when a coefficient reaches
    0. After a full step, the zero coefficient that most violates the optimality conditions is freed.
    """
    start = grad_info.point
    gradient = grad_info.gradient
    hessian = grad_info.block
    point, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(start)):
        is_free = (signs != 0) | (l1 == 0)
        model_gradient = gradient + hessian @ (point - start) + l1 * signs
        step = np.zeros(len(point))
        step[is_free] = -np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], model_gradient[is_free]
        )
        zero_crossings = np.flatnonzero((l1 > 0) & (signs * (point + step) < 0))
        if len(zero_crossings):
            step_sizes = -point[zero_crossings] / step[zero_crossings]
            point += step_sizes.min() * step
            point[zero_crossings[step_sizes.argmin()]] = signs[
                zero_crossings[step_sizes.argmin()]
            ] = 0
            continue
        point += step
        model_gradient = gradient + hessian @ (point - start)
        violations = np.where(is_free, 0.0, np.abs(model_gradient) - l1 * (1 + 1e-9))
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(model_gradient[violations.argmax()])
    return point
