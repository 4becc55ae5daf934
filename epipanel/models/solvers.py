"""Iterative solvers that delegate the expensive pass over the data to a callback."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from epipanel.errors import ConvergenceError

# The value, gradient and negative Hessian of a concave objective at a point.
Evaluation = tuple[float, np.ndarray, np.ndarray]


def maximize(
    objective: Callable[[np.ndarray], Evaluation],
    num_params: int,
    description: str,
    negligible: float = 1e-12,
    max_iterations: int = 200,
) -> np.ndarray:
    """Return the argmax of a strictly concave function, using Newton's method with step halving.

    Stops when each parameter's step is within a relative tolerance of 1e-6 plus the absolute
    tolerance ``negligible``.
    """
    params = np.zeros(num_params)
    step = np.zeros(num_params)
    best_value = -np.inf
    for _ in range(max_iterations):
        value, gradient, neg_hessian = objective(params + step)
        if not np.isfinite(neg_hessian).all() or not value >= best_value - 1e-12 * abs(
            best_value
        ):
            step /= 2
            continue
        params, best_value = params + step, value
        try:
            step = np.linalg.solve(neg_hessian, gradient)
        except np.linalg.LinAlgError as error:
            raise ConvergenceError(
                f"{description} did not converge: it has no curvature"
            ) from error
        # Convergence is quadratic, so the remaining error is roughly the square of this step.
        if np.all(np.abs(step) <= 1e-6 * np.abs(params) + negligible):
            return params + step
    raise ConvergenceError(f"{description} did not converge in {max_iterations} passes")


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
    description: str,
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` for a consistent positive semi-definite system.

    ``diagonal`` is a positive approximation of the matrix diagonal, used as a Jacobi
    preconditioner. Stops when the residual norm is at most ``tolerance``.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    max_iterations = 10 * len(rhs) + 100
    for _ in range(max_iterations):
        if np.linalg.norm(residual) <= tolerance:
            return solution
        rho = residual @ (residual / diagonal)
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + direction * (residual @ (residual / diagonal)) / rho
        )
    raise ConvergenceError(f"{description} did not converge in {max_iterations} passes")
