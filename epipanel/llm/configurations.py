"""Bin packing for items of a few distinct sizes, as a linear programme over bin configurations.

A configuration gives the number of items of each size in a bin. The simplex method starts with one
configuration per size and generates columns by solving a knapsack problem on the dual prices. See
Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961).
"""

from __future__ import annotations

import numpy as np


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations, one per row, and the fractional bin count for each.

    The solution meets ``demands`` exactly, using at most ``1 + tolerance`` times the fewest bins.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands: equal values tie in the ratio test, which can cause simplex cycling.
    jitter = 1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    bin_counts = inverse @ (demands * jitter)
    while True:
        candidates = _find_best_configurations(sizes, inverse.sum(axis=0), capacity)
        improved = False
        while (values := candidates @ inverse.sum(axis=0)).max() > 1 + tolerance:
            entering = candidates[values.argmax()]
            improved = True
            direction = inverse @ entering
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[np.argmin(bin_counts[eligible] / direction[eligible])]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            bin_counts -= step * direction
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], bin_counts[leaving], inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
        if not improved:
            return basis, np.linalg.solve(basis.T, demands).clip(min=0)


def _find_best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value configuration containing an item of that size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest item size are independent subproblems.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(
            remaining >= 0, best_value[remaining.clip(min=0)] + dual_prices, 0
        )
        best_value[capacities] = totals.max(axis=1).clip(min=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, totals.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(rows := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[rows]]
        configurations[rows, items] += 1
        capacities[rows] -= sizes[items]
    return configurations
