"""Regression of the future case rate on coverage, with location and date fixed effects.

Location effects are removed exactly by demeaning within each location. This leaves one linear
equation per date, regardless of the number of locations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.models.solvers import conjugate_gradient
from epipanel.operators.matrices import sum_over_batches
from epipanel.session import materialize, create_small_dataframe

# Up to this many dates, the normal equations are aggregated once and solved on the driver. Above
# it, the solver is matrix-free and each iteration requires a pass over the locations.
MAX_DENSE_DATES = 2048

# Residual variation in coverage below this fraction of its sum of squares is floating-point noise.
_NOISE_TOLERANCE = 1e-17
_SCHEMA = "observations bigint, locations bigint, dates bigint, slope double, std_error double"


def two_way_fixed_effects(
    observations: DataFrame, max_dense_dates: int = MAX_DENSE_DATES
) -> DataFrame:
    """Return one row with the unbalanced-panel slope and its location-clustered standard error.

    Both are null if the fixed effects fully explain coverage.
    """
    daily_values = F.collect_list(
        F.struct(F.unix_date("date").alias("day"), "coverage", "outcome")
    )
    series = observations.groupBy("location").agg(daily_values.alias("days"))
    series = materialize(series.select("days.day", "days.coverage", "days.outcome"))
    daily_counts = sorted(
        series.select(F.explode("day").alias("day")).groupBy("day").count().collect()
    )
    if not daily_counts:
        return create_small_dataframe(
            observations.sparkSession, [(0, 0, 0, None, None)], _SCHEMA
        )

    dates, counts = np.array(daily_counts).T

    def sum_batches(
        batch_fn: Callable[[_ObservationBatch], np.ndarray], *shape: int
    ) -> np.ndarray:
        return sum_over_batches(
            series, lambda batch: batch_fn(_ObservationBatch(batch, dates)), shape
        )

    effects = _solve_date_effects(
        sum_batches, counts, dense=len(dates) <= max_dense_dates
    )
    num_locations, coverage_squares, xx, xy = sum_batches(
        lambda batch: batch.moments(effects), 4
    )
    slope = std_error = None
    if xx > _NOISE_TOLERANCE * coverage_squares:
        slope = xy / xx
        (score_squares,) = sum_batches(
            lambda batch: batch.score_squares(effects, slope), 1
        )
        std_error = np.sqrt(score_squares) / xx
    row = (int(counts.sum()), int(np.rint(num_locations)), len(dates), slope, std_error)
    return create_small_dataframe(observations.sparkSession, [row], _SCHEMA)


def _solve_date_effects(
    sum_batches: Callable, counts: np.ndarray, dense: bool
) -> list[np.ndarray]:
    """Solve for the date effects of coverage and the outcome, controlling for location effects."""
    num_dates = len(counts)

    def distributed_matvec(effects: np.ndarray) -> np.ndarray:
        return sum_batches(lambda batch: batch.times(effects), num_dates)

    matvec = (
        sum_batches(_ObservationBatch.matrix, num_dates, num_dates).dot
        if dense
        else distributed_matvec
    )
    return [
        conjugate_gradient(
            matvec, rhs, counts, 1e-12 * np.linalg.norm(scale), "date effects"
        )
        for rhs, scale in sum_batches(_ObservationBatch.targets, 2, 2, num_dates)
    ]


class _ObservationBatch:
    """All observations for a batch of locations, flattened to compute partial aggregates."""

    def __init__(self, series: pd.DataFrame, dates: np.ndarray):
        self.dates = len(dates)
        self.lengths = series["day"].map(len).to_numpy()
        self.location = np.repeat(np.arange(len(series)), self.lengths)
        self.date = np.searchsorted(dates, np.concatenate(series["day"].to_numpy()))
        self.coverage = np.concatenate(series["coverage"].to_numpy())
        self.outcome = np.concatenate(series["outcome"].to_numpy())

    def targets(self) -> np.ndarray:
        """Return each variable's right-hand side vector and the magnitude of its terms."""
        return np.array(
            [
                [self._by_date(self._centred(values)), self._by_date(np.abs(values))]
                for values in (self.coverage, self.outcome)
            ]
        )

    def matrix(self) -> np.ndarray:
        incidence = np.zeros((len(self.lengths), self.dates))
        incidence[self.location, self.date] = 1
        return np.diag(incidence.sum(axis=0)) - (incidence.T / self.lengths) @ incidence

    def times(self, effects: np.ndarray) -> np.ndarray:
        """Multiply :meth:`matrix` by ``effects`` without materializing the matrix."""
        return self._by_date(self._centred(effects[self.date]))

    def moments(self, effects: list[np.ndarray]) -> np.ndarray:
        x, y = self._net_of(effects)
        return np.array(
            [len(self.lengths), self.coverage @ self.coverage, x @ x, x @ y]
        )

    def score_squares(self, effects: list[np.ndarray], slope: float) -> np.ndarray:
        x, y = self._net_of(effects)
        return np.sum(
            np.bincount(self.location, x * (y - slope * x)) ** 2, keepdims=True
        )

    def _net_of(self, effects: list[np.ndarray]) -> list[np.ndarray]:
        """Return coverage and outcome residuals after removing date and location effects."""
        pairs = zip((self.coverage, self.outcome), effects, strict=True)
        return [
            self._centred(values - date_effects[self.date])
            for values, date_effects in pairs
        ]

    def _centred(self, values: np.ndarray) -> np.ndarray:
        return (
            values - (np.bincount(self.location, values) / self.lengths)[self.location]
        )

    def _by_date(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.date, values, self.dates)
