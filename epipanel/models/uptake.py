"""Fit a logistic curve to each location's coverage to estimate its plateau."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN
from epipanel.panel import get_latest_daily_values
from epipanel.session import repartition_across_cores

# Lower and upper bounds for each curve parameter.
PLATEAU_BOUNDS = (0.0, 150.0)
MIDPOINT_DAY_BOUNDS = (-1000.0, 1000.0)
WIDTH_DAYS_BOUNDS = (1.0, 365.0)

_LOWER, _UPPER = np.array([PLATEAU_BOUNDS, MIDPOINT_DAY_BOUNDS, WIDTH_DAYS_BOUNDS]).T
_FIT_COLUMNS = ("plateau", "midpoint_day", "width_days", "rmse")


def uptake_curve_fit(vaccinations: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit ``plateau / (1 + exp((midpoint_day - t) / width_days))`` per location by least squares.

    ``t`` is the number of days since ``first_date``. Each location's time series, at most one point
    per day, is aggregated into a single row and fitted independently in a pandas UDF.
    """
    point = F.struct(F.unix_date("date").alias("day"), "coverage")
    series = (
        get_latest_daily_values(vaccinations, COVERAGE_COLUMN, "coverage")
        .groupBy("location")
        .agg(
            F.count("*").alias("points"),
            F.min("date").alias("first_date"),
            F.sort_array(F.collect_list(point)).alias("series"),
        )
    )
    fit_udf = F.pandas_udf(
        _fit_curves, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    eligible_series = repartition_across_cores(
        series.where(F.col("points") >= min_points), "location"
    )
    fitted = eligible_series.withColumn("fit", fit_udf("series.day", "series.coverage"))
    return fitted.select("location", "points", "first_date", "fit.*")


def _fit_curves(days: pd.Series, coverages: pd.Series) -> pd.DataFrame:
    fits = []
    for epoch_days, coverage in zip(days, coverages, strict=True):
        t = (epoch_days - epoch_days[0]).astype(float)
        params, sse = _refine_fit(t, coverage, _grid_search(t, coverage))
        fits.append((*params, np.sqrt(sse / len(t))))
    return pd.DataFrame(fits, columns=_FIT_COLUMNS)


def _logistic_curve(
    t: np.ndarray, midpoint: np.ndarray, width: np.ndarray
) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum((midpoint - t) / width, 300)))


def _grid_search(t: np.ndarray, coverage: np.ndarray) -> np.ndarray:
    """Grid-search midpoint and width for an initial guess, solving for the plateau in closed form."""
    midpoints = np.clip(np.linspace(-0.5, 1.5, 21) * t[-1], *MIDPOINT_DAY_BOUNDS)
    midpoint, width = map(
        np.ravel, np.meshgrid(midpoints, np.geomspace(*WIDTH_DAYS_BOUNDS, 9))
    )
    sigmoids = _logistic_curve(t, midpoint[:, None], width[:, None])
    dot_products = sigmoids @ coverage
    squared_norms = (sigmoids * sigmoids).sum(axis=1)
    plateau = np.clip(dot_products / squared_norms, *PLATEAU_BOUNDS)
    best_index = np.argmin(plateau * (plateau * squared_norms - 2 * dot_products))
    return np.array([plateau[best_index], midpoint[best_index], width[best_index]])


def _refine_fit(
    t: np.ndarray, coverage: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run bounded Levenberg-Marquardt and return the parameters and sum of squared errors (SSE)."""

    def compute_sse(candidate: np.ndarray) -> float:
        return np.sum(
            (coverage - candidate[0] * _logistic_curve(t, *candidate[1:])) ** 2
        )

    # The loop terminates: each step lowers the SSE by more than the tolerance or shrinks the next.
    sse = compute_sse(params)
    damping = 1e-3
    should_continue = True
    while should_continue:
        plateau, midpoint, width = params
        sigmoid = _logistic_curve(t, midpoint, width)
        d_midpoint = -plateau * sigmoid * (1 - sigmoid) / width
        jacobian = np.array([sigmoid, d_midpoint, d_midpoint * (t - midpoint) / width])
        neg_gradient = jacobian @ (coverage - plateau * sigmoid)
        free_mask = np.where(neg_gradient > 0, params < _UPPER, params > _LOWER)
        normal_matrix = jacobian @ jacobian.T * np.outer(free_mask, free_mask)
        step = np.linalg.solve(
            normal_matrix + np.diag(damping * np.diag(normal_matrix) + 1e-12),
            neg_gradient * free_mask,
        )
        trial_params = np.clip(params + step, _LOWER, _UPPER)
        trial_sse = compute_sse(trial_params)
        should_continue = abs(sse - trial_sse) > 1e-8 * sse + 1e-18
        if trial_sse < sse:
            params = trial_params
            sse = trial_sse
            damping = max(damping / 5, 1e-12)
        else:
            damping *= 5
    return params, sse
