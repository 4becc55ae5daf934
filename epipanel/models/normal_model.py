"""Fit a multivariate normal model to data with missing values and sample imputations from it.

A *model* is an array whose first row is the mean and whose other rows are the covariance. A
*pattern* is a missingness pattern indicating which variables are observed in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.errors import ConvergenceError
from epipanel.operators.matrices import array_sum, slices

_MAX_EM_STEPS = 20_000
_SETTLED = 1e-4


def fit_models(df: DataFrame, size: int) -> np.ndarray:
    """Fit one model per ``weights`` entry to ``values``, arrays of ``size`` standardized numbers.

    EM needs only the sufficient statistics (cross-product sums) for each pattern, which Spark
    aggregates in one pass. The number of patterns is bounded by the number of variables rather
    than the row count, so each model can then be fitted in a single task.
    """
    observed_flags = F.transform(
        "values", lambda value: F.isnotnull(value).cast("int").cast("string")
    )
    models_df = (
        df.select(
            F.array_join(observed_flags, "").alias("pattern"), "values", "weights"
        )
        .sortWithinPartitions("pattern")
        .mapInPandas(
            _sum_by_missing_pattern, "draw int, pattern string, sums array<double>"
        )
        .groupBy("draw", "pattern")
        .agg(array_sum("sums").alias("sums"))
        .groupBy("draw")
        .applyInPandas(_fit_em, "draw int, model array<double>")
    )
    fitted_models = [model for _, model in sorted(models_df.collect())]
    if None in fitted_models:
        raise ConvergenceError(
            f"the imputation model did not settle in {_MAX_EM_STEPS} steps"
        )
    return np.array(fitted_models).reshape(-1, size + 1, size)


def impute_missing(
    values: np.ndarray, model: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Impute NaNs conditional on each row's observed values, using standard normal ``noise``."""
    mean, covariance = model[0], model[1:]
    patterns, pattern_indices = np.unique(
        ~np.isnan(values), axis=0, return_inverse=True
    )
    gains = _compute_gain_matrices(covariance, patterns.astype(float))[pattern_indices]
    # Correcting an unconditional sample by its observed residuals yields a conditional sample.
    samples = mean + noise @ np.linalg.cholesky(covariance).T
    return samples + np.einsum("rij,rj->ri", gains, np.nan_to_num(values - samples))


def add_intercept(values: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones."""
    return np.insert(values, 0, 1.0, axis=-1)


def _sum_by_missing_pattern(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in chain.from_iterable(map(slices, batches)):
        values = add_intercept(np.nan_to_num(np.stack(batch["values"])))
        weights = np.stack(batch["weights"])
        sums = [
            (
                draw,
                pattern,
                ((values[row_indices].T * weight) @ values[row_indices]).ravel(),
            )
            for pattern, row_indices in batch.groupby("pattern").indices.items()
            for draw, weight in enumerate(weights[row_indices].T)
        ]
        yield pd.DataFrame(sums, columns=["draw", "pattern", "sums"])


def _fit_em(patterns: pd.DataFrame) -> pd.DataFrame:
    """Fit one model by expectation-maximization, returning a null model if it does not converge.

    A standard normal pseudo-observation keeps the covariance nonsingular.
    """
    observed_mask = np.array(
        [list(pattern) for pattern in patterns["pattern"]], dtype=float
    )
    size = observed_mask.shape[1]
    sums = np.stack(patterns["sums"]).reshape(-1, size + 1, size + 1)
    counts = sums[:, 0, 0]
    mean = np.zeros(size)
    covariance = np.eye(size)
    model = None
    for _ in range(_MAX_EM_STEPS):
        gains = _compute_gain_matrices(covariance, observed_mask)
        # Per-pattern coefficients mapping the intercept and observed values to conditional means.
        coefficients = np.concatenate(
            [(mean - gains @ mean)[:, :, None], gains], axis=2
        )
        expected_sums = coefficients @ sums
        cross_products = (expected_sums @ coefficients.transpose(0, 2, 1)).sum(
            axis=0
        ) + np.eye(size)
        cross_products += np.tensordot(counts, covariance - gains @ covariance, axes=1)
        mean = expected_sums[:, :, 0].sum(axis=0) / (counts.sum() + 1)
        covariance, prev_covariance = (
            cross_products / (counts.sum() + 1) - np.outer(mean, mean),
            covariance,
        )
        if np.abs(covariance - prev_covariance).max() < _SETTLED:
            model = np.r_[mean, covariance.ravel()]
            break
    return pd.DataFrame({"draw": patterns["draw"][:1], "model": [model]})


def _compute_gain_matrices(
    covariance: np.ndarray, observed_mask: np.ndarray
) -> np.ndarray:
    """Return per-pattern matrices that predict all deviations from the mean given observed ones."""
    pair_mask = observed_mask[:, :, None] * observed_mask[:, None, :]
    padded_covariance = covariance * pair_mask + np.eye(len(covariance)) * (
        1 - pair_mask
    )
    return covariance @ (np.linalg.inv(padded_covariance) * pair_mask)
