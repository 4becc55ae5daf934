"""Adjusted regression on all 14 location attributes, with multiple imputation of missing values.

Few locations have every attribute, so complete-case analysis would discard most of the data.
Instead, missing values are imputed several times, the regression is fitted to each imputed
dataset, and the estimates are pooled using Rubin's rules.

Each imputation is drawn from a multivariate normal model of the attributes and the location's mean
predictors and outcome, fitted by EM to a separate bootstrap sample of locations (Honaker and King,
2010). The daily rows are scanned once; all later steps use one row of aggregates per location.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import LOCATION_ATTRIBUTES
from epipanel.functions.numbers import (
    hashed_normal,
    hashed_uniform,
    poisson_weight,
    has_multiple_values,
)
from epipanel.models.normal_model import impute_missing, fit_models, add_intercept
from epipanel.models.regression import (
    DAILY_PREDICTORS,
    covariance_matrix,
    invert_covariance,
    build_regression_rows,
)
from epipanel.operators.matrices import slices, sum_over_batches
from epipanel.panel import get_location_attributes
from epipanel.session import materialize, create_small_dataframe

# Variable vectors are ordered with the daily variables first, then the location attributes.
_DAILY_VARIABLES = ("outcome", *DAILY_PREDICTORS)
_VARIABLES = (*_DAILY_VARIABLES, *LOCATION_ATTRIBUTES)
_SCHEMA = (
    "term string, coefficient double, std_error double, missing_information double, "
    "imputed_share double, observations bigint, locations bigint"
)


def imputed_attribute_regression(
    vaccinations: DataFrame, indicators: DataFrame, num_imputations: int = 10
) -> DataFrame:
    """Return one row per term with its pooled coefficient and location-clustered standard error.

    ``imputed_share`` is the fraction of locations missing the attribute. ``missing_information``
    is the fraction of the estimate's variance due to imputation. Constant or all-null attributes
    have null estimates. All estimates are null if the remaining terms have no unique solution.
    """
    if num_imputations < 2:
        raise ValueError("pooling needs at least two imputations")
    locations = materialize(_aggregate_location_moments(vaccinations, indicators))
    summary = locations.agg(
        F.count("*"), F.zeroifnull(F.sum("days")), *map(_summary_stats, _VARIABLES)
    )
    num_locations, num_obs, *stats_rows = summary.first()
    stats = pd.DataFrame(
        stats_rows, _VARIABLES, ["centre", "scale", "missing"], dtype=float
    )

    estimates = {}
    if num_locations > 1:
        usable_stats = stats[
            stats.index.isin(_DAILY_VARIABLES) | stats["scale"].notna()
        ].fillna(1.0)
        estimates = _compute_pooled_estimates(
            locations, usable_stats, num_imputations, num_locations
        )
    imputed_shares = {"intercept": 0.0, **stats["missing"].drop("outcome").fillna(0.0)}
    rows = [
        (t, *estimates.get(t, [None] * 3), share, num_obs, num_locations)
        for t, share in imputed_shares.items()
    ]
    return create_small_dataframe(indicators.sparkSession, rows, _SCHEMA)


def _aggregate_location_moments(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each location's attributes and the means and covariances of its daily variables."""
    daily_rows = build_regression_rows(vaccinations, indicators)
    moments = daily_rows.groupBy("location").agg(
        F.count("*").alias("days"),
        F.flatten(covariance_matrix(_DAILY_VARIABLES)).alias("within"),
        *(F.avg(name).alias(name) for name in _DAILY_VARIABLES),
    )
    return moments.join(
        get_location_attributes(indicators, LOCATION_ATTRIBUTES), "location"
    )


def _summary_stats(name: str) -> Column:
    null_fraction = F.avg(F.isnull(name).cast("double"))
    return F.array(
        F.avg(name),
        F.when(has_multiple_values(name), F.stddev_pop(name)),
        null_fraction,
    )


def _compute_pooled_estimates(
    locations: DataFrame, stats: pd.DataFrame, num_imputations: int, num_locations: int
) -> dict[str, np.ndarray]:
    centre = stats["centre"].to_numpy()
    scale = stats["scale"].to_numpy()
    standardized = materialize(
        _standardize_locations(locations, stats, num_imputations)
    )
    fits = _fit_regressions(standardized, fit_models(standardized, len(stats)), scale)
    if fits is None:
        return {}
    pooled = _pool_imputations(
        *_unstandardize_estimates(*fits, centre, scale), num_locations
    )
    return dict(zip(["intercept", *stats.index[1:]], pooled, strict=True))


def _standardize_locations(
    locations: DataFrame, stats: pd.DataFrame, num_imputations: int
) -> DataFrame:
    """Standardize location ``values`` and add per-imputation bootstrap ``weights`` and ``noise``."""
    values = ((F.col(v.Index) - v.centre) / v.scale for v in stats.itertuples())
    uniform_draws = F.transform(
        F.lit(np.arange(num_imputations)), lambda i: hashed_uniform("location", i)
    )
    noise_indices = F.sequence(F.lit(1), F.lit(num_imputations * len(stats)))
    return locations.select(
        "days",
        "within",
        F.array(*values).alias("values"),
        F.transform(uniform_draws, poisson_weight).alias("weights"),
        F.transform(noise_indices, lambda i: hashed_normal("location", i)).alias(
            "noise"
        ),
    )


def _iter_cross_products(
    batch: pd.DataFrame, models: np.ndarray, scale: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-location Gram matrices of the intercept and all variables for each imputation."""
    num_daily = len(_DAILY_VARIABLES)
    values = np.stack(batch["values"])
    day_counts = batch["days"].to_numpy()
    noise = np.stack(batch["noise"]).reshape(len(batch), len(models), -1)
    within_cov = np.stack(batch["within"]).reshape(-1, num_daily, num_daily)
    for draw, model in enumerate(models):
        means = add_intercept(impute_missing(values, model, noise[:, draw]))
        products = means[:, :, None] * means[:, None, :]
        products[:, 1 : num_daily + 1, 1 : num_daily + 1] += within_cov / np.outer(
            scale[:num_daily], scale[:num_daily]
        )
        yield products * day_counts[:, None, None]


def _fit_regressions(
    locations: DataFrame, models: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Estimate standardized coefficients and their clustered covariance for each imputation."""
    num_cols = len(scale) + 1
    shape = (len(models), num_cols, num_cols)
    outcome_index = 1
    term_indices = np.r_[0, 2:num_cols]

    def sum_batches(batch_fn: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
        return sum_over_batches(
            locations, lambda batch: sum(map(batch_fn, slices(batch))), shape
        )

    def sum_cross_products(batch: pd.DataFrame) -> np.ndarray:
        return np.array(
            [
                products.sum(axis=0)
                for products in _iter_cross_products(batch, models, scale)
            ]
        )

    gram_matrices = sum_batches(sum_cross_products)
    inverses = [
        invert_covariance(gram[np.ix_(term_indices, term_indices)])
        for gram in gram_matrices
    ]
    if any(inverse is None for inverse in inverses):
        return None
    coefficients = np.einsum(
        "dij,dj->di", inverses, gram_matrices[:, term_indices, outcome_index]
    )
    residual_weights = np.insert(-coefficients, outcome_index, 1.0, axis=1)

    def sum_score_products(batch: pd.DataFrame) -> np.ndarray:
        scores = map(
            np.matmul, _iter_cross_products(batch, models, scale), residual_weights
        )
        return np.array([score.T @ score for score in scores])

    score_products = sum_batches(sum_score_products)[:, term_indices][
        :, :, term_indices
    ]
    return coefficients, inverses @ score_products @ inverses


def _unstandardize_estimates(
    coefficients: np.ndarray,
    covariances: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each imputation's coefficients and their variances on the original scale."""
    transform = np.diag([1.0, *(1 / scale[1:])])
    transform[0, 1:] = -centre[1:] / scale[1:]
    transform *= scale[0]
    unstandardized = coefficients @ transform.T
    unstandardized[:, 0] += centre[0]
    return unstandardized, np.diagonal(
        transform @ covariances @ transform.T, axis1=1, axis2=2
    )


def _pool_imputations(
    coefficients: np.ndarray, variances: np.ndarray, num_locations: int
) -> np.ndarray:
    """Pool the imputations using Rubin's rules.

    Returns each term's estimate, standard error and fraction of variance due to imputation.
    """
    within_var = (
        np.maximum(variances.mean(axis=0), 0) * num_locations / (num_locations - 1)
    )
    between_var = coefficients.var(axis=0, ddof=1) * (1 + 1 / len(coefficients))
    total_var = within_var + between_var
    missing_information = np.divide(
        between_var, total_var, out=np.zeros_like(total_var), where=total_var > 0
    )
    return np.column_stack(
        [coefficients.mean(axis=0), np.sqrt(total_var), missing_information]
    )
