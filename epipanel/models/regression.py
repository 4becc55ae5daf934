"""Least-squares regression of the future case rate on coverage and confounders."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY
from epipanel.functions.numbers import per_100k, has_multiple_values
from epipanel.operators.projection import all_not_null
from epipanel.panel import (
    get_latest_daily_reports,
    join_coverage_to_future_cases,
    with_outcome,
)
from epipanel.session import create_small_dataframe

DAILY_PREDICTORS = ("coverage", "current_rate", "stringency_index")
ADJUSTMENT_ATTRIBUTES = ("median_age", "gdp_per_capita")

# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


def adjusted_outcome_regression(
    vaccinations: DataFrame,
    indicators: DataFrame,
    attributes: Sequence[str] = ADJUSTMENT_ATTRIBUTES,
) -> DataFrame:
    """Fit an OLS regression and return one row per term, with its coefficient in original units.

    Coefficients are null if the solution is not unique. The fit only needs means and covariances,
    which are computed in a single aggregation.
    """
    predictors = [*DAILY_PREDICTORS, *attributes]
    variables = [*predictors, "outcome"]
    regression_df = build_regression_rows(vaccinations, indicators, attributes)
    row_count, means, covariance = regression_df.agg(
        F.count("*"), F.array(*map(F.avg, variables)), covariance_matrix(variables)
    ).first()

    coefficients, r_squared = [None] * (1 + len(predictors)), None
    means = np.array(means, dtype=float)
    covariance = np.array(covariance, dtype=float)
    inverse = invert_covariance(covariance[:-1, :-1])
    if inverse is not None:
        slopes = inverse @ covariance[:-1, -1]
        coefficients = [means[-1] - slopes @ means[:-1], *slopes]
        if covariance[-1, -1] > 0:
            r_squared = slopes @ covariance[:-1, -1] / covariance[-1, -1]
    terms = zip(["intercept", *predictors], coefficients, strict=True)
    return create_small_dataframe(
        regression_df.sparkSession,
        [(term, coefficient, row_count, r_squared) for term, coefficient in terms],
        "term string, coefficient double, observations bigint, r_squared double",
    )


def build_regression_rows(
    vaccinations: DataFrame, indicators: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return observations with no nulls in ``DAILY_PREDICTORS`` or the given location attributes."""
    daily_indicators = get_latest_daily_reports(
        indicators, ["new_cases", "stringency_index"]
    )
    joined = join_coverage_to_future_cases(vaccinations, indicators).join(
        daily_indicators, list(DAY_KEY)
    )
    observations_df = with_outcome(joined, indicators, attributes)
    regression_df = observations_df.withColumn("current_rate", per_100k("new_cases"))
    return regression_df.filter(all_not_null(DAILY_PREDICTORS))


def covariance_matrix(columns: Sequence[str]) -> Column:
    """Aggregate population covariances into nested arrays, using exactly 0 for constant columns."""

    def covariance(a: str, b: str) -> Column:
        return F.when(
            has_multiple_values(a) & has_multiple_values(b),
            F.covar_pop(*sorted((a, b))),
        ).otherwise(0.0)

    return F.array(*(F.array(*(covariance(a, b) for b in columns)) for a in columns))


def invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Invert a covariance matrix, or return None if any variables are constant or collinear."""
    variances = np.diag(covariance)
    if not np.all(variances > 0):
        return None
    scale = np.sqrt(np.outer(variances, variances))
    if np.linalg.eigvalsh(covariance / scale)[0] < _MIN_EIGENVALUE:
        return None
    return np.linalg.inv(covariance / scale) / scale
