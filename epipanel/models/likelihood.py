"""Models fitted by maximum likelihood, with one Spark aggregation per Newton step."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.coverage import HIGH, LOW
from epipanel.functions.dates import month_start
from epipanel.functions.numbers import clamp
from epipanel.models.solvers import Evaluation, maximize
from epipanel.session import materialize, create_small_dataframe

POISSON_TERMS = ("coverage", "median_age")
PROPENSITY_ATTRIBUTES = ("median_age", "human_development_index")


def poisson_rate_model(observations: DataFrame) -> DataFrame:
    """Estimate future case rate ratios per 10 points of coverage and per 10 years of median age.

    Fits a Poisson regression with population as exposure and month fixed effects. The month effects
    have a closed form, leaving two coefficients to optimize. Both ratios are null unless the
    maximum likelihood estimate is unique and finite. Negative counts are excluded.
    """
    spark = observations.sparkSession
    training_df = materialize(
        observations.filter(F.col("future_cases") >= 0).select(
            month_start().alias("month"),
            "future_cases",
            "population",
            *((F.col(term) / 10).alias(term) for term in POISSON_TERMS),
        )
    )
    cases = F.col("future_cases")
    weighted_means = (
        F.try_divide(F.sum(cases * F.col(term)), F.sum(cases)) for term in POISSON_TERMS
    )
    monthly_stats = (
        training_df.groupBy("month")
        .agg(F.sum(cases), F.array(*weighted_means), F.count("*"))
        .collect()
    )
    schema = "month date, month_cases double, centre array<double>, size bigint"
    # One row per month, so safe to broadcast. Months without cases do not affect the coefficients.
    months_with_cases = F.broadcast(
        create_small_dataframe(spark, monthly_stats, schema).filter(
            F.col("month_cases") > 0
        )
    )
    centred = training_df.join(months_with_cases, "month").withColumns(
        {
            term: F.col(term) - F.col("centre")[index]
            for index, term in enumerate(POISSON_TERMS)
        }
    )

    ratios = [None, None]
    if _hull_contains_origin(centred, *POISSON_TERMS):
        ratios = np.exp(
            maximize(
                lambda b: _evaluate_poisson_profile(centred, b), 2, "the Poisson model"
            )
        )
    num_obs = sum(row_count for *_, row_count in monthly_stats)
    rows = [
        (term, num_obs, ratio)
        for term, ratio in zip(POISSON_TERMS, ratios, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "term string, observations bigint, rate_ratio double"
    )


def propensity_weighted_effect(
    observations: DataFrame, clip: float = 0.01
) -> DataFrame:
    """Return unweighted and weighted mean outcomes for High (``treated``) and Low coverage.

    Weights are inverse propensity scores from a logistic regression on age and development with a
    unit ridge penalty. Scores are clipped to ``[clip, 1 - clip]``. The propensity is constant within
    a location, so the model is fitted on at most two rows per location.
    """
    level = F.col("vaccination_level")
    groups = materialize(
        observations.filter(level.isin(HIGH, LOW))
        .groupBy("location", (level == HIGH).alias("treated"), *PROPENSITY_ATTRIBUTES)
        .agg(F.count("*").alias("days"), F.sum("outcome").alias("outcomes"))
    )
    features = [F.lit(1.0), F.col("median_age") / 10, F.col("human_development_index")]
    coefficients = maximize(
        lambda b: _evaluate_ridge_logistic(groups, features, b),
        3,
        "the propensity model",
    )

    propensity = clamp(
        _logistic(_linear_predictor(features, coefficients)), clip, 1 - clip
    )
    weight = 1 / F.when(F.col("treated"), propensity).otherwise(1 - propensity)
    return groups.groupBy("treated").agg(
        F.sum("days").alias("observations"),
        (F.sum("outcomes") / F.sum("days")).alias("mean_rate"),
        (F.sum(weight * F.col("outcomes")) / F.sum(weight * F.col("days"))).alias(
            "weighted_rate"
        ),
    )


def _evaluate_poisson_profile(
    centred: DataFrame, coefficients: np.ndarray
) -> Evaluation:
    """Evaluate the log-likelihood, up to a constant, with the month effects profiled out."""
    terms = [F.col(term) for term in POISSON_TERMS]
    scored = centred.withColumn(
        "expected", F.col("population") * F.exp(_linear_predictor(terms, coefficients))
    )
    moments = _weighted_gram_matrix(F.col("expected"), [F.lit(1.0), *terms])
    log_likelihood = 0.0
    gradient = np.zeros(2)
    neg_hessian = np.zeros((2, 2))
    with np.errstate(all="ignore"):
        for _, cases, sums in (
            scored.groupBy("month", "month_cases").agg(moments).collect()
        ):
            normalized_moments = np.array(sums) / sums[0][0]
            mean = normalized_moments[0, 1:]
            log_likelihood -= cases * np.log(sums[0][0])
            gradient -= cases * mean
            neg_hessian += cases * (normalized_moments[1:, 1:] - np.outer(mean, mean))
    return log_likelihood, gradient, neg_hessian


def _hull_contains_origin(points: DataFrame, x: str, y: str) -> bool:
    """Check whether the origin lies strictly inside the convex hull of the points.

    For points centred on the case-weighted mean, this holds exactly when the likelihood decays in
    every direction. Only the minimum and maximum angles in each octant need to be collected.
    """
    angles = points.filter(F.hypot(x, y) > 1e-9).select(F.atan2(y, x).alias("angle"))
    octant = F.floor(F.col("angle") * 4 / math.pi)
    octant_bounds = angles.groupBy(octant).agg(F.min("angle"), F.max("angle"))
    extremes = sorted(
        angle for _, *bounds in octant_bounds.collect() for angle in bounds
    )
    return (
        bool(extremes)
        and np.diff([*extremes, extremes[0] + 2 * math.pi]).max() < math.pi - 1e-7
    )


def _evaluate_ridge_logistic(
    groups: DataFrame, features: Sequence[Column], coefficients: np.ndarray
) -> Evaluation:
    logit = F.col("score")
    days = F.col("days")
    treated = F.col("treated").cast("double")
    probability = _logistic(logit)
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    sums = groups.withColumn("score", _linear_predictor(features, coefficients)).agg(
        F.sum(days * (treated * logit - softplus)),
        F.array(
            *(F.sum(days * (treated - probability) * feature) for feature in features)
        ),
        _weighted_gram_matrix(days * probability * (1 - probability), features),
    )
    log_likelihood, gradient, neg_hessian = (
        np.nan_to_num(np.array(s, dtype=float)) for s in sums.first()
    )
    penalty = coefficients @ coefficients / 2
    return (
        log_likelihood - penalty,
        gradient - coefficients,
        neg_hessian + np.eye(len(features)),
    )


def _linear_predictor(features: Sequence[Column], coefficients: np.ndarray) -> Column:
    return sum(
        feature * float(b) for feature, b in zip(features, coefficients, strict=True)
    )


def _logistic(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _weighted_gram_matrix(weight: Column, features: Sequence[Column]) -> Column:
    return F.array(
        *(F.array(*(F.sum(weight * a * b) for b in features)) for a in features)
    )
