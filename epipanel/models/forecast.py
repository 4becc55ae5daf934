"""Forecast each location's case rate two weeks ahead.

The *baseline* is the trailing 7-day mean rate, scaled by the location's day-of-week reporting
factor. A linear model adjusts it for growth, rate level and coverage.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.numbers import clamp, finite_or_null, per_100k
from epipanel.models.solvers import Evaluation, maximize
from epipanel.operators.matrices import sum_over_batches
from epipanel.panel import (
    HORIZON,
    calendar_range_window,
    get_latest_daily_values,
    get_locations_with_population,
)
from epipanel.session import materialize, create_small_dataframe
from epipanel.sources.store import StoredTable

FEATURES = (
    "baseline",
    "today",
    "by_growth",
    "by_earlier_growth",
    "by_growth_squared",
    "by_level",
    "by_coverage",
    "no_history",
)
_WEEKS_OF_HISTORY = 4
_MAX_LOG_GROWTH = 0.7
_BASELINE_COEFFICIENTS = np.array([float(name == "baseline") for name in FEATURES])
_RIDGE_PENALTY = 10.0


class RateForecaster:
    """A case rate forecaster that persists its model and error metrics to a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.model = StoredTable(spark, f"{path}/model")
        self.errors = StoredTable(spark, f"{path}/errors")

    def train(self, examples: DataFrame) -> None:
        """Fit and save the model on :func:`build_forecast_features` rows with non-null ``actual``.

        Coefficients are regularized towards the baseline, which dominates on small training sets.
        """
        count, mean = examples.agg(F.count("*"), F.avg("actual")).first()
        row = (list(FEATURES), _fit_huber_ridge(examples).tolist(), count, mean or 0.0)
        schema = "features array<string>, coefficients array<double>, examples bigint, mean double"
        self.model.replace(create_small_dataframe(examples.sparkSession, [row], schema))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``predicted`` rate and a ``naive`` forecast (the current rate)."""
        model = self.model.read().first()
        terms = zip(model.features, model.coefficients, strict=True)
        linear_predictor = sum(F.col(name) * coefficient for name, coefficient in terms)
        return df.withColumns(
            {
                "predicted": F.greatest(finite_or_null(linear_predictor), F.lit(0.0)),
                "naive": F.coalesce("rate", F.lit(model.mean)),
            }
        )

    def backtest(
        self,
        vaccinations: DataFrame,
        indicators: DataFrame,
        cutoff: date,
        horizon: int = HORIZON,
    ) -> DataFrame:
        """Train on outcomes before ``cutoff`` and score observations on or after it.

        Writes the mean absolute errors of the model and the naive forecast to ``errors``.
        """
        features = build_forecast_features(vaccinations, indicators, horizon)
        examples = materialize(features.where(F.col("actual").isNotNull()))
        self.train(examples.where(F.col("date") < cutoff - timedelta(days=horizon)))
        scored = self.score(examples.where(F.col("date") >= cutoff))
        self.errors.replace(
            scored.agg(
                F.count("*").alias("observations"),
                F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
                F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_error"),
            )
        )
        return scored.select(*DAY_KEY, "actual", "predicted")


def build_forecast_features(
    vaccinations: DataFrame, indicators: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build ``FEATURES``, ``rate`` and ``actual`` for each location and date with known coverage.

    Features use only data up to and including that date. The label ``actual`` is the rate
    ``horizon`` days later, or null if it is not yet available.
    """
    daily_rates = (
        get_latest_daily_values(vaccinations, COVERAGE_COLUMN, "coverage")
        .join(get_latest_daily_values(indicators, "new_cases"), list(DAY_KEY), "full")
        .join(get_locations_with_population(indicators), "location")
        .withColumn("rate", per_100k("new_cases"))
        .withColumn(
            "sound_rate", F.when(F.col("rate") < 0, 0.0).otherwise(F.col("rate"))
        )
    )
    window_cols = {
        "actual": F.max("rate").over(calendar_range_window(horizon, horizon))
    }
    for week in range(_WEEKS_OF_HISTORY):
        offset = -7 * week
        window_cols[f"weekday_{week}"] = F.max("sound_rate").over(
            calendar_range_window(offset, offset)
        )
        window_cols[f"mean_{week}"] = F.avg("sound_rate").over(
            calendar_range_window(offset - 6, offset)
        )
    windowed = daily_rates.withColumns(window_cols).where(F.col("coverage").isNotNull())
    return _derive_features(windowed).select(*DAY_KEY, "rate", "actual", *FEATURES)


def _fit_huber_ridge(examples: DataFrame) -> np.ndarray:
    """Fit a ridge regression with pseudo-Huber loss.

    Residuals are scaled by the approximate standard deviation of a count at the baseline level.
    The loss is asymptotically linear, so the fit is robust to unpredictable backlog spikes.
    """
    training_df = examples.select(*FEATURES, "actual")
    num_features = len(FEATURES)

    def evaluate_objective(delta: np.ndarray) -> Evaluation:
        def compute_partial_sums(batch: pd.DataFrame) -> np.ndarray:
            scaled = batch.to_numpy() / np.sqrt(1 + batch[["baseline"]].to_numpy())
            features = scaled[:, :num_features]
            residuals = scaled[:, num_features] - features @ (
                _BASELINE_COEFFICIENTS + delta
            )
            losses = np.hypot(1, residuals)
            loss_hessian = (features.T / losses**3) @ features
            return np.r_[
                -losses.sum(), residuals / losses @ features, loss_hessian.ravel()
            ]

        sums = sum_over_batches(
            training_df,
            compute_partial_sums,
            (1 + num_features + num_features * num_features,),
        )
        return (
            sums[0] - _RIDGE_PENALTY * delta @ delta / 2,
            sums[1 : 1 + num_features] - _RIDGE_PENALTY * delta,
            sums[1 + num_features :].reshape(num_features, num_features)
            + _RIDGE_PENALTY * np.eye(num_features),
        )

    return _BASELINE_COEFFICIENTS + maximize(
        evaluate_objective, num_features, "the forecast model", negligible=1e-4
    )


def _derive_features(df: DataFrame) -> DataFrame:
    weekday_rates = [F.col(f"weekday_{week}") for week in range(_WEEKS_OF_HISTORY)]
    means = [F.col(f"mean_{week}") for week in range(_WEEKS_OF_HISTORY)]
    weekday_factor = F.try_divide(
        sum(map(F.zeroifnull, weekday_rates)),
        sum(
            F.nvl2(rate, mean, F.lit(0.0))
            for rate, mean in zip(weekday_rates, means, strict=True)
        ),
    )
    level = F.coalesce(*means, F.lit(0.0))
    base_features = df.withColumns(
        {
            "baseline": level * F.coalesce(weekday_factor, F.lit(1.0)),
            "growth": _log_growth(means[0], means[1]),
        }
    )
    baseline = F.col("baseline")
    growth = F.col("growth")
    return base_features.withColumns(
        {
            "today": F.coalesce("sound_rate", baseline),
            "by_growth": baseline * growth,
            "by_earlier_growth": baseline * _log_growth(means[1], means[2]),
            "by_growth_squared": baseline * growth * growth,
            "by_level": baseline * F.log1p(level),
            "by_coverage": baseline * clamp(F.col("coverage") / 100, 0.0, 1.0),
            "no_history": F.isnull(F.coalesce(*means)).cast("double"),
        }
    )


def _log_growth(current: Column, previous: Column) -> Column:
    growth = F.zeroifnull(F.log((current + 0.5) / (previous + 0.5)))
    return clamp(growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)
