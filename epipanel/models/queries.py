"""Query entry points that run the statistical models against a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epipanel.models import (
    fixed_effects,
    imputation,
    likelihood,
    peers,
    regression,
    synthetic_control,
    uptake,
)
from epipanel.models.forecast import RateForecaster
from epipanel.panel import observations
from epipanel.session import new_scratch_path
from epipanel.sources.inputs import read_reports, read_table
from epipanel.sources.store import StoredTable

FORECAST_FROM = date(2021, 10, 1)

logger = logging.getLogger(__name__)


def adjusted_outcome_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the future case rate on coverage, current rate, stringency, age and GDP per capita."""
    return regression.adjusted_outcome_regression(*read_reports(spark, data_dir))


def imputed_attribute_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the adjusted regression on all 14 attributes, pooled over multiple imputations."""
    return imputation.imputed_attribute_regression(*read_reports(spark, data_dir))


def two_way_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the future case rate on coverage, with location and date fixed effects."""
    return fixed_effects.two_way_fixed_effects(
        observations(*read_reports(spark, data_dir))
    )


def poisson_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate ratios of future cases for coverage and age, adjusted for month."""
    observations_df = observations(*read_reports(spark, data_dir), ["median_age"])
    return likelihood.poisson_rate_model(observations_df)


def propensity_weighted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare future case rates at high and low coverage, weighted to balance age and development."""
    observations_df = observations(
        *read_reports(spark, data_dir), likelihood.PROPENSITY_ATTRIBUTES
    )
    return likelihood.propensity_weighted_effect(observations_df)


def uptake_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve per location to estimate its coverage plateau and uptake speed."""
    return uptake.uptake_curve_fit(read_table(spark, data_dir, "vaccinations"))


def future_rate_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Train on data before ``cutoff``; return actual and forecast future case rates from then on."""
    forecaster = RateForecaster(spark, new_scratch_path(spark, "forecast"))
    forecasts = forecaster.backtest(*read_reports(spark, data_dir), cutoff)
    logger.info("mean absolute errors: %s", forecaster.errors.read().first().asDict())
    return forecasts


def similar_case_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's five nearest neighbours by case curve similarity."""
    return peers.similar_case_curves(read_table(spark, data_dir, "indicators"))


def location_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to one of five demographic clusters, with its distance to the centroid."""
    model_table = StoredTable(spark, new_scratch_path(spark, "peer-model"))
    return peers.location_peer_clusters(
        read_table(spark, data_dir, "indicators"), model_table
    )


def synthetic_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases in each location reaching 70% coverage to a less vaccinated synthetic control."""
    return synthetic_control.synthetic_control_effect(*read_reports(spark, data_dir))
