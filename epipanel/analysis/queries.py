"""Named queries that run the descriptive analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.analysis import association, levels
from epipanel.panel import observations
from epipanel.plans.stages import build_one_shot_table
from epipanel.sources.inputs import read_reports


def future_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day-ahead case rate for each vaccination level."""
    return levels.future_rate_by_level(observations(*read_reports(spark, data_dir)))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate future case rate percentiles per month and level, with a bounded rank error."""
    return levels.compute_rate_quantiles(observations(*read_reports(spark, data_dir)))


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the future case rate by level for horizons from zero to eight weeks."""
    return levels.compute_horizon_sweep(*read_reports(spark, data_dir))


def coverage_decile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the future case rate for each coverage decile."""
    return levels.compute_coverage_decile_outcomes(
        observations(*read_reports(spark, data_dir))
    )


def stratified_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute future case rate ratios of Medium and High to Low over continent-month strata."""
    return levels.compute_stratified_rate_ratio(
        observations(*read_reports(spark, data_dir), ["continent"])
    )


def severity_and_testing_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute future death, hospital occupancy and testing rates by continent and level."""
    return levels.compute_severity_and_testing_by_level(*read_reports(spark, data_dir))


def analysis_table_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the one-shot analysis table by level, with and without zero future rates."""
    return levels.summarize_by_level(
        build_one_shot_table(*read_reports(spark, data_dir))
    )


def coverage_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate coverage with future case rates (Pearson, Spearman), per location and overall."""
    return association.compute_coverage_outcome_correlation(
        observations(*read_reports(spark, data_dir))
    )


def threshold_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case rates by week before and after locations first reached 40% and 70% coverage."""
    return association.compute_threshold_event_study(*read_reports(spark, data_dir))


def staggered_adoption_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly difference-in-differences effects of reaching 70% coverage on case rates."""
    return association.estimate_staggered_adoption_effect(
        *read_reports(spark, data_dir)
    )


def matched_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each High location to the Low one with the nearest development index, per month."""
    observations_df = observations(
        *read_reports(spark, data_dir),
        ["continent", association.DEFAULT_MATCH_ATTRIBUTE],
    )
    return association.match_location_pairs(observations_df)


def vaccinated_vs_unvaccinated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future case rates of vaccinated and unvaccinated people from location totals."""
    return association.estimate_vaccinated_vs_unvaccinated_rates(
        *read_reports(spark, data_dir)
    )


def bootstrap_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the High-minus-Low difference in future case rates."""
    return association.bootstrap_rate_difference(
        observations(*read_reports(spark, data_dir))
    )
