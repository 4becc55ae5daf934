"""Query entry points that build the descriptive reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.reports import continents, locations
from epipanel.sources.inputs import read_reports, read_table


def dense_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series of vaccinated people, both forward-filled and interpolated."""
    return locations.dense_daily_panel(read_table(spark, data_dir, "vaccinations"))


def case_days_with_latest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each case report to the latest coverage as of its date."""
    return locations.case_days_with_latest_coverage(*read_reports(spark, data_dir))


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day incidence per 100,000 people and its week-over-week growth."""
    return locations.rolling_incidence(read_table(spark, data_dir, "indicators"))


def spread_batched_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute weekly and weekend batches of new cases over the days they cover."""
    return locations.spread_batched_cases(read_table(spark, data_dir, "indicators"))


def coverage_level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that each location spent at each coverage level."""
    return locations.coverage_level_spells(read_table(spark, data_dir, "vaccinations"))


def latest_location_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest known coverage, vaccination level and cumulative case rate."""
    return locations.latest_location_snapshot(*read_reports(spark, data_dir))


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per day how many locations reported vaccinations in the trailing 7 and 28 days."""
    return locations.estimate_reporting_locations(
        read_table(spark, data_dir, "vaccinations")
    )


def continent_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, deaths and case rates by continent and month.

    Includes subtotals and a grand total.
    """
    return continents.continent_month_rollup(read_table(spark, data_dir, "indicators"))


def continent_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccinated and unvaccinated people per continent and day."""
    return continents.continent_daily_coverage(*read_reports(spark, data_dir))


def top_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by case rate for each continent and week."""
    return continents.top_weekly_incidence(read_table(spark, data_dir, "indicators"))
