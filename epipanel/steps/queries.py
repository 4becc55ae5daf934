"""Individual batch job steps exposed as queries over a data directory.

Each query applies one step directly to the raw tables and preserves every row's source position,
so an unexpected value in an analysis table can be traced to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import (
    FORWARD_FILLED_MEASURES,
    CASE_COLUMNS,
    CLEANED_MEASURES,
    COVERAGE_COLUMN,
    DAY_KEY,
)
from epipanel.functions import coverage
from epipanel.functions.numbers import per_100k
from epipanel.operators.joins import lookup_join
from epipanel.operators.projection import (
    existing_columns,
    require_columns,
    select_finite,
)
from epipanel.operators.series import Series
from epipanel.panel import HORIZON, get_location_attributes
from epipanel.plans.deliveries import read_matrix
from epipanel.plans.stages import join_same_day_cases
from epipanel.sources.csv_lines import check_long_lines
from epipanel.sources.inputs import read_table

_ROW_KEY_COLUMNS = ("row_id", *DAY_KEY)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the case report columns required by the analysis tables."""
    return _read_reports(spark, data_dir, "indicators", *CASE_COLUMNS, "population")


def project_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned-series columns present in the vaccination reports, in cleaned-series order."""
    vaccinations = read_table(spark, data_dir, "vaccinations")
    return select_finite(
        vaccinations,
        existing_columns(vaccinations, (*_ROW_KEY_COLUMNS, *CLEANED_MEASURES)),
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop case reports with a missing location or population."""
    return (
        _read_reports(spark, data_dir, "indicators", "population").drop("date").dropna()
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing vaccination measures with 0, without forward filling."""
    return _read_reports(spark, data_dir, "vaccinations", *CLEANED_MEASURES).fillna(0.0)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill cumulative counts per location, leaving leading nulls unfilled."""
    reports = _read_reports(spark, data_dir, "vaccinations", *FORWARD_FILLED_MEASURES)
    return _series_by_location(reports).forward_fill(FORWARD_FILLED_MEASURES).rows()


def lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new cases from 14 rows ahead in the same location to each case report."""
    reports = _read_reports(spark, data_dir, "indicators", "new_cases")
    return (
        _series_by_location(reports)
        .lead("new_cases", HORIZON, "future_new_cases")
        .rows()
    )


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null population for each location, by file order."""
    return get_location_attributes(read_table(spark, data_dir, "indicators")).dropna()


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each well-formed vaccination line and flag malformed dates."""
    checked_lines = check_long_lines(
        read_table(spark, data_dir, "vaccination_lines"), {}
    )
    has_bad_date = F.equal_null("reason", F.lit("bad_date"))
    well_formed_lines = checked_lines.filter(F.isnull("reason") | has_bad_date)
    return well_formed_lines.select("line_id", "date", has_bad_date.alias("malformed"))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide new-case files to one row per cell, including empty cells."""
    unpivoted, _ = read_matrix(
        read_table(spark, data_dir, "new_case_lines"), "new_cases"
    )
    return unpivoted.select("line_id", "date", "location", "new_cases")


def join_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join vaccination reports to the population lookup; unknown populations are null."""
    return _with_population(spark, data_dir, "vaccinations", "people_vaccinated")


def join_panel_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join vaccination reports to case reports on location and date."""
    return _join_same_day_reports(spark, data_dir, "left")


def join_panel_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join vaccination reports to case reports on location and date."""
    return _join_same_day_reports(spark, data_dir, "inner")


def join_panel_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join vaccination reports to case reports on location and date."""
    return _join_same_day_reports(spark, data_dir, "full")


def remainder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vaccination report's unvaccinated count as population minus people vaccinated."""
    unvaccinated = coverage.unvaccinated_count().alias("unvaccinated")
    return join_lookup_left(spark, data_dir).select(*_ROW_KEY_COLUMNS, unvaccinated)


def complement_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vaccination report's unvaccinated percentage as 100 minus coverage."""
    share = coverage.unvaccinated_share_from_coverage(COVERAGE_COLUMN).alias(
        "unvaccinated_per_hundred"
    )
    return _read_reports(spark, data_dir, "vaccinations", COVERAGE_COLUMN).select(
        *_ROW_KEY_COLUMNS, share
    )


def remainder_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vaccination report's unvaccinated percentage from absolute counts."""
    share = coverage.unvaccinated_share_from_counts().alias("unvaccinated_per_hundred")
    return join_lookup_left(spark, data_dir).select(*_ROW_KEY_COLUMNS, share)


def rate_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per 100,000 population for each case report."""
    rate = per_100k("new_cases").alias("new_cases_per_100k")
    return _with_population(spark, data_dir, "indicators", "new_cases").select(
        *_ROW_KEY_COLUMNS, rate
    )


def threshold_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a coverage level to each vaccination report; missing coverage maps to Low."""
    reports = _read_reports(spark, data_dir, "vaccinations", COVERAGE_COLUMN)
    return reports.withColumn(
        "vaccination_level", coverage.vaccination_level(COVERAGE_COLUMN)
    )


def _read_reports(
    spark: SparkSession, data_dir: str, table: str, *measures: str
) -> DataFrame:
    reports = read_table(spark, data_dir, table)
    require_columns(reports, (*_ROW_KEY_COLUMNS, *measures), table)
    return select_finite(reports, (*_ROW_KEY_COLUMNS, *measures))


def _series_by_location(reports: DataFrame) -> Series:
    return Series.of(reports, ["location"], ["date", "row_id"])


def _with_population(
    spark: SparkSession, data_dir: str, table: str, measure: str
) -> DataFrame:
    population = get_location_attributes(read_table(spark, data_dir, "indicators"))
    return lookup_join(
        _read_reports(spark, data_dir, table, measure),
        population,
        ["location"],
        "row_id",
    )


def _join_same_day_reports(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    reports = _read_reports(spark, data_dir, "vaccinations", COVERAGE_COLUMN)
    return join_same_day_cases(reports, read_table(spark, data_dir, "indicators"), how)
