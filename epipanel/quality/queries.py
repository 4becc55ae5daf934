"""Query entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.projection import union_with_label
from epipanel.plans import stages
from epipanel.quality import files, names, reconciliation, series, values
from epipanel.session import run_concurrently, new_scratch_path
from epipanel.sources.inputs import (
    CASE_LINE_TABLES,
    read_case_lines,
    read_tables,
    read_reports,
    read_table,
)
from epipanel.sources.store import StoredTable


def rejected_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unloadable CSV lines with their rejection reasons and return the stored rows."""
    case_line_dfs = read_tables(spark, data_dir, CASE_LINE_TABLES)
    rejected_df = files.find_rejected_lines(
        case_line_dfs, read_tables(spark, data_dir, ["vaccination_lines"])
    )
    return (
        StoredTable(spark, new_scratch_path(spark, "quarantine"))
        .replace(rejected_df)
        .read()
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file from all of its values."""
    sources = read_tables(spark, data_dir, [*CASE_LINE_TABLES, "vaccination_lines"])
    return union_with_label(
        {name: files.infer_schemas(df) for name, df in sources.items()}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, non-finite, zero, negative and distinct values in each raw numeric column."""
    sources = read_tables(spark, data_dir)
    return union_with_label(
        {name: values.column_profile(df) for name, df in sources.items()}
    )


def implausible_vaccination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccination reports whose values are inconsistent with each other or the population."""
    return values.implausible_vaccination_rows(*read_reports(spark, data_dir))


def population_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with conflicting populations and flag where file and date order disagree."""
    return values.population_conflicts(read_table(spark, data_dir, "indicators"))


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a cumulative vaccination or indicator count decreases."""
    vaccinations, indicators = read_reports(spark, data_dir)
    vaccination_decreases_df = series.cumulative_decreases(
        vaccinations, series.CUMULATIVE_VACCINATIONS
    )
    return vaccination_decreases_df.union(
        series.cumulative_decreases(indicators, series.CUMULATIVE_INDICATORS)
    )


def new_vs_total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports where daily new cases do not sum to the change in total cases."""
    return series.new_vs_total_cases(read_table(spark, data_dir, "indicators"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a location did not report its vaccinated count."""
    return series.reporting_gaps(read_table(spark, data_dir, "vaccinations"))


def case_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily cases, such as reporting backlogs and corrections."""
    return series.case_spike_outliers(read_table(spark, data_dir, "indicators"))


def case_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location-days whose new cases differ between the wide files and the long table."""
    sources = read_tables(spark, data_dir, ["new_case_lines", "indicators"])
    return reconciliation.case_source_reconciliation(**sources)


def unvaccinated_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the two unvaccinated share definitions differ by over a percentage point."""
    return reconciliation.unvaccinated_definition_gap(*read_reports(spark, data_dir))


def zero_fill_misclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zero-filled and forward-filled levels by month to show days misclassified as Low."""
    return reconciliation.zero_fill_misclassification(
        read_table(spark, data_dir, "vaccinations")
    )


def look_ahead_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many calendar days the one-shot table's 14-row look-ahead spans."""
    return reconciliation.look_ahead_drift(*read_reports(spark, data_dir))


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-location row loss and fan-out in the join of vaccinations, cases and population."""
    return names.join_coverage_report(*read_reports(spark, data_dir))


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each vaccination location with no match in the join."""
    return names.unmatched_name_suggestions(*read_reports(spark, data_dir))


def location_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location names linked by renames, spelling variants and shared codes."""
    return names.location_identity_groups(*read_reports(spark, data_dir))
