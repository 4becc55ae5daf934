"""Reconciliation checks across data sources, metric definitions and table build methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.coverage import (
    unvaccinated_share_from_counts,
    unvaccinated_share_from_coverage,
    vaccination_level,
)
from epipanel.functions.dates import month_start
from epipanel.operators.projection import union_with_label
from epipanel.operators.series import Series
from epipanel.panel import (
    HORIZON,
    get_latest_daily_reports,
    build_daily_series,
    forward_fill_value,
    get_locations_with_population,
)
from epipanel.plans.stages import join_same_day_cases
from epipanel.session import materialize
from epipanel.sources.csv_lines import check_wide_lines, unpivot_wide_lines


def case_source_reconciliation(
    new_case_lines: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Find location-days whose new cases differ between the wide files and the long table.

    The wide files are deduplicated by keeping the last line and, if a location appears twice,
    its rightmost column.
    """
    unpivoted_df = unpivot_wide_lines(check_wide_lines(new_case_lines), "cell").dropna(
        subset="date"
    )
    matrix_df = unpivoted_df.groupBy(*DAY_KEY).agg(
        F.max_by("cell", F.struct("line_id", "slot")).alias("matrix_cases")
    )
    table_df = get_latest_daily_reports(indicators, ["new_cases"]).withColumnRenamed(
        "new_cases", "table_cases"
    )
    mismatch_type = (
        F.when(F.isnull("table_cases"), "matrix_only")
        .when(F.isnull("matrix_cases"), "table_only")
        .otherwise("different")
    )
    joined_df = matrix_df.join(table_df, list(DAY_KEY), "full")
    return joined_df.filter(~F.equal_null("matrix_cases", "table_cases")).withColumn(
        "finding", mismatch_type
    )


def staged_vs_one_shot(staged_df: DataFrame, one_shot_df: DataFrame) -> DataFrame:
    """Compare row counts and mean future case rates of the two analysis tables per location."""
    columns = ["location", "future_new_cases", "future_cases_per_100k"]
    combined_df = union_with_label(
        {"staged": staged_df.select(columns), "one_shot": one_shot_df.select(columns)}
    )
    is_staged = F.col("source") == "staged"
    future_cases = F.col("future_new_cases")
    future_rate = F.col("future_cases_per_100k")
    return (
        combined_df.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count_if(is_staged).alias("staged_rows"),
            F.count_if(~is_staged).alias("one_shot_rows"),
            F.count_if(is_staged & future_cases.isNull()).alias(
                "staged_unknown_future"
            ),
            F.count_if(~is_staged & (future_cases == 0)).alias("one_shot_zero_future"),
            F.avg(F.when(is_staged, future_rate)).alias("staged_mean_rate"),
            F.avg(F.when(~is_staged, future_rate)).alias("one_shot_mean_rate"),
        )
    )


def unvaccinated_definition_gap(
    vaccinations: DataFrame, indicators: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Find days where the two unvaccinated shares differ by over ``tolerance`` percentage points.

    One share uses the zero-filled coverage percentage, the other the forward-filled count of
    vaccinated people.
    """
    daily_df = build_daily_series(vaccinations, ["people_vaccinated", COVERAGE_COLUMN])
    filled_df = daily_df.withColumn(
        "people", F.coalesce(forward_fill_value("people_vaccinated"), F.lit(0.0))
    )
    from_percentage = unvaccinated_share_from_coverage(
        F.coalesce(COVERAGE_COLUMN, F.lit(0.0))
    )
    from_counts = unvaccinated_share_from_counts("population", "people")
    comparison_df = filled_df.join(
        get_locations_with_population(indicators), "location"
    ).select(
        *DAY_KEY,
        from_percentage.alias("from_percentage"),
        from_counts.alias("from_counts"),
        (from_percentage - from_counts).alias("gap"),
        F.isnull(COVERAGE_COLUMN).alias("percentage_missing"),
    )
    return comparison_df.filter(F.abs("gap") > tolerance)


def zero_fill_misclassification(vaccinations: DataFrame) -> DataFrame:
    """Count days per month for each pair of zero-filled and forward-filled coverage levels."""
    levels_df = build_daily_series(vaccinations, [COVERAGE_COLUMN]).select(
        "location",
        month_start().alias("month"),
        vaccination_level(COVERAGE_COLUMN).alias("zero_filled_level"),
        vaccination_level(forward_fill_value(COVERAGE_COLUMN)).alias("carried_level"),
    )
    return levels_df.groupBy("month", "zero_filled_level", "carried_level").agg(
        F.count("*").alias("days"), F.count_distinct("location").alias("locations")
    )


def look_ahead_drift(
    vaccinations: DataFrame, indicators: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Measure how many calendar days the one-shot table's look-ahead of ``horizon`` rows spans.

    Missing dates lengthen the span and duplicate dates shorten it. Returns one row per span with
    its row and location counts. ``days_ahead`` is null where the look-ahead goes past the
    location's last dated row.
    """
    joined_df = join_same_day_cases(
        vaccinations.select("row_id", *DAY_KEY), indicators, "left"
    )
    order_cols = ["date", "row_id", "case_id"]
    series = Series.of(
        materialize(joined_df.select("location", *order_cols)), ["location"], order_cols
    )
    lead_df = series.lead("date", horizon, "later").rows()
    return lead_df.groupBy(F.datediff("later", "date").alias("days_ahead")).agg(
        F.count("*").alias("row_count"), F.count_distinct("location").alias("locations")
    )
