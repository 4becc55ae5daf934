"""Time series quality checks. All use only the latest report for each location and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import CASE_COLUMNS, DAY_KEY
from epipanel.functions.numbers import sorted_median
from epipanel.operators.projection import evaluate_once, unpivot_checks
from epipanel.panel import (
    calendar_range_window,
    build_daily_series,
    date_if_not_null,
    forward_fill_value,
)

CUMULATIVE_VACCINATIONS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
)
CUMULATIVE_INDICATORS = ("total_cases", "total_deaths", "total_tests")


def cumulative_decreases(reports: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Find days on which a cumulative measure is lower than its previously reported value."""
    previous_cols = {}
    for name in measures:
        previous_cols[f"{name}_before"] = forward_fill_value(name, before=True)
        previous_cols[f"{name}_date"] = forward_fill_value(
            date_if_not_null(name), before=True
        )
    decrease_checks = {
        name: F.when(
            F.col(name) < F.col(f"{name}_before"),
            F.struct(
                F.col(name).alias("reported"),
                F.col(f"{name}_before").alias("previous"),
                F.col(f"{name}_date").alias("previous_date"),
            ),
        )
        for name in measures
    }
    daily_df = build_daily_series(reports, measures).withColumns(previous_cols)
    violations_df = unpivot_checks(
        daily_df, DAY_KEY, decrease_checks, "measure", "fall"
    )
    decrease = (F.col("fall.previous") - F.col("fall.reported")).alias("decrease")
    return violations_df.select("location", "measure", "date", "fall.*", decrease)


def new_vs_total_cases(indicators: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Find intervals between reported totals where new cases do not sum to the change in total."""
    daily_df = build_daily_series(indicators, CASE_COLUMNS).withColumns(
        {
            "previous_date": forward_fill_value(
                date_if_not_null("total_cases"), before=True
            ),
            "change": F.col("total_cases")
            - forward_fill_value("total_cases", before=True),
        }
    )
    # Rows with the same previous_date form an interval; only its last row can have a total.
    intervals_df = daily_df.groupBy("location", "previous_date").agg(
        F.max("date").alias("date"),
        F.max("change").alias("total_change"),
        F.coalesce(F.sum("new_cases"), F.lit(0.0)).alias("summed_new"),
        F.count("new_cases").cast("int").alias("known_days"),
    )
    comparison_df = intervals_df.select(
        *DAY_KEY,
        "previous_date",
        "total_change",
        "summed_new",
        (F.datediff("date", "previous_date") - F.col("known_days")).alias(
            "unknown_days"
        ),
        (F.col("total_change") - F.col("summed_new")).alias("discrepancy"),
    )
    return comparison_df.filter(F.abs("discrepancy") >= tolerance)


def reporting_gaps(
    vaccinations: DataFrame, measure: str = "people_vaccinated"
) -> DataFrame:
    """Find runs of days within each location's date range where ``measure`` was not reported."""
    daily_df = build_daily_series(vaccinations, [measure])
    intervals_df = (
        daily_df.withColumn(
            "opening", forward_fill_value(date_if_not_null(measure), before=True)
        )
        .groupBy("location", "opening")
        .agg(
            F.max(date_if_not_null(measure)).alias("closing"),
            F.min("date").alias("first_row"),
            F.max("date").alias("last_row"),
            F.count_if(F.isnull(measure)).cast("int").alias("blank_rows"),
        )
    )
    gap_start = F.coalesce(F.date_add("opening", 1), "first_row")
    gap_end = F.coalesce(F.date_sub("closing", 1), "last_row")
    gap_days = F.datediff(gap_end, gap_start) + 1
    gap_type = (
        F.when(F.isnull("opening") & F.isnull("closing"), "never")
        .when(F.isnull("opening"), "leading")
        .when(F.isnull("closing"), "trailing")
        .otherwise("inner")
    )
    return intervals_df.filter(gap_days > 0).select(
        "location",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        gap_days.alias("days"),
        (gap_days - F.col("blank_rows")).alias("absent_days"),
        gap_type.alias("kind"),
    )


def case_spike_outliers(
    indicators: DataFrame,
    radius_days: int = 14,
    min_observations: int = 7,
    min_score: float = 6.0,
) -> DataFrame:
    """Detect outliers in daily new cases relative to a centred rolling median.

    The score is the deviation from the median divided by the median absolute deviation (MAD).
    The MAD is floored at one case.
    """
    window_values = F.collect_list("new_cases").over(
        calendar_range_window(-radius_days, radius_days)
    )
    daily_df = (
        build_daily_series(indicators, ["new_cases"])
        .dropna()
        .withColumn("around", window_values)
    )
    sorted_values_df = daily_df.withColumn(
        "values", evaluate_once(F.sort_array("around"))
    ).drop("around")
    median_df = sorted_values_df.withColumns(
        {"neighbours": F.size("values"), "local_median": sorted_median("values")}
    )
    deviation = F.col("new_cases") - F.col("local_median")
    # The divisor is at least 1, so most rows can be filtered out before sorting their deviations.
    candidates_df = median_df.filter(
        (F.col("neighbours") >= min_observations) & (F.abs(deviation) > min_score)
    )
    abs_deviations = F.sort_array(
        F.transform("values", lambda v: F.abs(v - F.col("local_median")))
    )
    scored_df = (
        candidates_df.select("*", evaluate_once(abs_deviations).alias("distances"))
        .withColumn("local_mad", sorted_median("distances"))
        .withColumn("score", deviation / F.greatest("local_mad", F.lit(1.0)))
    )
    return scored_df.filter(F.abs("score") > min_score).drop("values", "distances")
