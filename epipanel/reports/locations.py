"""Location-level time series reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.coverage import known_level, vaccination_level
from epipanel.functions.numbers import is_finite, per_100k, positive_or_null
from epipanel.operators.latest import last_non_null
from epipanel.operators.projection import all_not_null, evaluate_once, select_finite
from epipanel.operators.series import Series
from epipanel.panel import (
    date_ordered_window,
    calendar_range_window,
    get_latest_daily_reports,
    get_latest_daily_values,
    build_daily_series,
    date_if_not_null,
    forward_fill_value,
    get_location_attributes,
)
from epipanel.session import materialize

# 2**14 registers give a standard error below 1%.
_HLL_PRECISION = 14


def dense_daily_panel(
    vaccinations: DataFrame, measure: str = "people_vaccinated"
) -> DataFrame:
    """Forward-fill and interpolate ``measure`` for every day in each location's date range."""
    daily_df = build_daily_series(vaccinations, [measure])
    # Each interval is a reported day (the anchor) plus the unreported days that follow it.
    # A location's first interval may have no anchor.
    intervals_df = (
        daily_df.withColumn("anchor", forward_fill_value(date_if_not_null(measure)))
        .groupBy("location", "anchor")
        .agg(
            F.min("date").alias("date"),
            F.max("date").alias("last"),
            F.max(measure).alias("value"),
        )
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(date_ordered_window())
                for name in ("date", "value")
            }
        )
    )
    date_range = F.sequence("date", F.coalesce(F.date_sub("next_date", 1), "last"))
    days_stale = F.datediff("day", "anchor")
    value = F.col("value")
    delta = (
        (F.col("next_value") - value) * days_stale / F.datediff("next_date", "anchor")
    )
    return intervals_df.select("*", F.explode(date_range).alias("day")).select(
        "location",
        F.col("day").alias("date"),
        F.equal_null("day", "anchor").alias("reported"),
        value.alias("carried"),
        days_stale.alias("days_stale"),
        F.when(days_stale == 0, value).otherwise(value + delta).alias("interpolated"),
    )


def case_days_with_latest_coverage(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Join each raw case report to the latest coverage as of its date, with no staleness limit.

    The as-of join unions case and coverage rows, then forward-fills coverage in date order.
    """
    cases_df = select_finite(indicators, ["row_id", *DAY_KEY, "new_cases"])
    coverage_df = materialize(
        get_latest_daily_values(vaccinations, COVERAGE_COLUMN, "coverage")
    )
    combined_df = cases_df.unionByName(
        coverage_df.withColumn("coverage_date", F.col("date")), allowMissingColumns=True
    )
    # Nulls sort last, so a day's coverage comes before its case reports.
    series = Series.of(combined_df, ["location"], ["date", "coverage_date", "row_id"])
    filled_df = series.forward_fill(["coverage", "coverage_date"]).rows()
    has_date = F.col("date").isNotNull()
    return filled_df.filter(F.col("row_id").isNotNull()).select(
        *cases_df.columns,
        F.when(has_date, F.col("coverage")).alias("coverage"),
        F.when(has_date, F.col("coverage_date")).alias("coverage_date"),
        F.datediff("date", "coverage_date").alias("age_days"),
    )


def rolling_incidence(indicators: DataFrame) -> DataFrame:
    """Compute incidence over the trailing seven calendar days and its week-over-week growth.

    Uses only the latest report for each location and date.
    """
    current_week = calendar_range_window(-6, 0)
    previous_week = calendar_range_window(-13, -7)
    rolling_df = build_daily_series(indicators, ["new_cases"]).withColumns(
        {
            "cases_7d": F.sum("new_cases").over(current_week),
            "days_7d": F.count("new_cases").over(current_week).cast("int"),
            "cases_before": F.sum("new_cases").over(previous_week),
        }
    )
    return rolling_df.join(
        get_location_attributes(indicators), "location", "left"
    ).select(
        *DAY_KEY,
        "cases_7d",
        "days_7d",
        per_100k("cases_7d", positive_or_null("population")).alias("incidence_7d"),
        F.try_divide("cases_7d", positive_or_null("cases_before")).alias("growth"),
    )


def spread_batched_cases(
    indicators: DataFrame, inactive_ratio: float = 0.1, significance: float = 0.001
) -> DataFrame:
    """Distribute batch-reported new cases evenly over the calendar days each batch covers.

    A location's reporting schedule is inferred from its *inactive* weekdays: those with at most
    ``inactive_ratio`` times as many positive reports as its busiest weekday. Small locations have
    true zeros, so a schedule is accepted only if the probability of observing it under daily
    reporting is below ``significance``.

    A positive report also covers the inactive days immediately before it, reported or not, back
    to the previous nonzero count or the start of the series. Covered days without a report have
    null ``new_cases``. Each location's total is preserved.
    """
    cases = F.col("new_cases")
    weekday = F.weekday("date")
    location_window = Window.partitionBy("location")
    positive_counts = (
        F.count_if((cases > 0) & (weekday == day)).over(location_window)
        for day in range(7)
    )
    previous_nonzero_date = forward_fill_value(
        F.when(cases != 0, F.col("date")), before=True
    )
    daily_df = (
        build_daily_series(indicators, ["new_cases"])
        .filter(cases.isNotNull())
        .withColumns(
            {
                "positives": F.array(*positive_counts),
                "accounted_to": F.coalesce(
                    previous_nonzero_date,
                    F.date_sub(F.min("date").over(location_window), 1),
                ),
            }
        )
    )
    daily_df = daily_df.withColumn(
        "silent_up_to", F.array_max("positives") * inactive_ratio
    )
    active_counts = F.filter("positives", lambda count: count > F.col("silent_up_to"))
    active_total = F.aggregate(
        active_counts, F.lit(0.0), lambda acc, count: acc + count
    )
    days_covered = F.when(
        (cases <= 0) | (F.pow(F.size(active_counts) / 7, active_total) >= significance),
        1,
    )
    for offset in range(1, 7):
        is_active = F.col("positives")[(weekday + 7 - offset) % 7] > F.col(
            "silent_up_to"
        )
        days_covered = days_covered.when(is_active, offset)
    batch_days = F.least(days_covered.otherwise(7), F.datediff("date", "accounted_to"))

    allocations_df = daily_df.withColumn("size", evaluate_once(batch_days))
    allocations_df = allocations_df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    return allocations_df.groupBy(
        "location", F.date_sub("date", "back").alias("date")
    ).agg(
        F.max(F.when(F.col("back") == 0, cases)).alias("new_cases"),
        F.sum(cases / F.col("size")).alias("spread_cases"),
        F.max("size").alias("batch_days"),
    )


def coverage_level_spells(vaccinations: DataFrame) -> DataFrame:
    """Group each location's consecutive reports at the same coverage level into spells."""
    level = F.col("vaccination_level")
    daily_df = build_daily_series(vaccinations, [COVERAGE_COLUMN]).dropna(
        subset=COVERAGE_COLUMN
    )
    daily_df = daily_df.withColumn(
        "vaccination_level", vaccination_level(COVERAGE_COLUMN)
    )
    change_date = F.when(
        ~level.eqNullSafe(F.lag(level).over(date_ordered_window())), F.col("date")
    )
    spells_df = (
        daily_df.withColumn("entered", change_date)
        .withColumn("first_date", forward_fill_value("entered"))
        .groupBy("location", "first_date", level)
        .agg(F.max("date").alias("last_date"), F.count("*").alias("reports"))
    )
    spell_window = Window.partitionBy("location").orderBy("first_date")
    return spells_df.select(
        "location",
        "first_date",
        "last_date",
        level,
        "reports",
        F.lead(level).over(spell_window).alias("next_level"),
        F.datediff(F.lead("first_date").over(spell_window), "first_date").alias(
            "days_to_next"
        ),
    )


def latest_location_snapshot(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each location's latest coverage and total cases, with their report dates."""

    def get_latest_values(
        reports: DataFrame, column: str, value_alias: str, date_alias: str
    ) -> DataFrame:
        return (
            get_latest_daily_reports(reports, [column])
            .groupBy("location")
            .agg(
                last_non_null(column, "date").alias(value_alias),
                F.max(date_if_not_null(column)).alias(date_alias),
            )
        )

    coverage_df = get_latest_values(
        vaccinations, COVERAGE_COLUMN, "coverage", "coverage_date"
    )
    cases_df = get_latest_values(indicators, "total_cases", "total_cases", "cases_date")
    snapshot_df = coverage_df.join(cases_df, "location", "full")
    return snapshot_df.join(
        get_location_attributes(indicators), "location", "left"
    ).select(
        "location",
        "population",
        "coverage",
        "coverage_date",
        known_level("coverage").alias("vaccination_level"),
        "total_cases",
        "cases_date",
        per_100k("total_cases", positive_or_null("population")).alias(
            "total_cases_per_100k"
        ),
    )


def estimate_reporting_locations(vaccinations: DataFrame) -> DataFrame:
    """Count reports per day and estimate distinct locations over the trailing 7 and 28 days.

    Each day is reduced to one HyperLogLog sketch, and only the sketches are shuffled and merged.
    """
    valid_df = vaccinations.filter(
        all_not_null(DAY_KEY) & is_finite("people_vaccinated")
    )
    daily_df = valid_df.groupBy("date").agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(F.xxhash64("location"), _HLL_PRECISION).alias("sketch"),
    )
    offset = F.col("age")
    exploded_df = daily_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("age")
    )
    merged_df = exploded_df.groupBy(F.date_add("date", offset).alias("date")).agg(
        F.max(F.when(offset == 0, F.col("reports"))).alias("reports"),
        F.hll_union_agg(F.when(offset < 7, F.col("sketch"))).alias("locations_7d"),
        F.hll_union_agg("sketch").alias("locations_28d"),
    )
    # Union each sketch with itself so the estimate depends on its registers, not insertion order.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name))
        for name in ("locations_7d", "locations_28d")
    }
    return merged_df.filter(F.col("reports").isNotNull()).withColumns(estimates)
