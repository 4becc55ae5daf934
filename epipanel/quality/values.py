"""Value-level and row-level data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY, VACCINATION_MEASURES
from epipanel.functions.numbers import finite_or_null, is_finite
from epipanel.operators.joins import lookup_join
from epipanel.operators.projection import columns_of_type, unpivot_checks, select_finite
from epipanel.panel import get_location_attributes


def column_profile(reports: DataFrame) -> DataFrame:
    """Profile each double column: null and non-finite counts, plus statistics of finite values.

    All columns share a single scan and a single shuffle that contains only their distinct values.
    """
    double_cols = columns_of_type(reports, "double")
    unpivoted_df = reports.select(
        F.posexplode(F.array(*double_cols)).alias("index", "value")
    )
    value_counts_df = unpivoted_df.groupBy("index", "value").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count row per column so that every column is listed even if the table is empty.
    placeholder_df = reports.sparkSession.range(
        0, len(double_cols), numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(None).cast("double"), F.lit(0))
    finite_value = finite_or_null("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    mean = F.try_divide(
        F.sum(finite_value * F.col("rows")), count_rows_where(finite_value.isNotNull())
    )
    profile_df = (
        value_counts_df.union(placeholder_df)
        .groupBy("index")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.isnull("value")).alias("null_count"),
            count_rows_where(~is_finite("value")).alias("non_finite_count"),
            count_rows_where(finite_value == 0).alias("zero_count"),
            count_rows_where(finite_value < 0).alias("negative_count"),
            F.count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            mean.alias("mean_value"),
        )
    )
    return profile_df.select(
        F.lit(double_cols)[F.col("index")].alias("column_name"), *profile_df.columns[1:]
    )


def implausible_vaccination_rows(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return one row per raw report and violated plausibility rule.

    Null and non-finite values never count as violations.
    """
    reports_df = select_finite(
        vaccinations, ["row_id", *DAY_KEY, *VACCINATION_MEASURES]
    )
    people_vaccinated = F.col("people_vaccinated")
    rules = {
        "negative": F.least(*VACCINATION_MEASURES) < 0,
        "fully_above_people": F.col("people_fully_vaccinated") > people_vaccinated,
        "people_above_doses": people_vaccinated > F.col("total_vaccinations"),
        "people_above_population": people_vaccinated > F.col("population"),
        "coverage_above_100": F.col(COVERAGE_COLUMN) > 100,
    }
    enriched_df = lookup_join(
        reports_df, get_location_attributes(indicators), ["location"], "row_id"
    )
    violation_flags = {name: F.when(rule, True) for name, rule in rules.items()}
    violations_df = unpivot_checks(
        enriched_df, ["row_id", *DAY_KEY], violation_flags, "rule", "broken"
    )
    return violations_df.select("row_id", "rule", *DAY_KEY)


def population_conflicts(indicators: DataFrame) -> DataFrame:
    """Find locations with conflicting populations and their last value by file and by date order.

    The jobs use the last value in the file. When ordering by date, null dates sort first.
    """
    valid_df = indicators.filter(
        F.col("location").isNotNull() & is_finite("population")
    )
    stats_df = valid_df.groupBy("location").agg(
        F.count_distinct("population").alias("distinct_values"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
        F.max_by("population", "row_id").alias("last_in_file"),
        F.max_by("population", F.struct("date", "row_id")).alias("latest_by_date"),
    )
    order_matters = F.col("last_in_file") != F.col("latest_by_date")
    return stats_df.filter(F.col("distinct_values") > 1).withColumn(
        "order_matters", order_matters
    )
