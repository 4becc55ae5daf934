"""Future outcomes by vaccination coverage level.

``observations_df`` is always the result of :func:`epipanel.panel.observations`. Each level holds a
large share of all rows, so this module uses only aggregations and the segmented operators to avoid
oversized partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.columns import CODE_DAY_KEY, COVERAGE_COLUMN
from epipanel.functions.coverage import HIGH, LOW, MEDIUM, vaccination_level
from epipanel.functions.dates import month_start
from epipanel.functions.numbers import per_100k
from epipanel.operators.ranks import median_of_ranked, rank_values
from epipanel.panel import (
    HORIZON,
    calendar_range_window,
    get_latest_daily_reports,
    get_latest_daily_values,
    get_locations_with_population,
)
from epipanel.session import materialize

LEVEL_COLUMN = "vaccination_level"
SWEEP_HORIZONS = (0, 7, 14, 21, 28, 42, 56)
QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# Maps each pooled severity rate to its source daily count column.
_SEVERITY_RATES = {
    "deaths_per_100k": "new_deaths",
    "hospital_per_100k": "hosp_patients",
    "icu_per_100k": "icu_patients",
    "tests_per_100k": "new_tests",
}


def when_level(level: str, column: str) -> Column:
    """Return ``column`` for rows at the given level, and null otherwise."""
    return F.when(F.col(LEVEL_COLUMN) == level, F.col(column))


def future_rate_by_level(observations_df: DataFrame) -> DataFrame:
    """Compute the outcome's mean, exact median, standard deviation and pooled rate per level."""
    outcomes_df = materialize(
        observations_df.select(
            LEVEL_COLUMN, "location", "outcome", "future_cases", "population"
        )
    )
    stats_df = outcomes_df.groupBy(LEVEL_COLUMN).agg(
        F.count("*").alias("observations"),
        F.count_distinct("location").alias("locations"),
        F.avg("outcome").alias("mean_rate"),
        F.stddev_samp("outcome").alias("stddev_rate"),
        per_100k(F.sum("future_cases"), F.sum("population")).alias("pooled_rate"),
    )
    # ``stats_df`` is safe to broadcast: it has one row for each of the three levels.
    ranked_df = rank_values(outcomes_df, [LEVEL_COLUMN], "outcome").join(
        F.broadcast(stats_df), LEVEL_COLUMN
    )
    summary_df = ranked_df.groupBy(*stats_df.columns).agg(
        median_of_ranked("outcome", "observations").alias("median_rate")
    )
    return summary_df.select(
        LEVEL_COLUMN,
        "observations",
        "locations",
        "mean_rate",
        "median_rate",
        "stddev_rate",
        "pooled_rate",
    )


def compute_rate_quantiles(
    observations_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate outcome percentiles per month and level, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        "outcome", list(QUANTILES.values()), int(1 / rank_error)
    )
    quantiles_df = observations_df.groupBy(
        month_start().alias("month"), LEVEL_COLUMN
    ).agg(F.count("*").alias("observations"), estimates.alias("estimates"))
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return quantiles_df.withColumns(quantile_columns).drop("estimates")


def compute_horizon_sweep(
    vaccinations_df: DataFrame,
    indicators_df: DataFrame,
    horizons: Sequence[int] = SWEEP_HORIZONS,
) -> DataFrame:
    """Compute the mean future case rate and its ratio to Low for each horizon and level.

    Coverage and cases are unioned into one time series per location, so all horizons share a single
    shuffle.
    """
    timeline_df = get_latest_daily_values(vaccinations_df, COVERAGE_COLUMN).unionByName(
        get_latest_daily_values(indicators_df, "new_cases"), allowMissingColumns=True
    )
    future_cases = F.array(
        *(
            F.max("new_cases").over(calendar_range_window(days, days))
            for days in horizons
        )
    )
    pairs_df = (
        timeline_df.withColumn("later", future_cases)
        .filter(F.col(COVERAGE_COLUMN).isNotNull())
        .join(get_locations_with_population(indicators_df), "location")
        .select(
            COVERAGE_COLUMN, "population", F.posexplode("later").alias("index", "cases")
        )
        .filter(F.col("cases").isNotNull())
    )
    horizon = F.lit(list(horizons))[F.col("index")].alias("horizon_days")
    mean_rates_df = pairs_df.groupBy(
        horizon, vaccination_level(COVERAGE_COLUMN).alias(LEVEL_COLUMN)
    ).agg(
        F.count("*").alias("observations"), F.avg(per_100k("cases")).alias("mean_rate")
    )
    low_rate = F.max(when_level(LOW, "mean_rate")).over(
        Window.partitionBy("horizon_days")
    )
    return mean_rates_df.withColumn("ratio_to_low", F.try_divide("mean_rate", low_rate))


def compute_coverage_decile_outcomes(observations_df: DataFrame) -> DataFrame:
    """Compute the mean outcome per coverage decile. Tied coverage values share a decile."""
    ranked_df = rank_values(
        observations_df, [], "coverage", F.sum("outcome").alias("outcomes")
    )
    with_total_df = ranked_df.withColumn("total", ranked_df.agg(F.sum("ties")).scalar())
    decile = F.expr("int(1 + (10 * below) div total)").alias("decile")
    return with_total_df.groupBy(decile).agg(
        F.sum("ties").alias("observations"),
        F.min("coverage").alias("min_coverage"),
        F.max("coverage").alias("max_coverage"),
        (F.sum("outcomes") / F.sum("ties")).alias("mean_rate"),
    )


def compute_stratified_rate_ratio(observations_df: DataFrame) -> DataFrame:
    """Compute Mantel-Haenszel rate ratios of Medium and High to Low over continent-month strata."""
    levels = {"low": LOW, "medium": MEDIUM, "high": HIGH}
    strata_df = observations_df.groupBy("continent", month_start()).agg(
        *(
            F.sum(when_level(v, "future_cases")).alias(f"{k}_cases")
            for k, v in levels.items()
        ),
        *(
            F.sum(when_level(v, "population")).alias(f"{k}_people")
            for k, v in levels.items()
        ),
    )

    def ratio_to_low(level_key: str) -> Column:
        person_days = F.col(f"{level_key}_people")
        low_person_days = F.col("low_people")
        total_person_days = person_days + low_person_days
        ratio = F.try_divide(
            F.sum(F.col(f"{level_key}_cases") * low_person_days / total_person_days),
            F.sum(F.col("low_cases") * person_days / total_person_days),
        )
        return F.struct(
            F.lit(levels[level_key]).alias(LEVEL_COLUMN),
            F.count(total_person_days).alias("strata"),
            ratio.alias("rate_ratio"),
        )

    ratios_df = strata_df.agg(
        F.array(ratio_to_low("medium"), ratio_to_low("high")).alias("ratios")
    )
    return ratios_df.select(F.inline("ratios"))


def compute_severity_and_testing_by_level(
    vaccinations_df: DataFrame, indicators_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compute future death, hospital occupancy and testing rates by continent and level.

    Reports are joined by ISO code. Each rate is pooled over the days where its measure is non-null.
    """
    measures = [*_SEVERITY_RATES.values(), "positive_rate"]
    pairs_df = (
        get_latest_daily_reports(vaccinations_df, [COVERAGE_COLUMN], "iso_code")
        .filter(F.col(COVERAGE_COLUMN).isNotNull())
        .join(
            get_latest_daily_reports(indicators_df, measures, "iso_code", horizon),
            list(CODE_DAY_KEY),
        )
        .join(
            get_locations_with_population(indicators_df, ["continent"], "iso_code"),
            "iso_code",
        )
    )

    def pooled_rate(column: str) -> Column:
        return per_100k(
            F.sum(column), F.sum(F.when(F.col(column).isNotNull(), F.col("population")))
        )

    return pairs_df.groupBy(
        "continent", vaccination_level(COVERAGE_COLUMN).alias(LEVEL_COLUMN)
    ).agg(
        F.count("*").alias("pairs"),
        *(pooled_rate(column).alias(name) for name, column in _SEVERITY_RATES.items()),
        F.avg("positive_rate").alias("mean_positive_rate"),
    )


def summarize_by_level(analysis_df: DataFrame) -> DataFrame:
    """Summarize a published analysis table by level, showing how zeros lower mean future rates."""
    future_rate = F.col("future_cases_per_100k")
    return analysis_df.groupBy(LEVEL_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("location").alias("locations"),
        F.count_if(future_rate == 0).alias("zero_rate_rows"),
        F.avg("new_cases_per_100k").alias("mean_current_rate"),
        F.avg(future_rate).alias("mean_future_rate"),
        F.avg(F.when(future_rate != 0, future_rate)).alias("mean_nonzero_future_rate"),
    )
