"""Association analyses: correlation, event studies, matching and bootstrap resampling.

``observations_df`` is always the result of :func:`epipanel.panel.observations`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.analysis.levels import LEVEL_COLUMN, when_level
from epipanel.columns import DAY_KEY
from epipanel.functions.coverage import HIGH, HIGH_THRESHOLD, LOW, THRESHOLDS
from epipanel.functions.dates import month_start, week_number
from epipanel.functions.numbers import (
    correlation,
    hashed_uniform,
    per_100k,
    poisson_weight,
    has_multiple_values,
)
from epipanel.operators.joins import lookup_join
from epipanel.operators.projection import evaluate_once
from epipanel.operators.ranks import mean_rank, rank_values
from epipanel.operators.series import Series
from epipanel.panel import (
    HORIZON,
    get_latest_daily_values,
    get_locations_with_population,
    find_threshold_dates,
    aggregate_weekly_cases,
)
from epipanel.session import run_concurrently, materialize, repartition_across_cores

DEFAULT_MATCH_ATTRIBUTE = "human_development_index"


def compute_coverage_outcome_correlation(observations_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of coverage and outcome, per location and overall.

    The overall row has a null location. Tied values share their mean rank.
    """
    columns = ["location", "coverage", "outcome"]
    ranked_df = materialize(_with_local_ranks(observations_df.select(columns)))
    agg_exprs = (
        F.count("*").alias("observations"),
        correlation("coverage", "outcome").alias("pearson"),
        correlation("coverage_rank", "outcome_rank").alias("spearman"),
    )
    per_location_df = ranked_df.groupBy("location").agg(*agg_exprs)
    overall_df = (
        _with_overall_ranks(ranked_df.select(columns))
        .agg(*agg_exprs)
        .filter("observations > 0")
    )
    return per_location_df.unionByName(overall_df, allowMissingColumns=True)


def compute_threshold_event_study(
    vaccinations_df: DataFrame,
    indicators_df: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Compute mean case rates by week relative to first reaching each coverage threshold."""
    threshold_dates_df = find_threshold_dates(vaccinations_df, thresholds).dropna(
        subset="event_date"
    )
    events_df = threshold_dates_df.join(
        get_locations_with_population(indicators_df), "location"
    )
    daily_df = get_latest_daily_values(indicators_df, "new_cases").join(
        events_df, "location"
    )
    relative_week = (
        F.floor(F.datediff("date", "event_date") / 7).cast("int").alias("relative_week")
    )
    return daily_df.groupBy("threshold", relative_week).agg(
        F.count_distinct("location").alias("locations"),
        F.count("*").alias("location_days"),
        F.avg(per_100k("new_cases")).alias("mean_rate"),
    )


def estimate_staggered_adoption_effect(
    vaccinations_df: DataFrame,
    indicators_df: DataFrame,
    threshold: float = HIGH_THRESHOLD,
    window_weeks: int = 8,
) -> DataFrame:
    """Estimate difference-in-differences effects around the week ``threshold`` is first reached.

    Each treated location's change in mean daily cases per 100,000 since the week before its event
    is compared with the change, over the same calendar weeks, in not-yet-treated locations that
    report coverage (Callaway and Sant'Anna, 2021). This controls for epidemic waves, which confound
    a simple event study. Effects in pre-treatment (negative) weeks should be near 0; otherwise the
    parallel trends assumption is violated.

    Aggregate regions (null continent) are excluded, as are locations whose first report already
    meets the threshold. Never-treated locations serve as controls only up to the week of their last
    report.
    """
    weekly_rates_df = (
        aggregate_weekly_cases(indicators_df)
        .join(get_locations_with_population(indicators_df, ["continent"]), "location")
        .join(find_threshold_dates(vaccinations_df, [threshold]), "location")
        .filter(~F.equal_null("event_date", "first_report"))
        .select(
            "location",
            F.col("week").alias("base"),
            week_number("event_date").alias("event"),
            week_number("last_report").alias("last_known"),
            (per_100k("cases") / F.col("days")).alias("rate"),
        )
    )
    week_window = Window.partitionBy("location").orderBy("base")
    week_offsets = range(1 - window_weeks, window_weeks + 2)
    offset_rates = F.array(
        *(F.max("rate").over(week_window.rangeBetween(d, d)) for d in week_offsets)
    )
    exploded_rates = F.posexplode("around").alias("index", "other_rate")
    week_pairs_df = weekly_rates_df.withColumn("around", offset_rates).select(
        "*", exploded_rates
    )

    event_week = F.col("event")
    cohort_week = F.col("base") + 1
    relative_week = F.col("index") - window_weeks
    rate_change = F.col("other_rate") - F.col("rate")
    treated_change = F.when(event_week == cohort_week, rate_change)
    last_untreated_week = F.coalesce(event_week - 1, "last_known")
    control_change = F.when(
        last_untreated_week >= F.greatest(cohort_week, cohort_week + relative_week),
        rate_change,
    )
    cohorts_df = week_pairs_df.groupBy(
        "base", relative_week.alias("relative_week")
    ).agg(
        F.count(treated_change).alias("size"),
        F.avg(treated_change).alias("treated_change"),
        F.avg(control_change).alias("control_change"),
    )
    cohort_size = F.col("size")
    change_columns = ("treated_change", "control_change")
    pooled_df = (
        cohorts_df.dropna()
        .groupBy("relative_week")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum(cohort_size).alias("locations"),
            *(
                (F.sum(cohort_size * F.col(name)) / F.sum(cohort_size)).alias(name)
                for name in change_columns
            ),
        )
    )
    return pooled_df.withColumn(
        "effect", F.col("treated_change") - F.col("control_change")
    )


def match_location_pairs(
    observations_df: DataFrame, attribute: str = DEFAULT_MATCH_ATTRIBUTE
) -> DataFrame:
    """Match each High location to the nearest Low one by ``attribute``, per continent and month.

    A location must stay at its level all month. Controls are matched with replacement, and ties
    are broken by ascending location name. The nearest control is the next one above or below, so
    two forward fills over the sorted attribute find it without a cross join. Floating-point
    rounding can make controls with nearly equal attributes tie on distance, so the buckets adjacent
    to both candidates are searched as well.
    """
    group_keys = ["continent", "month"]
    monthly_df = observations_df.groupBy(
        "location", "continent", attribute, month_start().alias("month")
    ).agg(
        F.bool_and(F.col(LEVEL_COLUMN) == HIGH).alias("is_high"),
        F.bool_and(F.col(LEVEL_COLUMN) == LOW).alias("is_low"),
        F.avg("outcome").alias("rate"),
    )
    monthly_df = materialize(monthly_df.filter(F.col("is_high") | F.col("is_low")))
    # Buckets are much wider than the rounding error of any difference in their group, but narrow
    # enough that nearly all are empty.
    bucket_widths_df = monthly_df.groupBy(*group_keys).agg(
        (F.max(F.abs(attribute)) * 2.0**-48).alias("width")
    )
    bucket = F.zeroifnull(F.floor(F.try_divide(attribute, "width")))
    monthly_df = materialize(
        lookup_join(monthly_df, bucket_widths_df, group_keys, "location").withColumn(
            "cell", bucket
        )
    )
    control_bucket = F.when(F.col("is_low"), F.col("cell"))
    neighbours_df = monthly_df.withColumns(
        {"below": control_bucket, "above": control_bucket, "falling": -F.col(attribute)}
    )
    for order_column, side in ((attribute, "below"), ("falling", "above")):
        series = Series.of(
            neighbours_df, group_keys, [order_column, "is_high", "location"]
        )
        neighbours_df = materialize(series.forward_fill([side]).rows())

    candidate_buckets = F.array(
        *(F.col(side) + offset for side in ("below", "above") for offset in (-1, 0, 1))
    )
    treated_df = neighbours_df.filter("is_high").withColumn(
        "cell", F.explode(candidate_buckets)
    )
    controls_df = monthly_df.filter("is_low").groupBy(
        *group_keys, "cell", F.col(attribute).alias("offered")
    )
    controls_df = controls_df.agg(F.min(F.struct("location", "rate")).alias("control"))
    distance = F.abs(F.col(attribute) - F.col("offered"))
    candidates = treated_df.join(controls_df, [*group_keys, "cell"]).groupBy(
        "month", "location", "rate"
    )
    return candidates.agg(
        F.min(F.struct(distance, "control"))["control"].alias("best")
    ).select(
        "month",
        "location",
        F.col("best.location").alias("control"),
        "rate",
        F.col("best.rate").alias("control_rate"),
    )


def estimate_vaccinated_vs_unvaccinated_rates(
    vaccinations_df: DataFrame, indicators_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Estimate future case rates of vaccinated and unvaccinated people per continent and month.

    A location's rate is the average of the two, weighted by its vaccinated share, so both are
    fitted to the daily observations by non-negative least squares (Goodman's regression). The
    estimates are null unless the shares vary. This is ecological inference: it derives individual
    rates from aggregates and assumes that each rate is constant across locations.
    """
    future_cases_df = get_latest_daily_values(
        indicators_df, "new_cases", days_ahead=horizon
    )
    daily_df = (
        get_latest_daily_values(vaccinations_df, "people_vaccinated")
        .join(future_cases_df, list(DAY_KEY))
        .join(get_locations_with_population(indicators_df, ["continent"]), "location")
        .filter(F.col("people_vaccinated").between(0, F.col("population")))
        .withColumn("share", F.col("people_vaccinated") / F.col("population"))
    )
    share = F.col("share")
    outcome = per_100k("new_cases")
    zero = F.lit(0.0)

    def fit_single_group(weight: Column) -> tuple[Column, Column]:
        """Return a group's fitted rate and explained sum of squares, with the other rate at 0."""
        rate = F.greatest(
            F.try_divide(F.sum(weight * outcome), F.sum(weight * weight)), zero
        )
        return rate, rate * F.sum(weight * outcome)

    slope = F.try_divide(F.covar_pop(share, outcome), F.var_pop(share))
    intercept = F.avg(outcome) - slope * F.avg(share)
    (vaccinated_rate, vaccinated_ess), (unvaccinated_rate, unvaccinated_ess) = (
        fit_single_group(share),
        fit_single_group(1 - share),
    )
    rates = (
        F.when(
            F.least(intercept + slope, intercept) >= 0,
            F.array(intercept + slope, intercept),
        )
        .when(vaccinated_ess >= unvaccinated_ess, F.array(vaccinated_rate, zero))
        .otherwise(F.array(zero, unvaccinated_rate))
    )
    fitted_df = daily_df.groupBy("continent", month_start().alias("month")).agg(
        F.count("*").alias("observations"),
        F.count_distinct("location").alias("locations"),
        F.when(has_multiple_values("share"), rates[0]).alias("vaccinated_rate"),
        F.when(has_multiple_values("share"), rates[1]).alias("unvaccinated_rate"),
    )
    return fitted_df.withColumn(
        "rate_ratio", F.try_divide("vaccinated_rate", "unvaccinated_rate")
    )


def bootstrap_rate_difference(
    observations_df: DataFrame, num_resamples: int = 4000
) -> DataFrame:
    """Estimate the High-minus-Low mean outcome with a 95% cluster bootstrap confidence interval.

    Each location is aggregated to four sums and gets an independent Poisson weight per resample,
    which needs no coordination between tasks. Weights are hash-based, so reruns are deterministic.
    """
    levels = {"high": HIGH, "low": LOW}
    location_totals_df = (
        observations_df.filter(F.col(LEVEL_COLUMN).isin(HIGH, LOW))
        .groupBy("location")
        .agg(
            *(
                F.sum(when_level(v, "outcome")).alias(f"{k}_total")
                for k, v in levels.items()
            ),
            *(
                F.count(when_level(v, "outcome")).alias(f"{k}_days")
                for k, v in levels.items()
            ),
        )
    )
    is_original = F.col("resample") == 0
    weighted_df = (
        repartition_across_cores(location_totals_df, "location")
        .withColumn("seed", F.xxhash64("location"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("draw", evaluate_once(hashed_uniform("seed", "resample")))
        .withColumn("weight", F.when(is_original, 1).otherwise(poisson_weight("draw")))
    )

    def weighted_mean(level: str) -> Column:
        sums = (
            F.sum(F.col("weight") * F.col(f"{level}_{suffix}"))
            for suffix in ("total", "days")
        )
        return F.try_divide(*sums)

    differences_df = weighted_df.groupBy("resample").agg(
        F.count("*").alias("locations"),
        (weighted_mean("high") - weighted_mean("low")).alias("difference"),
    )
    resampled_difference = F.when(~is_original, F.col("difference"))
    return differences_df.agg(
        F.coalesce(F.max("locations"), F.lit(0)).alias("locations"),
        F.max(F.when(is_original, F.col("difference"))).alias("difference"),
        F.percentile(resampled_difference, 0.025).alias("ci_low"),
        F.percentile(resampled_difference, 0.975).alias("ci_high"),
    )


def _with_local_ranks(df: DataFrame) -> DataFrame:
    def average_rank(name: str) -> Column:
        window = Window.partitionBy("location").orderBy(name)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    return df.withColumns(
        {f"{name}_rank": average_rank(name) for name in ("coverage", "outcome")}
    )


def _with_overall_ranks(df: DataFrame) -> DataFrame:
    def compute_ranks(name: str) -> DataFrame:
        return rank_values(df, [], name).select(name, mean_rank().alias(f"{name}_rank"))

    coverage_ranks_df, outcome_ranks_df = run_concurrently(
        df.sparkSession,
        lambda: compute_ranks("coverage"),
        lambda: compute_ranks("outcome"),
    )
    with_coverage_rank_df = lookup_join(df, coverage_ranks_df, ["coverage"], "location")
    return lookup_join(with_coverage_rank_df, outcome_ranks_df, ["outcome"], "location")
