"""Synthetic control estimates of the effect of reaching high coverage.

For each location that reaches the threshold, donors are weighted to match its pre-treatment weekly
case rate; their weighted post-treatment rate is the counterfactual. Every donor has its own weight.
The weights sum to one and are regularized towards uniform (ridge regression), so they are unique
and do not overfit. They can be negative, which allows extrapolation beyond the donor pool.

The weights are linear in each donor's pre-treatment rates, so the synthetic control can be computed
exactly from the donor count, means and covariances. This takes one aggregation per event week and
avoids joining treated locations to individual donors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.coverage import HIGH_THRESHOLD
from epipanel.functions.dates import week_number
from epipanel.functions.numbers import RATE_BASE, per_100k
from epipanel.operators.projection import evaluate_once
from epipanel.panel import (
    get_location_attributes,
    find_threshold_dates,
    aggregate_weekly_cases,
)
from epipanel.session import materialize, repartition_across_cores

WEEKS_BEFORE = 12
WEEKS_AFTER = 8
MIN_WEEKS_BEFORE = 4
# Assumed noise level relative to the treated location's rate. Sets the ridge penalty.
NOISE = 0.1

_WINDOW = WEEKS_BEFORE + 1 + WEEKS_AFTER
_TASK = ("week", "shard")
_LOCATIONS_PER_TASK = 2000
_CARRIED = {"location": "string", "event_date": "date", "population": "double"}
_ESTIMATED = {
    "status": "string",
    "donors": "bigint",
    "effective_donors": "double",
    "weeks_before": "int",
    "weeks_after": "int",
    "fit_rmse": "double",
    "observed_cases": "double",
    "synthetic_cases": "double",
}


def synthetic_control_effect(
    vaccinations: DataFrame, indicators: DataFrame, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Return one row per location that reaches ``threshold``, with that date as ``event_date``.

    ``observed_cases`` and ``synthetic_cases`` cover its reported days in the ``WEEKS_AFTER`` weeks
    after the event week, and ``effect_per_100k`` is their difference relative to population.
    ``fit_rmse`` is the pre-treatment error in daily cases per 100,000. These columns are null unless
    ``status`` is 'estimated'. Other statuses give the reason: 'no_population', 'no_donors' or
    'too_few_weeks' (rates are required for ``MIN_WEEKS_BEFORE`` weeks before and one week after).

    A donor must have a non-null continent, report coverage, stay below the threshold until the event
    window ends, and report cases in every week of the window that the dataset covers.
    """
    locations = materialize(
        _build_weekly_histories(vaccinations, indicators, threshold)
    )
    treated = locations.dropna(subset="event_date").withColumnRenamed(
        "event_week", "week"
    )
    num_shards = F.ceil(F.count("*") / _LOCATIONS_PER_TASK).alias("shards")
    # Safe to broadcast: at most one row per calendar week.
    cohorts = F.broadcast(materialize(treated.groupBy("week").agg(num_shards)))

    treated_shards = treated.join(cohorts, "week").select(
        "week",
        F.pmod(F.xxhash64("location"), F.col("shards")).alias("shard"),
        *_CARRIED,
        _event_window_values("rates").alias("rates"),
        _event_window_values("days").alias("days"),
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    moments = materialize(_compute_donor_moments(locations, cohorts)).withColumn(
        "shard", shard_ids
    )
    treated_shards, moments = (
        repartition_across_cores(df, *_TASK).groupBy(*_TASK)
        for df in (treated_shards, moments)
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (_CARRIED | _ESTIMATED).items()
    )
    estimates = treated_shards.cogroup(moments).applyInPandas(_estimate_cohort, schema)
    effect = per_100k(F.col("observed_cases") - F.col("synthetic_cases"))
    return estimates.withColumn("effect_per_100k", effect).drop("population")


def _build_weekly_histories(
    vaccinations: DataFrame, indicators: DataFrame, threshold: float
) -> DataFrame:
    """Return event dates and by-week mean daily rates and day counts for locations with coverage."""
    attributes = get_location_attributes(indicators, ["population", "continent"]).where(
        "population > 0"
    )
    weekly_cases = aggregate_weekly_cases(indicators).join(attributes, "location")
    daily_rate = per_100k("cases") / F.col("days")
    histories = weekly_cases.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("week", daily_rate))).alias("rates"),
        F.map_from_entries(F.collect_list(F.struct("week", "days"))).alias("days"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    locations = find_threshold_dates(vaccinations, [threshold]).join(
        attributes, "location", "left"
    )
    locations = locations.join(histories, "location", "left")
    return locations.withColumn("event_week", week_number("event_date"))


def _event_window_values(map_col: str) -> Column:
    """Return a weekly map's values for the event window around ``week``; null for missing weeks."""
    weeks = F.sequence(F.col("week") - WEEKS_BEFORE, F.col("week") + WEEKS_AFTER)
    return F.transform(weeks, lambda week: F.col(map_col)[week])


def _compute_donor_moments(locations: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute the donor count, mean rate and covariances per event week and window ``slot``."""
    first_week, last_week = locations.agg(
        F.min("first_week"), F.max("last_week")
    ).first()
    week, rates = F.col("week"), F.col("window")
    is_untreated = F.isnull("event_week") | (F.col("event_week") > week + WEEKS_AFTER)
    window_start = F.greatest(week - WEEKS_BEFORE, F.lit(first_week))
    window_end = F.least(week + WEEKS_AFTER, F.lit(last_week))
    donors = (
        locations.where(F.col("continent").isNotNull())
        .withColumn("week", F.explode(F.map_keys("rates")))
        .where(is_untreated)
        .join(cohorts, "week")
        .select(
            "week",
            "shards",
            evaluate_once(_event_window_values("rates")).alias("window"),
        )
        .where(F.size(F.array_compact(rates)) == window_end - window_start + 1)
    )
    donor_rates = donors.select("*", F.posexplode(rates).alias("slot", "rate"))
    return donor_rates.groupBy("week", "shards", "slot").agg(
        F.count("*").alias("donors"),
        F.avg("rate").alias("mean"),
        F.array(*(F.covar_pop("rate", rates[i]) for i in range(_WINDOW))).alias(
            "covariances"
        ),
    )


def _estimate_cohort(treated: pd.DataFrame, moments: pd.DataFrame) -> pd.DataFrame:
    means = np.full(_WINDOW, np.nan)
    covariances = np.zeros((_WINDOW, _WINDOW))
    for row in moments.itertuples():
        means[row.slot], covariances[row.slot] = row.mean, row.covariances
    donors = max(moments["donors"], default=0)
    estimates = [
        _estimate_location(location, donors, means, covariances)
        for location in treated.itertuples()
    ]
    passthrough = treated[list(_CARRIED)].reset_index(drop=True)
    return passthrough.join(pd.DataFrame(estimates, columns=list(_ESTIMATED)))


def _estimate_location(
    location: tuple, donors: int, means: np.ndarray, covariances: np.ndarray
) -> dict:
    rates = np.array(location.rates, dtype=float)
    days = np.array(location.days, dtype=float)
    valid_mask = ~np.isnan(rates + means)
    week_offsets = np.arange(_WINDOW) - WEEKS_BEFORE
    pre_mask = valid_mask & (week_offsets < 0)
    post_mask = valid_mask & (week_offsets > 0)
    estimate = {
        "donors": donors,
        "weeks_before": pre_mask.sum(),
        "weeks_after": post_mask.sum(),
    }
    if pd.isna(location.population):
        return estimate | {"status": "no_population"}
    if donors == 0:
        return estimate | {"status": "no_donors"}
    if pre_mask.sum() < MIN_WEEKS_BEFORE or not post_mask.any():
        return estimate | {"status": "too_few_weeks"}

    # A donor's weight is 1 / donors + dual_coefs @ (its mean-centred pre-treatment rates).
    scatter = donors * covariances[:, pre_mask]
    penalty = (
        pre_mask.sum() * (NOISE * (1 + np.sqrt(np.mean(rates[pre_mask] ** 2)))) ** 2
    )
    ridge_matrix = scatter[pre_mask] + penalty * np.eye(pre_mask.sum())
    dual_coefs = np.linalg.solve(ridge_matrix, (rates - means)[pre_mask])
    synthetic_rates = means + scatter @ dual_coefs
    cases_per_rate = days[post_mask] * location.population / RATE_BASE
    return estimate | {
        "status": "estimated",
        "effective_donors": 1
        / (1 / donors + dual_coefs @ scatter[pre_mask] @ dual_coefs),
        "fit_rmse": np.sqrt(np.mean((synthetic_rates - rates)[pre_mask] ** 2)),
        "observed_cases": rates[post_mask] @ cases_per_rate,
        "synthetic_cases": synthetic_rates[post_mask] @ cases_per_rate,
    }
