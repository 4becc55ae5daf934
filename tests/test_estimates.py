"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from epipanel.analysis import association, queries
from epipanel.analysis.levels import QUANTILES
from epipanel.functions.coverage import HIGH, LOW
from epipanel.panel import observations
from epipanel.reports.expected_sql import EXACT_REPORTING_LOCATIONS
from epipanel.reports.locations import estimate_reporting_locations
from epipanel.sources.inputs import read_reports, read_table
from tests.support import query_observations, collect_row_counts, run_sql


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations_pdf = query_observations(data_dir)
    groups = observations_pdf.groupby(["month", "vaccination_level"])["outcome"]
    estimates = queries.approx_rate_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        outcomes = np.sort(groups.get_group((row.month, row.vaccination_level)))
        assert row.observations == len(outcomes)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(outcomes == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(outcomes)).min()
                <= 0.01 * len(outcomes) + 1
            )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_distinct_location_counts_are_within_tolerance_and_ignore_duplicates(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    vaccinations = read_table(spark, data_dir, "vaccinations")
    estimates = estimate_reporting_locations(vaccinations)
    actual = estimates.toPandas().set_index("date").sort_index()
    exact = (
        run_sql(data_dir, EXACT_REPORTING_LOCATIONS)
        .to_pandas()
        .set_index("date")
        .sort_index()
    )
    assert actual["reports"].equals(exact["reports"])
    assert ((actual - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)

    with_duplicates = estimate_reporting_locations(
        vaccinations.union(vaccinations).repartition(5, "row_id")
    )
    assert collect_row_counts(with_duplicates.drop("reports")) == collect_row_counts(
        estimates.drop("reports")
    )


def test_bootstrap_interval_matches_cluster_bootstrap_by_location(spark, sample_dir):
    high_low_pdf = query_observations(sample_dir).query(
        "coverage >= 70 or coverage < 40"
    )
    totals = high_low_pdf.pivot_table(
        "outcome", "location", "vaccination_level", ["sum", "count"], 0
    )
    num_locations = len(totals)

    def compute_rate_difference(weights):
        high, low = (
            weights @ totals["sum", k] / (weights @ totals["count", k])
            for k in (HIGH, LOW)
        )
        return high - low

    resamples = np.random.default_rng(1).multinomial(
        num_locations, np.full(num_locations, 1 / num_locations), 20_000
    )
    expected_interval = np.quantile(compute_rate_difference(resamples), [0.025, 0.975])
    result = queries.bootstrap_rate_difference(spark, sample_dir).first()
    assert result[:2] == pytest.approx(
        (num_locations, compute_rate_difference(np.ones(num_locations)))
    )
    assert result[2:] == pytest.approx(
        expected_interval, abs=0.1 * np.ptp(expected_interval)
    )
    assert queries.bootstrap_rate_difference(spark, sample_dir).first() == result


def test_bootstrap_estimates_are_null_when_a_level_is_missing(spark, awkward_dir):
    below_high_df = observations(*read_reports(spark, awkward_dir)).where(
        "coverage < 70"
    )
    num_locations, *estimates = association.bootstrap_rate_difference(
        below_high_df
    ).first()
    assert num_locations > 0 and estimates == [None] * 3
