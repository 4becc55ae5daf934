"""Test regression models against dense reference fits and on inputs that have no solution."""

import numpy as np
import pandas as pd
import pytest

from epipanel.columns import LOCATION_ATTRIBUTES
from epipanel.errors import ConvergenceError
from epipanel.expected_sql import OBSERVATIONS_CTE
from epipanel.models import queries
from epipanel.models.fixed_effects import two_way_fixed_effects
from epipanel.models.imputation import imputed_attribute_regression
from epipanel.models.likelihood import poisson_rate_model
from epipanel.models.normal_model import _sum_by_missing_pattern
from epipanel.models.regression import (
    ADJUSTMENT_ATTRIBUTES,
    DAILY_PREDICTORS,
    adjusted_outcome_regression,
)
from epipanel.models.solvers import conjugate_gradient, maximize
from epipanel.panel import observations
from epipanel.session import create_small_dataframe
from epipanel.sources.inputs import read_reports
from tests.support import arrow_table, day, query_observations, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def one_hot_encode(values):
    return pd.get_dummies(values).to_numpy(float)


def least_squares(design, target):
    return np.linalg.lstsq(design, target)[0]


def test_adjusted_regression(spark, folder):
    sql = f"""
        WITH {OBSERVATIONS_CTE}
        SELECT outcome, 1 AS intercept, coverage, new_cases / o.population * 100000 AS current_rate,
               stringency_index, o.median_age, o.gdp_per_capita
        FROM observations o JOIN case_days USING (location, date)"""
    design = run_sql(folder, sql).to_pandas().dropna()
    outcome = design.pop("outcome")
    coefficients = least_squares(design, outcome)
    result = queries.adjusted_outcome_regression(spark, folder).toPandas()
    assert result["term"].tolist() == list(design.columns)
    assert set(result["observations"]) == {len(design)}
    np.testing.assert_allclose(result["coefficient"], coefficients, rtol=1e-8)
    r_squared = (design @ coefficients).var() / outcome.var()
    np.testing.assert_allclose(result["r_squared"], r_squared, rtol=1e-8)


def test_fixed_effects(spark, folder):
    rows = query_observations(folder)
    dummies = np.hstack(
        [one_hot_encode(rows["location"]), one_hot_encode(rows["date"])]
    )
    variables = rows[["coverage", "outcome"]].to_numpy()
    x, y = (variables - dummies @ least_squares(dummies, variables)).T
    slope = x @ y / (x @ x)
    scores = pd.Series(x * (y - slope * x)).groupby(rows["location"]).sum()
    counts = len(rows), rows["location"].nunique(), rows["date"].nunique()
    expected = (*counts, slope, np.linalg.norm(scores) / (x @ x))
    assert queries.two_way_fixed_effects(spark, folder).first() == pytest.approx(
        expected, rel=1e-8
    )


def test_matrix_free_fixed_effects_match_dense_solver(spark, awkward_dir):
    observations_df = observations(*read_reports(spark, awkward_dir))
    dense = two_way_fixed_effects(observations_df).first()
    assert two_way_fixed_effects(
        observations_df, max_dense_dates=0
    ).first() == pytest.approx(dense)


@pytest.mark.parametrize("trend", [0.0, 0.7])
def test_slope_is_null_when_coverage_is_collinear_with_fixed_effects(spark, trend):
    rows = [
        (str(n), day(t), 0.1 + 3.3 * n + trend * t, float(n * t % 5))
        for n in range(12)
        for t in range(2 * n, 2 * n + 5)
    ]
    schema = "location string, date date, coverage double, outcome double"
    observations_df = create_small_dataframe(spark, rows, schema)
    assert two_way_fixed_effects(observations_df).first() == (60, 12, 27, None, None)


def test_poisson_model(spark, folder):
    rows = (
        query_observations(folder)
        .dropna(subset="median_age")
        .query("future_cases >= 0")
    )
    design = np.hstack(
        [rows[["coverage", "median_age"]] / 10, one_hot_encode(rows["month"])]
    )
    cases = rows["future_cases"].to_numpy()
    offset = np.log(rows["population"].to_numpy())
    mean = np.exp(offset) * cases.sum() / np.exp(offset).sum()
    for _ in range(50):
        working_response = np.log(mean) - offset + (cases - mean) / mean
        sqrt_weights = np.sqrt(mean)
        coefficients = least_squares(
            design * sqrt_weights[:, None], working_response * sqrt_weights
        )
        step = design @ coefficients + offset - np.log(mean)
        mean *= np.exp(step / max(1, np.abs(step).max()))
    result = queries.poisson_rate_model(spark, folder).toPandas()
    assert result["observations"].tolist() == [len(rows)] * 2
    np.testing.assert_allclose(
        result["rate_ratio"], np.exp(coefficients[:2]), rtol=1e-8
    )


CORNERS = [(10.0, 20.0), (10.0, 40.0), (50.0, 20.0), (50.0, 40.0)]


@pytest.mark.parametrize(
    ("points", "cases", "ratios"),
    [
        pytest.param(CORNERS, [16, 64, 1, 4], [0.5, 2.0], id="exact fit"),
        pytest.param(
            [*CORNERS, (30.0, 30.0)],
            [0, 0, 0, 0, 3],
            [1.0, 1.0],
            id="cases inside only",
        ),
        pytest.param(CORNERS, [3, 5, 0, 0], [None, None], id="cases on one edge only"),
        pytest.param(CORNERS, [0, 0, 0, 0], [None, None], id="no cases"),
        pytest.param(
            [(1.0, 0.1), (2.0, 0.2), (7.0, 0.7)],
            [1, 2, 3],
            [None, None],
            id="collinear",
        ),
    ],
)
def test_poisson_rate_ratios_are_null_unless_unique_mle_exists(
    spark, points, cases, ratios
):
    rows = [
        (day(0), 100.0, *point, float(n))
        for point, n in zip(points, cases, strict=True)
    ]
    month_without_cases = (day(40), 100.0, 99.0, 99.0, 0.0)
    schema = "date date, population double, coverage double, median_age double, future_cases double"
    result = poisson_rate_model(
        create_small_dataframe(spark, [*rows, month_without_cases], schema)
    ).collect()
    assert [row.rate_ratio for row in result] == pytest.approx(ratios)


def test_propensity_weights(spark, folder):
    rows = query_observations(folder).dropna(
        subset=["median_age", "human_development_index"]
    )
    rows = rows.query("coverage >= 70 or coverage < 40")
    treated = (rows["coverage"] >= 70).to_numpy()
    outcome = rows["outcome"].to_numpy()
    design = np.c_[
        np.ones(len(rows)), rows["median_age"] / 10, rows["human_development_index"]
    ]
    coefficients = np.zeros(3)
    for _ in range(30):
        propensity = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * propensity * (1 - propensity)) @ design + np.eye(3)
        coefficients += np.linalg.solve(
            hessian, design.T @ (treated - propensity) - coefficients
        )
    weights = 1 / np.where(treated, propensity, 1 - propensity).clip(0.01, 0.99)

    result = sorted(queries.propensity_weighted_effect(spark, folder).collect())
    assert [row.treated for row in result] == [False, True]
    for row in result:
        mask = treated == row.treated
        expected = (
            mask.sum(),
            outcome[mask].mean(),
            np.average(outcome[mask], weights=weights[mask]),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def simulate_reports(spark, missing=0.0, constant=()):
    """Simulate 400 locations with correlated attributes.

    Return the report DataFrames and the true design matrix, with the outcome as its first column.
    """
    rng = np.random.default_rng(5)
    vaccinations, indicators, design = [], [], []
    for name in map(str, range(400)):
        values = dict(
            zip(LOCATION_ATTRIBUTES, 5 + rng.normal() + rng.normal(size=14) / 2)
        )
        values |= dict.fromkeys(constant, 0.1)
        attributes = {
            key: None if rng.random() < missing else x for key, x in values.items()
        }
        attributes |= {"location": name, "population": 100_000.0}
        location_effect = rng.normal()
        for day_offset in range(4):
            coverage, new_cases, stringency = rng.uniform(0, 100, 3)
            outcome = (
                9
                - 0.2 * coverage
                + 3 * values["median_age"]
                + location_effect
                + rng.normal()
            )
            report_key = {"location": name, "date": day(day_offset)}
            vaccinations.append(
                report_key | {"people_vaccinated_per_hundred": coverage}
            )
            predictors = {"new_cases": new_cases, "stringency_index": stringency}
            indicators.append(attributes | report_key | predictors)
            indicators.append(
                attributes | {"date": day(day_offset + 14), "new_cases": outcome}
            )
            design.append(
                [outcome, 1, coverage, new_cases, stringency, *values.values()]
            )
    tables = {"vaccinations": vaccinations, "indicators": indicators}
    return [
        spark.createDataFrame(arrow_table(*item)) for item in tables.items()
    ], np.array(design)


def test_imputation_on_complete_data_matches_ols_with_clustered_errors(spark):
    reports, rows = simulate_reports(spark)
    outcome, design = rows[:, 0], rows[:, 1:]
    coefficients = least_squares(design, outcome)
    xtx_inv = np.linalg.inv(design.T @ design)
    scores = (
        (design.T * (outcome - design @ coefficients)).T.reshape(400, 4, -1).sum(axis=1)
    )
    std_errors = np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv) * 400 / 399)

    result = imputed_attribute_regression(*reports).toPandas()
    assert result["term"].tolist() == [
        "intercept",
        *DAILY_PREDICTORS,
        *LOCATION_ATTRIBUTES,
    ]
    np.testing.assert_allclose(result["coefficient"], coefficients, rtol=1e-6)
    np.testing.assert_allclose(result["std_error"], std_errors, rtol=1e-6)
    assert result["missing_information"].max() < 1e-9


def test_imputation_recovers_true_coefficients_and_inflates_standard_errors(spark):
    reports, _ = simulate_reports(spark, missing=0.3, constant=["male_smokers"])
    result = imputed_attribute_regression(*reports).toPandas().set_index("term")
    assert np.isnan(result.loc["male_smokers", "coefficient"])
    result = result.drop("male_smokers")
    expected = pd.Series({"intercept": 9, "coverage": -0.2, "median_age": 3}).reindex(
        result.index
    )
    assert (
        (result["coefficient"] - expected.fillna(0)).abs() < 3 * result["std_error"]
    ).all()
    age = result.loc["median_age"]
    assert (age.observations, age.locations) == (1600, 400)
    assert age.std_error < 0.3 and age.missing_information > 0.2
    assert age.imputed_share == pytest.approx(0.3, abs=0.06)


def test_regression_returns_null_coefficients_for_constant_predictor(spark):
    reports, _ = simulate_reports(spark, constant=ADJUSTMENT_ATTRIBUTES[:1])
    result = adjusted_outcome_regression(*reports).drop("term").collect()
    assert result == [(None, 1600, None)] * 6


def test_solvers_raise_descriptive_convergence_errors():
    with pytest.raises(ConvergenceError, match="a line did not converge"):
        maximize(lambda x: (x.sum(), np.ones(1), np.eye(1)), 1, "a line")
    rng = np.random.default_rng(6)
    with pytest.raises(ConvergenceError, match="noise did not converge"):
        conjugate_gradient(
            lambda x: rng.normal(size=9), np.ones(9), np.ones(9), 1e-9, "noise"
        )


def test_sum_by_missing_pattern_processes_large_batches_in_chunks():
    patterns = [f"{n:011b}" for n in range(2000)]
    batch = pd.DataFrame(
        {"pattern": patterns, "values": [[2.0]] * 2000, "weights": [[1]] * 2000}
    )
    chunks = list(_sum_by_missing_pattern(iter([batch])))
    assert max(map(len, chunks)) <= 500
    assert list(pd.concat(chunks)["sums"].sum()) == [2000, 4000, 4000, 8000]
