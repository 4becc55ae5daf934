"""Test per-location models against brute force, ground truth and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.errors import ConvergenceError
from epipanel.expected_sql import OBSERVATIONS_CTE, REPORTS_CTE
from epipanel.models import normal_model, queries, synthetic_control
from epipanel.models.forecast import FEATURES, RateForecaster
from epipanel.models.peers import PEER_FEATURES, location_peer_clusters
from epipanel.models.queries import FORECAST_FROM
from epipanel.models.uptake import uptake_curve_fit
from epipanel.session import create_small_dataframe
from epipanel.sources.inputs import read_reports, read_table
from epipanel.sources.store import StoredTable
from tests.support import assert_same_table, day, collect_row_counts, run_sql, table

COVERAGE_COLUMNS = "location date people_vaccinated_per_hundred"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def logistic_curve(t, midpoint, width):
    return 1 / (1 + np.exp(np.minimum((midpoint - t) / width, 300)))


def grid_search_min_rmse(t, coverage):
    """Return the minimum RMSE over a midpoint and width grid, fitting the plateau at each point."""
    midpoints = np.r_[np.arange(-1000, 1001, 20), np.arange(-60, t.max() + 60)]
    widths = np.geomspace(1, 365, 90)
    curves = logistic_curve(t, midpoints[:, None, None], widths[:, None]).reshape(
        -1, len(t)
    )
    dot = curves @ coverage
    sq_norm = np.einsum("ij,ij->i", curves, curves)
    plateau = np.clip(dot / sq_norm, 0, 150)
    return np.sqrt(
        (coverage @ coverage + plateau * (plateau * sq_norm - 2 * dot)).min() / len(t)
    )


def test_uptake_curve_rmse_is_comparable_to_grid_search(spark, folder):
    sql = f"""
        WITH {REPORTS_CTE}
        SELECT location, date - min(date) OVER (PARTITION BY location) AS t,
               people_vaccinated_per_hundred AS coverage
        FROM dose_days WHERE coverage IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY location) >= 10"""
    series = run_sql(folder, sql).to_pandas().groupby("location")
    fits = queries.uptake_curve_fit(spark, folder).collect()
    assert len(fits) == series.ngroups
    num_within_tolerance = 0
    for fit in fits:
        t, coverage = series.get_group(fit.location)[["t", "coverage"]].to_numpy().T
        curve = fit.plateau * logistic_curve(t, fit.midpoint_day, fit.width_days)
        assert fit.points == len(t)
        assert fit.rmse == pytest.approx(np.sqrt(np.mean((curve - coverage) ** 2)))
        assert 0 <= fit.plateau <= 150
        assert abs(fit.midpoint_day) <= 1000 and 1 <= fit.width_days <= 365
        num_within_tolerance += (
            fit.rmse <= 1.05 * grid_search_min_rmse(t, coverage) + 0.01
        )
    assert num_within_tolerance >= 0.99 * len(fits)


def test_uptake_fit_recovers_exact_curve_regardless_of_other_locations(spark):
    curve = [("A", day(t), 80 * logistic_curve(t, 120, 25)) for t in range(0, 300, 7)]
    others = [("Zero", day(t), 0.0) for t in range(10)] + [
        ("Short", day(t), 1.0) for t in range(9)
    ]
    single_df, combined_df = (
        uptake_curve_fit(table(spark, "vaccinations", COVERAGE_COLUMNS, rows))
        for rows in (curve, others + curve)
    )
    assert single_df.first()[3:] == pytest.approx((80, 120, 25, 0), abs=1e-6)
    assert collect_row_counts(
        combined_df.where("location <> 'Zero'")
    ) == collect_row_counts(single_df)
    assert combined_df.where("location = 'Zero'").first().rmse == 0


def test_stored_forecast_beats_naive_baseline_on_holdout(spark, sample_dir, tmp_path):
    sql = f"""
        WITH {OBSERVATIONS_CTE}
        SELECT location, date, outcome, coalesce(new_cases / o.population * 100000,
               (SELECT avg(outcome) FROM observations WHERE date + 14 < '{FORECAST_FROM}')) AS naive
        FROM observations o LEFT JOIN case_days USING (location, date)
        WHERE date >= '{FORECAST_FROM}'"""
    forecaster = RateForecaster(spark, str(tmp_path))
    forecasts = forecaster.backtest(
        *read_reports(spark, sample_dir), FORECAST_FROM
    ).toPandas()
    rows = forecasts.merge(run_sql(sample_dir, sql).to_pandas(), how="outer")
    np.testing.assert_allclose(rows["actual"], rows["outcome"])
    assert rows["predicted"].between(0, 1e9).all()

    errors = [
        (rows[name] - rows["outcome"]).abs().mean() for name in ("predicted", "naive")
    ]
    assert errors[0] < 0.9 * errors[1]
    stored_metrics = RateForecaster(spark, str(tmp_path)).errors.read().first()
    assert stored_metrics == pytest.approx((len(rows), *errors))


def test_forecasts_do_not_leak_future_data(spark, sample_dir, tmp_path):
    vaccinations, indicators = read_reports(spark, sample_dir)
    is_known = F.col("date") <= FORECAST_FROM + timedelta(days=10)
    perturbed = indicators.withColumn(
        "new_cases", F.when(is_known, 1).otherwise(7) * F.col("new_cases")
    )
    forecaster = RateForecaster(spark, str(tmp_path))

    def forecast_through_cutoff(cases):
        forecasts = forecaster.backtest(vaccinations, cases, FORECAST_FROM)
        return forecasts.where(is_known).drop("actual").toArrow()

    assert_same_table(
        forecast_through_cutoff(perturbed), forecast_through_cutoff(indicators)
    )


@pytest.mark.parametrize(
    "folder", ["large_dir", "sample_dir", "awkward_dir"], indirect=True
)
def test_similar_case_curves_have_high_recall(spark, folder):
    sql = f"""
        WITH {REPORTS_CTE}
        SELECT location, date_trunc('week', date) AS week, sum(new_cases) AS cases
        FROM case_days GROUP BY ALL HAVING cases <> 0"""
    weekly = run_sql(folder, sql).to_pandas()
    curves = weekly.pivot_table("cases", "location", "week", fill_value=0)
    unit_vectors = curves.to_numpy() / np.linalg.norm(curves, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))

    result = queries.similar_case_curves(spark, folder).toPandas()
    sort_columns = ["location", "similarity", "neighbour"]
    result = result.sort_values(sort_columns, ascending=[True, False, True])
    query_idx, neighbour_idx = (
        curves.index.get_indexer(result[name]) for name in ("location", "neighbour")
    )
    assert result["place"].tolist() == [1, 2, 3, 4, 5] * len(curves)
    assert not result.duplicated(["location", "neighbour"]).any()
    np.testing.assert_allclose(
        result["similarity"], cosines[query_idx, neighbour_idx], atol=1e-12
    )
    assert (
        np.mean(result["similarity"] >= np.sort(cosines)[query_idx, -5] - 1e-9) > 0.95
    )


def best_kmeans_inertia(points, num_clusters):
    """Return the lowest inertia over random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(8)
    best_inertia = np.inf
    for _ in range(200):
        centres = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, sq_distances.min(axis=1).sum())
    return best_inertia


def test_peer_clusters_have_near_optimal_inertia(spark, folder, tmp_path):
    locations = run_sql(folder, f"WITH {REPORTS_CTE} SELECT * FROM places").to_pandas()
    features = locations.set_index("location")[list(PEER_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    model = StoredTable(spark, str(tmp_path))
    result = location_peer_clusters(
        read_table(spark, folder, "indicators"), model
    ).toPandas()
    result = result.set_index("location").loc[points.index]
    centres = points.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    assert centres.index.tolist() == [0, 1, 2, 3, 4]
    assigned_distances = distances[range(len(distances)), result["cluster"]]
    np.testing.assert_allclose(result["distance"], assigned_distances, atol=1e-9)
    assert np.mean(distances.argmin(axis=1) == result["cluster"]) >= 0.98
    assert (result["distance"] ** 2).sum() <= 1.15 * best_kmeans_inertia(
        points.to_numpy(), 5
    )

    stored = model.read().toPandas().set_index("feature")
    np.testing.assert_allclose(
        np.stack(stored["centres"]), centres[stored.index].T, atol=1e-9
    )
    np.testing.assert_allclose(stored["mean"], features[stored.index].mean())


@pytest.mark.parametrize(
    "ages", [[None], [30.1] * 3, [1, 2, 3], [1] * 60 + [2, 3, 4, 1000]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, ages):
    rows = [(str(n), age) for n, age in enumerate(ages)]
    indicators = table(spark, "indicators", "location median_age", rows)
    result = location_peer_clusters(
        indicators, StoredTable(spark, str(tmp_path))
    ).toPandas()
    assert len(result) == len(ages)
    assert set(result["cluster"]) == set(range(len(set(ages))))
    assert result["distance"].max() < 1e-9


def test_synthetic_control_recovers_injected_effect_and_no_placebo_effect(
    spark, monkeypatch
):
    days, event = np.arange(25 * 7), 14 * 7
    early, late = (40 + 30 * np.sin(days / 20 + phase) for phase in (0, 2))
    blend = 0.3 * early + 0.7 * late
    curves = {"Early": early, "Late": late, "Unlike": 300.0 + days}
    curves |= {
        "Placebo": blend,
        "First": blend,
        "Halved": blend / np.where(days >= event, 2, 1),
    }
    cases = [
        (name, day(t), curves[name][t], 100_000.0, "North")
        for name in curves
        for t in days
    ]
    cases += [("Aggregate", day(t), blend[t], 100_000.0, None) for t in days]
    coverage = [(name, day(0), 5.0) for name in [*curves, "Aggregate"]] + [
        ("First", day(3), 70.0)
    ]
    coverage += [(name, day(event), 70.0) for name in ("Halved", "Placebo", "No cases")]

    monkeypatch.setattr(synthetic_control, "_LOCATIONS_PER_TASK", 1)
    result = synthetic_control.synthetic_control_effect(
        table(spark, "vaccinations", COVERAGE_COLUMNS, coverage),
        table(
            spark, "indicators", "location date new_cases population continent", cases
        ),
    )
    effects = result.toPandas().set_index("location")
    counterfactual = blend[event + 7 : event + 63].sum()
    fitted = effects.loc[["Halved", "Placebo"]]
    assert (
        fitted[["donors", "weeks_before", "weeks_after"]].to_numpy().tolist()
        == [[3, 12, 8]] * 2
    )
    np.testing.assert_allclose(fitted["synthetic_cases"], counterfactual, rtol=0.01)
    np.testing.assert_allclose(
        fitted["effect_per_100k"] / counterfactual, [-0.5, 0], atol=0.01
    )
    unfitted = effects[effects["effect_per_100k"].isna()]
    assert unfitted["status"].to_dict() == {
        "First": "too_few_weeks",
        "No cases": "no_population",
    }


def test_synthetic_control_covers_every_location_that_reaches_the_threshold(
    spark, sample_dir
):
    sql = f"""
        WITH {REPORTS_CTE}
        SELECT location, min(date) AS event_date FROM dose_days
        WHERE people_vaccinated_per_hundred >= 70 GROUP BY location"""
    result = queries.synthetic_control_effect(spark, sample_dir).toArrow()
    assert_same_table(
        result.select(["location", "event_date"]), run_sql(sample_dir, sql)
    )
    assert result["effect_per_100k"].null_count < result.num_rows / 2


def test_synthetic_control_matches_direct_solve_for_donor_weights(spark, sample_dir):
    sql = f"""
        WITH {REPORTS_CTE}
        SELECT location, (date - DATE '2020-01-06') // 7 AS week, p.population,
               avg(new_cases) / p.population * 100000 AS rate, count(*) AS days,
               p.continent IS NOT NULL AS on_continent
        FROM case_days JOIN places p USING (location)
        SEMI JOIN (FROM dose_days WHERE people_vaccinated_per_hundred IS NOT NULL) USING (location)
        WHERE new_cases IS NOT NULL AND p.population > 0 GROUP BY location, week, 3, 6"""
    weekly = run_sql(sample_dir, sql).to_pandas()
    rates, days = (
        weekly.pivot_table(name, "location", "week") for name in ("rate", "days")
    )
    locations = weekly.groupby("location").first()
    results = queries.synthetic_control_effect(spark, sample_dir).collect()
    event_weeks = {
        row.location: (row.event_date - date(2020, 1, 6)).days // 7 for row in results
    }
    estimated = [row for row in results if row.status == "estimated"]
    assert len(estimated) > 30
    for row in estimated:
        week = event_weeks[row.location]
        window = rates.loc[:, week - 12 : week + 8]
        treated, donors = (
            window.loc[row.location].dropna(),
            window[locations["on_continent"]].dropna(),
        )
        donors = donors[
            [event_weeks.get(name, np.inf) > week + 8 for name in donors.index]
        ]
        pre = treated.loc[: week - 1]
        post = treated.loc[week + 1 :]
        donors_pre = donors[pre.index].to_numpy()
        ones = np.ones((len(donors), 1))
        ridge = (
            len(pre) * (synthetic_control.NOISE * (1 + np.sqrt(np.mean(pre**2)))) ** 2
        )
        system = np.block(
            [
                [donors_pre @ donors_pre.T + ridge * np.eye(len(donors)), ones],
                [ones.T, 0],
            ]
        )
        weights = np.linalg.solve(system, np.r_[donors_pre @ pre, 1])[:-1]
        exposure = (
            days.loc[row.location, post.index]
            * locations["population"][row.location]
            / 1e5
        )
        expected = (
            len(donors),
            1 / (weights @ weights),
            weights @ donors[post.index] @ exposure,
        )
        assert (row.donors, row.effective_donors, row.synthetic_cases) == pytest.approx(
            expected
        )


def test_forecaster_is_robust_to_outlier_in_small_training_set(spark, tmp_path):
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "actual"))
    rows = [
        (100.0, *[0.0] * (len(FEATURES) - 1), actual) for actual in [500.0] * 40 + [1e6]
    ]
    forecaster = RateForecaster(spark, str(tmp_path))
    train_df = create_small_dataframe(spark, rows, schema)
    forecaster.train(train_df.coalesce(1))
    assert forecaster.model.read().first().coefficients[0] == pytest.approx(5, abs=0.05)


def test_imputation_model_raises_when_em_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(normal_model, "_MAX_EM_STEPS", 1)
    rows = [([3.0, None], [1.0]), ([1.0, 2.0], [1.0])]
    schema = "values array<double>, weights array<double>"
    with pytest.raises(ConvergenceError):
        normal_model.fit_models(create_small_dataframe(spark, rows, schema), 2)
