"""Test that quality checks and reports detect patterns injected into simple synthetic series."""

import math

import numpy as np

from epipanel.analysis.association import (
    match_location_pairs,
    estimate_staggered_adoption_effect,
)
from epipanel.functions.coverage import HIGH, LOW
from epipanel.quality import reconciliation, series
from epipanel.reports import locations
from epipanel.session import create_small_dataframe
from tests.support import assert_rows, day, table


def cases(spark, counts):
    rows = [("A", day(n), count) for n, count in enumerate(counts)]
    return table(spark, "indicators", "location date new_cases", rows)


def test_staggered_adoption_effect_controls_for_common_time_trend(spark):
    event_weeks = {
        "Early": 10,
        "Late": 13,
        "Never": 99,
        "Stopped": 15,
        "Total": 5,
        "Already": 5,
    }
    continents = dict.fromkeys(event_weeks, "North") | {"Total": None}
    reports = [
        (
            name,
            continents[name],
            day(7 * week),
            1e5,
            5.0 * event + week**2 - 30 * (week >= event),
        )
        for name, event in event_weeks.items()
        for week in range(25)
    ]
    # Three locations could bias the estimate: "Stopped" stops reporting before its event, "Total"
    # is an aggregate, and "Already" only starts reporting after its event.
    coverage = [(name, day(0), 5.0) for name in event_weeks if name != "Already"]
    coverage += [
        ("Early", day(70), 70.0),
        ("Late", day(97), 80.0),
        ("Never", day(174), 69.0),
    ]
    coverage += [
        ("Stopped", day(104), 60.0),
        ("Total", day(70), 70.0),
        ("Already", day(70), 75.0),
    ]
    effects = estimate_staggered_adoption_effect(
        table(
            spark,
            "vaccinations",
            "location date people_vaccinated_per_hundred",
            coverage,
        ),
        table(
            spark, "indicators", "location continent date population new_cases", reports
        ),
    )
    weekly_effects = effects.orderBy("relative_week").toPandas()
    assert weekly_effects["locations"].tolist() == [2] * 17
    np.testing.assert_allclose(weekly_effects["effect"], [0] * 8 + [-30] * 9, atol=1e-9)


def collect_spread_cases(spark, counts):
    result = locations.spread_batched_cases(cases(spark, counts)).orderBy("date")
    return [row.spread_cases for row in result.collect()]


def test_spreads_weekly_batches_regardless_of_size_or_nulls(spark):
    weeks = [
        [0] * 6 + [70],
        [0] * 6 + [7],
        [0, None] * 3 + [14],
        [0] * 7,
        [None] * 6 + [21],
    ]
    counts = [0, 0, 9, *(count for week in weeks for count in week), 0, -5]
    daily = [rate for rate in (10, 1, 2, 0, 3) for _ in range(7)]
    assert collect_spread_cases(spark, [None] * 4 + counts) == [3, 3, 3, *daily, 0, -5]


def test_spreads_weekend_batches_and_preserves_true_zeros(spark):
    assert (
        collect_spread_cases(spark, [1, 1, 1, 1, 1] + [0, 0, 3, 1, 1, 1, 1] * 5)
        == [1] * 40
    )
    sporadic = [0, 0, 3, 0, 0, 0, 0, 0, 0, 0, 80, 0, 0, 0, 1]
    assert collect_spread_cases(spark, sporadic) == sporadic


def test_control_matching_breaks_floating_point_distance_ties_by_name(
    spark, either_size
):
    rows = [("High", 0.9, HIGH), ("A", 0.1, LOW), ("B", math.nextafter(0.1, 1), LOW)]
    schema = "location string, index double, vaccination_level string, continent string, date date"
    df = create_small_dataframe(
        spark, [(*row, "North", day(0)) for row in rows], schema
    )
    pairs = match_location_pairs(df.selectExpr("*", "1d AS outcome"), "index")
    assert_rows(pairs, [("High", "A")], "location", "control")


def test_date_gaps_lengthen_look_ahead_and_duplicates_shorten_it(spark):
    doses = table(
        spark, "vaccinations", "location date", [("A", day(n)) for n in (0, 1, 1, 9)]
    )
    drift = reconciliation.look_ahead_drift(doses, cases(spark, []), horizon=2)
    assert_rows(drift, [(1, 1, 1), (8, 1, 1), (None, 2, 1)])


def test_flags_backlog_spike_and_negative_correction_as_outliers(spark):
    counts = [10, 12, 8, 500, 10, 12, 8, -40, 10]
    outliers = series.case_spike_outliers(cases(spark, counts))
    assert_rows(outliers, [(day(3), 245), (day(7), -25)], "date", "score")


def test_reporting_gaps_are_classified_and_filled(spark):
    reports = [
        ("A", day(n), count) for n, count in [(0, None), (1, 10), (3, None), (5, 50)]
    ]
    reports += [("A", day(6), None), ("B", day(0), None)]
    doses = table(spark, "vaccinations", "location date people_vaccinated", reports)
    gaps = [("leading", 1, 0), ("inner", 3, 2), ("trailing", 1, 0), ("never", 1, 0)]
    assert_rows(series.reporting_gaps(doses), gaps, "kind", "days", "absent_days")

    panel = locations.dense_daily_panel(doses).where("location = 'A'")
    forward_filled = [None, 10, 10, 10, 10, 50, 50]
    interpolated = [None, 10, 20, 30, 40, 50, None]
    expected = zip(map(day, range(7)), forward_filled, interpolated, strict=True)
    assert_rows(panel, expected, "date", "carried", "interpolated")
