"""Boundary and edge-case tests for column expressions."""

import csv
import io
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.functions import coverage, csv_text, dates, numbers
from epipanel.functions.coverage import HIGH, LOW, MEDIUM
from epipanel.session import create_small_dataframe
from tests.support import day, utc_timestamp


def apply(spark, func, dtype, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {dtype}")
    return [result for (result,) in df.select(func("x")).collect()]


def assert_function_results(spark, func, dtype, cases):
    assert apply(spark, func, dtype, [value for value, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_level_lower_bounds_are_inclusive(spark):
    known = [
        (-1, LOW),
        (39.99, LOW),
        (40, MEDIUM),
        (69.99, MEDIUM),
        (70, HIGH),
        (105, HIGH),
    ]
    unknown = [None, math.nan, math.inf]
    assert_function_results(
        spark, coverage.vaccination_level, "double", known + [(x, LOW) for x in unknown]
    )
    assert_function_results(
        spark, coverage.known_level, "double", known + [(x, None) for x in unknown]
    )
    assert "\N{EN DASH}" in MEDIUM


def test_rate_is_null_for_zero_or_null_population(spark):
    cases = [(0.0, None), (None, None), (2000.0, 250.0)]
    assert_function_results(
        spark,
        lambda population: numbers.per_100k(F.lit(5.0), population),
        "double",
        cases,
    )


def test_to_bigint_rounds_to_nearest_integer_or_returns_null(spark):
    cases = [
        (2.5, 3),
        (-2.5, -3),
        (2.7, 3),
        (0.49999999999999994, 0),
        (-(2.0**63), -(2**63)),
    ]
    cases += [(value, None) for value in (2.0**63, math.nan, -math.inf, None)]
    assert_function_results(spark, numbers.to_bigint, "double", cases)


def test_unvaccinated_count_is_null_on_bigint_overflow(spark):
    cases = [(7, -2), (-(2**63), None)]
    assert_function_results(
        spark,
        lambda vaccinated: coverage.unvaccinated_count(F.lit(5), vaccinated),
        "bigint",
        cases,
    )


def test_median_of_a_sorted_array(spark):
    cases = [([1.0], 1.0), ([1.0, 4.0], 2.5), ([1.0, 2.0, 9.0], 2.0), ([], None)]
    assert_function_results(spark, numbers.sorted_median, "array<double>", cases)


def test_hash_based_samples_have_expected_mean_and_covariance(spark):
    weight = numbers.poisson_weight(numbers.hashed_uniform("id"))
    samples = np.array(
        spark.range(50_000).select(weight, numbers.hashed_normal("id")).collect()
    )
    np.testing.assert_allclose(samples.mean(axis=0), [1, 0], atol=0.02)
    np.testing.assert_allclose(np.cov(samples.T), np.eye(2), atol=0.03)


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = [
        ("12", 12.0),
        ("12.0", 12.0),
        ("1.2E+01", 12.0),
        ("-.5", -0.5),
        ("+3.", 3.0),
    ]
    invalid = [
        "",
        " 7",
        "7\n",
        "1,204",
        "12d",
        "0x10",
        "1e999",
        "NaN",
        "Infinity",
        "١٢",
        ".",
        None,
    ]
    assert_function_results(
        spark,
        csv_text.parse_number,
        "string",
        cases + [(text, None) for text in invalid],
    )


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2021-2-3",
        "2021-02-03 ",
        "2021-02-03T00",
        "2021",
        "0000-01-01",
        None,
    ]
    cases = [("2020-02-29", date(2020, 2, 29)), *((text, None) for text in invalid)]
    assert_function_results(spark, csv_text.parse_iso_date, "string", cases)


def test_malformed_date_raises_and_missing_date_is_null(spark):
    def parse_date(name):
        return csv_text.parse_cell(name, "date", csv_text.ParseOptions(["dd/MM/yyyy"]))

    assert_function_results(
        spark,
        parse_date,
        "string",
        [("01/02/2021", date(2021, 2, 1)), ("NA", None), (None, None)],
    )
    with pytest.raises(Exception, match="not a dd/MM/yyyy date: soon"):
        apply(spark, parse_date, "string", ["soon"])


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed = ['"open', 'in"side', '"closed"early', 'a, "padded"', '"""']
    assert_function_results(
        spark, csv_text.split_fields, "string", [(line, None) for line in malformed]
    )


def fields_of(name):
    return F.transform(csv_text.split_fields(name), csv_text.field_text)


@given(st.lists(st.lists(st.text('a,"\\ é𝔘'), min_size=1), min_size=1, max_size=30))
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, fields_of, "string", buffer.getvalue().splitlines()) == records


def test_very_long_lines_do_not_overflow_the_stack(spark):
    line = ",".join(['"' + '""x' * 50_000 + '"'] + ['"y"'] * 50_000)
    assert apply(spark, fields_of, "string", [line]) == [
        ['"x' * 50_000] + ["y"] * 50_000
    ]


def test_weeks_run_from_monday_to_sunday(spark):
    assert_function_results(
        spark,
        dates.week_start,
        "date",
        [(day(0), day(0)), (day(6), day(0)), (day(7), day(7))],
    )
    weeks = [(date(1969, 12, 28), -1), (date(1969, 12, 29), 0), (date(1970, 1, 5), 1)]
    assert_function_results(spark, dates.week_number, "date", weeks)


def test_date_boundary_is_midnight_utc(spark):
    assert_function_results(
        spark,
        dates.utc_date,
        "timestamp",
        [(utc_timestamp(1), day(1)), (utc_timestamp(0.99999), day(0))],
    )
