"""Tests that segmented operators match a sequential computation regardless of segmentation."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.operators.hot_keys import HOT_ROWS_SETTING
from epipanel.operators.latest import last_known, get_latest_rows, upsert_latest
from epipanel.operators.ranks import mean_rank, median_of_ranked, rank_values
from epipanel.operators.series import UNSEGMENTED, Series
from epipanel.session import create_small_dataframe
from tests.support import (
    assert_rows,
    day,
    inject_transient_failure,
    collect_row_counts,
    settings,
)

SCHEMA = "key string, date date, id bigint, value double"
ORDER = ["date", "id"]


def make_skewed_rows(seed, size=600):
    """Generate rows with mostly null values; about half share a key, and half of those a date."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None, None, "a", "b", "c"]
    dates = [day(3)] * 10 + [None, *map(day, range(9))]
    ids = rng.sample(range(-(2**61), 2**61), size)
    return [
        (
            rng.choice(keys),
            rng.choice(dates),
            i,
            float(n) if rng.random() < 0.1 else None,
        )
        for n, i in enumerate(ids)
    ]


def group_into_series(rows):
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or day(0), row[2])):
        series[row[0] or row[2]].append(row)
    return series.values()


def filled(rows):
    return [
        (*row[:3], value)
        for series in group_into_series(rows)
        for row, value in zip(
            series,
            accumulate((r[3] for r in series), lambda acc, x: acc if x is None else x),
        )
    ]


def forward_fill(df, sort=False):
    return Series.of(df, ["key"], ORDER, sort=sort).forward_fill(["value"]).rows()


@pytest.mark.parametrize("seed", range(3))
def test_forward_fill(spark, either_size, seed):
    rows = make_skewed_rows(seed)
    df = create_small_dataframe(spark, rows, SCHEMA).repartition(seed + 1)
    assert_rows(forward_fill(df), filled(rows))


def test_sorted_forward_fill_is_globally_ordered(spark, either_size):
    rows = make_skewed_rows(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_small_dataframe(spark, rows, SCHEMA)
        result = forward_fill(df, sort=True)
        actual = [tuple(row) for row in result.collect()]
    assert actual == sorted(
        filled(rows), key=lambda r: (r[0] or "~", r[1] or day(99), r[2])
    )


@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.floats(-9, 9)))
)
def test_forward_fill_is_idempotent(spark, pairs):
    rows = [(key, day(n % 3), n, value) for n, (key, value) in enumerate(pairs)]
    with settings(spark, {HOT_ROWS_SETTING: "2"}):
        refilled_df = forward_fill(create_small_dataframe(spark, filled(rows), SCHEMA))
        assert_rows(refilled_df, filled(rows))


@pytest.mark.parametrize("offset", [1, 14, 100, 1000])
def test_lead_crosses_segment_boundaries(spark, either_size, offset):
    rows = [
        (*row[:3], None if n % 5 == 0 else float(n))
        for n, row in enumerate(make_skewed_rows(5))
    ]
    expected = [
        (*row, series[n + offset][3] if n + offset < len(series) else None)
        for series in group_into_series(rows)
        for n, row in enumerate(series)
    ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    assert_rows(
        Series.of(df, ["key"], ORDER).lead("value", offset, "ahead").rows(), expected
    )


def test_lead_after_forward_fill_uses_filled_values(spark, either_size):
    rows = make_skewed_rows(7)
    expected = [
        (*row, next_row and next_row[3])
        for series in group_into_series(filled(rows))
        for row, next_row in zip(series, [*series[1:], None], strict=True)
    ]
    series = Series.of(create_small_dataframe(spark, rows, SCHEMA), ["key"], ORDER)
    assert_rows(
        series.forward_fill(["value"]).lead("value", 1, "next").rows(), expected
    )


def test_running_total_global_and_per_key(spark, either_size):
    df = spark.range(900).select("id", F.least(F.col("id") % 9, F.lit(2)).alias("key"))
    global_totals_df = Series.of(df, [], ["id"]).running_total("id", "total").rows()
    assert_rows(
        global_totals_df, [(n, n * (n + 1) // 2) for n in range(900)], "id", "total"
    )

    ids_by_key = [[n for n in range(900) if min(n % 9, 2) == key] for key in range(3)]
    expected = [
        (n, row_number) for ids in ids_by_key for row_number, n in enumerate(ids, 1)
    ]
    numbered_df = Series.of(df, ["key"], ["id"]).running_total(F.lit(1), "place").rows()
    assert_rows(numbered_df, expected, "id", "place")


def test_hot_key_on_single_date_is_split_into_balanced_segments(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(600_000).withColumns({"key": key, "date": F.lit(day(0))})
    segmented_df = Series.of(df, ["key"], ORDER).with_segment("part").rows()
    sizes = dict(segmented_df.groupBy("part").count().collect())
    assert sizes.pop(UNSEGMENTED) == 400_000
    assert max(sizes.values()) < 200_000 / 10


def test_hot_key_with_uniform_dates_is_segmented_by_day(spark, as_if_huge):
    dates = [None, *map(day, range(0, 60, 2))]
    rows = [("hot", dates[n % 31], n, None if n % 7 else float(n)) for n in range(310)]
    rows += [("cold", dates[n], 400 + n, 1.0) for n in range(5)]
    series = Series.of(create_small_dataframe(spark, rows, SCHEMA), ["key"], ORDER)
    segments = [(key, date, (date or day(59)) - day(0)) for key, date, *_ in rows]
    segments = [
        (key, date, delta.days if key == "hot" else UNSEGMENTED)
        for key, date, delta in segments
    ]
    assert_rows(series.with_segment("part").rows(), segments, "key", "date", "part")

    expected = [
        (*row, sorted_rows[n + 14][3] if n + 14 < len(sorted_rows) else None)
        for sorted_rows in group_into_series(filled(rows))
        for n, row in enumerate(sorted_rows)
    ]
    assert_rows(
        series.forward_fill(["value"]).lead("value", 14, "ahead").rows(), expected
    )


def test_segmentation_preserves_order_of_unsampled_dates(spark):
    dates = [
        day(-500),
        day(-300),
        day(700),
        day(900),
        None,
        *(day(n % 50) for n in range(20_000)),
    ]
    rows = [
        ("hot", date, n, None if n % 997 > 2 else float(n))
        for n, date in enumerate(dates)
    ]
    with settings(spark, {HOT_ROWS_SETTING: "15000"}):
        series = Series.of(create_small_dataframe(spark, rows, SCHEMA), ["key"], ORDER)
    assert len(
        collect_row_counts(series.with_segment("part").rows(), "date", "part")
    ) == len(set(dates))
    assert_rows(series.forward_fill(["value"]).rows(), filled(rows))


def test_retried_tasks_do_not_change_the_result(spark, as_if_huge):
    rows = make_skewed_rows(6)
    df = inject_transient_failure(create_small_dataframe(spark, rows, SCHEMA))
    assert_rows(inject_transient_failure(forward_fill(df)), filled(rows))


@pytest.mark.parametrize(
    ("values", "median"),
    [([5], 5), ([1, 2], 1.5), ([1, 1, 9], 1), ([0] * 50 + [*range(1, 51)], 0.5)],
)
def test_median_and_tied_ranks(spark, either_size, values, median):
    df = create_small_dataframe(
        spark, [("g", float(value)) for value in values], "key string, x double"
    )
    ranked_df = rank_values(df, ["key"], "x").withColumn("size", F.lit(len(values)))
    assert ranked_df.agg(median_of_ranked("x", "size")).first()[0] == median
    ranks = {(x, values.index(x) + (values.count(x) + 1) / 2) for x in values}
    assert_rows(ranked_df.select("x", mean_rank()), ranks)


def test_get_latest_rows_keeps_nulls_and_last_known_ignores_them(spark):
    rows = [
        ("a", 1, "old", 1.0),
        ("a", 3, None, None),
        ("a", 2, "new", None),
        ("b", 4, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, id bigint, text string, x double"
    )
    assert_rows(
        get_latest_rows(df, ["key"], "id"), [("a", 3, None, None), ("b", 4, None, None)]
    )
    assert_rows(last_known(df, ["key"], "id"), [("a", "new", 1.0), ("b", None, None)])


def test_upsert_matches_full_recompute(spark):
    schema = "key string, id bigint, x double"
    base = create_small_dataframe(
        spark, [("kept", 5, 1.0), ("newer", 5, 2.0), ("older", 5, 3.0)], schema
    )
    changes = create_small_dataframe(
        spark, [("newer", 6, None), ("older", 4, 0.0), ("added", 1, 9.0)], schema
    )
    merged = upsert_latest(base, changes, ["key"], "id")
    assert collect_row_counts(merged) == collect_row_counts(
        get_latest_rows(base.union(changes), ["key"], "id")
    )
