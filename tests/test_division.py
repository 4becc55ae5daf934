"""Tests that partition count scales with row count and skew handling applies only to hot keys."""

import re
from unittest import mock

from pyspark.sql import functions as F

from epipanel.operators import joins
from epipanel.operators.division import PartitionPlan
from epipanel.operators.hot_keys import HOT_ROWS_SETTING
from epipanel.operators.latest import get_latest_rows_high_cardinality, get_latest_rows
from epipanel.plans import stages
from epipanel.quality.series import new_vs_total_cases
from epipanel.reports.locations import spread_batched_cases
from epipanel.session import TASK_ROWS_SETTING, create_small_dataframe
from epipanel.warehouse.loader import verify_keys
from epipanel.warehouse.rows import classify_daily_reports
from epipanel.warehouse.schema import CASE_FACTS
from tests.support import (
    assert_rows,
    day,
    physical_plan,
    collect_row_counts,
    settings,
    stored_frames,
    table,
)

# These settings sample every row and split a table of 40 locations x 20 days into 40 tasks.
SMALL_TASKS = {
    HOT_ROWS_SETTING: "100",
    TASK_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
DAYS = [(f"L{n}", day(d), d) for n in range(40) for d in range(20)]


def indicators(spark):
    rows = [
        (location, location, date, 1.0, 3.0 * d, 1000.0) for location, date, d in DAYS
    ]
    columns = "location iso_code date new_cases total_cases population"
    return table(spark, "indicators", columns, rows)


def get_shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(r"\bExchange .* (\d+)\), [A-Z]", physical_plan(df))
    ]


def test_latest_rows_match_baseline_with_hot_and_non_hot_keys(spark):
    keys = [*["busy"] * 150, *[None] * 150, *(str(n // 2) for n in range(100))]
    rows = [(key, n, None if n % 3 else float(n)) for n, key in enumerate(keys)]
    df = create_small_dataframe(spark, rows, "key string, id int, value double")
    count = F.count("*")
    with settings(spark, SMALL_TASKS):
        partition_plan = PartitionPlan.of(df, ["key"])
    assert partition_plan.ordinary(df).count() == 100
    expected = collect_row_counts(
        get_latest_rows(df, ["key"], "id", count.alias("rows"))
    )
    assert (
        collect_row_counts(
            get_latest_rows_high_cardinality(
                df, partition_plan, "id", count.alias("rows")
            )
        )
        == expected
    )


def test_spread_batched_cases_scales_shuffle_partitions(spark):
    with settings(spark, SMALL_TASKS):
        result = spread_batched_cases(indicators(spark))
        assert min(get_shuffle_partition_counts(result)) >= 40
        assert_rows(result, [(1.0, 1)] * len(DAYS), "spread_cases", "batch_days")


def test_new_vs_total_cases_scales_shuffle_partitions(spark):
    with settings(spark, SMALL_TASKS):
        result = new_vs_total_cases(indicators(spark))
        assert min(get_shuffle_partition_counts(result)) >= 40
        assert_rows(result, [(2.0,)] * 40 * 19, "discrepancy")


def make_skewed_reports(spark):
    rows = [(location, date, 5.0) for location, date, _ in DAYS + DAYS[:20] * 9]
    return table(spark, "vaccinations", "location date people_vaccinated", rows)


def assert_only_hot_rows_are_stored(spark, build_df):
    expected = collect_row_counts(build_df())
    with settings(spark, SMALL_TASKS | {TASK_ROWS_SETTING: "500"}), stored_frames(
        spark
    ) as captured:
        assert collect_row_counts(build_df()) == expected
        assert max(df.count() for df in captured["checkpointed"]) == 200


def test_one_shot_table_checkpoints_only_hot_location(spark):
    reports = make_skewed_reports(spark), indicators(spark)
    assert_only_hot_rows_are_stored(
        spark, lambda: stages.build_one_shot_table(*reports)
    )


def test_staged_table_checkpoints_only_hot_location(spark):
    cases = indicators(spark)
    enriched = stages.attach_population(
        stages.clean_series(make_skewed_reports(spark)), cases
    )
    assert_only_hot_rows_are_stored(spark, lambda: stages.staged_table(enriched, cases))


def test_classify_daily_reports_scales_shuffle_partitions(spark):
    with settings(spark, SMALL_TASKS), stored_frames(spark) as captured:
        assert classify_daily_reports(indicators(spark), [CASE_FACTS]).audit[
            "loaded_rows"
        ] == len(DAYS)
        assert (
            min(
                count
                for df in captured["checkpointed"]
                for count in get_shuffle_partition_counts(df)
            )
            >= 40
        )


def test_combine_cases_keeps_each_location_in_one_partition(spark):
    entries = indicators(spark).withColumnRenamed("row_id", "line_id")
    with settings(
        spark, SMALL_TASKS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        combined = stages.combine_cases(entries, entries)
        assert len(get_shuffle_partition_counts(combined)) == 2
        row_counts = collect_row_counts(
            combined.select("location", F.spark_partition_id())
        )
    assert list(row_counts.values()) == [20] * 40


def test_large_population_lookup_does_not_recompute_one_shot_join(spark):
    reports = make_skewed_reports(spark), indicators(spark)
    expected = collect_row_counts(stages.build_one_shot_table(*reports))
    patcher = mock.patch.object(joins, "sample_keys", wraps=joins.sample_keys)
    with settings(spark, SMALL_TASKS), patcher as sample_spy:
        result = stages.build_one_shot_table(*reports)
        assert "_salt" in physical_plan(result)
        assert collect_row_counts(result) == expected
        assert not any(
            "Join" in physical_plan(call.args[0]) for call in sample_spy.call_args_list
        )


def test_verify_keys_scales_shuffle_partitions(spark):
    facts = indicators(spark)
    patcher = mock.patch.object(
        type(facts), "first", autospec=True, side_effect=type(facts).first
    )
    with settings(spark, SMALL_TASKS), patcher as first_spy:
        assert verify_keys(facts, CASE_FACTS, None) == len(DAYS)
    assert min(get_shuffle_partition_counts(*first_spy.call_args.args)) >= 40
