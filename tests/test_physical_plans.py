"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from epipanel.catalog import get_all_queries
from epipanel.panel import observations
from epipanel.plans import stages
from epipanel.sources.inputs import read_reports
from tests.support import physical_plan, settings, stored_frames


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins so queries are planned as if all inputs were large."""
    verbose_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **verbose_conf}
    ):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_observations_prune_columns_and_aggregate_before_shuffles(spark, sample_dir):
    plan = physical_plan(observations(*read_reports(spark, sample_dir)))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        4,
        4,
        3,
    ]
    assert plan.count("PushedFilters: [IsNotNull(location)") == 3
    assert plan.count("partial_max_by") == 3
    assert count_shuffles(plan) == 4


def test_cleaning_and_sorting_share_one_shuffle(spark, sample_dir):
    vaccinations, _ = read_reports(spark, sample_dir)
    plan = physical_plan(stages.clean_series(vaccinations, sort=True))
    assert (count_shuffles(plan), plan.count("Window ")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "reporting_gaps",
        "new_vs_total_cases",
        "coverage_level_spells",
        "dense_daily_panel",
    ],
)
def test_series_windows_and_aggregations_share_a_shuffle(spark, sample_dir, name):
    assert (
        count_shuffles(physical_plan(get_all_queries()[name](spark, sample_dir))) == 2
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(get_all_queries()["top_weekly_incidence"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("name", ["load_flat_table"])
def test_unskewed_tables_are_built_in_one_pass(spark, sample_dir, name):
    with stored_frames(spark) as stored:
        row_count = get_all_queries()[name](spark, sample_dir).count()
    assert all(df.count() < row_count / 50 for df in stored["checkpointed"])
    assert sum("lead(" in physical_plan(df) for df in stored["written"]) == 1


def test_star_schema_writes_do_not_rescan_sources(spark, sample_dir):
    with stored_frames(spark) as stored:
        get_all_queries()["publish_star_schema"](spark, sample_dir)
    assert len(stored["written"]) == 15
    assert not any(".parquet]" in physical_plan(df) for df in stored["written"])
