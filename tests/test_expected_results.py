"""Tests that every query expressible in plain SQL matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module

import pytest

from epipanel.catalog import PACKAGES, get_module_queries
from tests.support import assert_same_table, physical_plan, run_sql, stored_frames

QUERIES = {
    name: get_module_queries(import_module(f"epipanel.{name}.queries"))
    for name in PACKAGES
}
PACKAGE_BY_QUERY = {
    name: package for package, queries in QUERIES.items() for name in queries
}

# Approximation, model-fitting and search queries are tested separately against brute-force
# results or known ground truth.
QUERIES_WITHOUT_SQL = {
    "approx_rate_quantiles",
    "approx_reporting_locations",
    "bootstrap_rate_difference",
    "unmatched_name_suggestions",
    *QUERIES["models"],
}


@cache
def package_runs(spark, package, data_dir):
    """Run a package's queries concurrently, since planning time dominates on small tables."""

    def run_query(query):
        df = query(spark, data_dir)
        return df, df.toArrow()

    with stored_frames(spark) as captured, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES[package].items()
        }, captured


def assert_scalable_plan(df):
    """Assert that the physical plan avoids operators that scale poorly, and return it.

    Rejects Cartesian products, nested loop joins, row-at-a-time Python UDFs and
    single-partition windows.
    """
    plan = physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    return plan


def run_and_validate_query(spark, name, data_dir):
    df, result_table = package_runs(spark, PACKAGE_BY_QUERY[name], data_dir)[0][
        name
    ].result()
    if result_table.num_rows:
        plan = assert_scalable_plan(df)
        assert name in QUERIES_WITHOUT_SQL or not re.search(
            "EvalPython|InPandas|InArrow", plan
        )
    return result_table


@pytest.mark.parametrize(
    "name", [name for name in PACKAGE_BY_QUERY if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    statement = getattr(
        import_module(f"epipanel.{PACKAGE_BY_QUERY[name]}.expected_sql"), name.upper()
    )
    assert_same_table(
        run_and_validate_query(spark, name, data_dir), run_sql(data_dir, statement)
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_schema_does_not_depend_on_the_data(
    spark, awkward_dir, empty_dir, as_if_huge, name
):
    populated, empty = (
        run_and_validate_query(spark, name, folder)
        for folder in (awkward_dir, empty_dir)
    )
    assert populated.num_rows > 0
    assert (populated.schema.names, populated.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )


@pytest.mark.parametrize(
    "package", ["plans", "warehouse", "quality", "analysis", "maintenance"]
)
def test_materialized_dataframes_have_scalable_plans(spark, sample_dir, package):
    _, captured = package_runs(spark, package, sample_dir)
    assert [assert_scalable_plan(df) for dfs in captured.values() for df in dfs]
