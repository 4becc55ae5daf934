"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from epipanel.operators.joins import lookup_join, salted_join
from epipanel.operators.keys import find_key_violations, orphan_rows
from epipanel.session import create_small_dataframe
from tests.support import (
    assert_rows,
    inject_transient_failure,
    physical_plan,
    collect_row_counts,
    settings,
)

SHUFFLED_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_join_input(spark, id_column, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    random.Random(id_column).shuffle(keys)
    rows = [(key, n) for n, key in enumerate(keys)]
    return create_small_dataframe(spark, rows, f"key string, {id_column} bigint")


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_unsalted_join(spark, either_size, how):
    shared = {"both": 20, "cold": 2, None: 40}
    left = make_join_input(
        spark, "a", shared | {"left": 90, "right": 2, "left only": 30, "cold left": 1}
    )
    right = make_join_input(
        spark, "b", shared | {"left": 2, "right": 90, "right only": 30, "cold right": 1}
    )
    joined = salted_join(
        inject_transient_failure(left), right, ["key"], how, left_id="a", right_id="b"
    )
    assert collect_row_counts(joined) == collect_row_counts(
        left.join(right, "key", how)
    )


def test_lookup_join_matches_left_join(spark, either_size):
    df = make_join_input(spark, "a", {"hot": 90, "unknown": 40, None: 40, "cold": 1})
    lookup = make_join_input(spark, "b", {"hot": 1, "cold": 1, "unused": 1, None: 1})
    joined = lookup_join(df, lookup, ["key"], "a")
    assert collect_row_counts(joined) == collect_row_counts(
        df.join(lookup, "key", "left")
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast"), [("1MB", True), ("64k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, threshold, broadcast):
    df = spark.range(1_000_000).withColumn("key", F.col("id") % 100)
    lookup = df.groupBy("key").agg(
        F.array(F.lpad(F.max("id"), 1000, "0")).alias("text")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = physical_plan(lookup_join(df, lookup, ["key"], "id"))
    assert ("BroadcastHashJoin" in plan) == broadcast


@pytest.mark.parametrize(
    ("hot_key", "hot_side"), [(0, "left"), (0, "right"), (None, "left")]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key, hot_side):
    key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key))
        .otherwise(F.col("id") % 1000)
        .alias("key")
    )
    dfs = [spark.range(900_000).select(key, "id"), spark.range(1000).select("id", "id")]
    left, right = dfs if hot_side == "left" else reversed(dfs)
    left = left.toDF("key", "a")
    right = right.toDF("key", "b")
    with settings(spark, SHUFFLED_JOINS):
        assert max_partition_share(left.join(right, "key", "left")) > 1 / 3
        salted = salted_join(left, right, ["key"], "left", left_id="a", right_id="b")
        assert max_partition_share(salted) < 0.2


def test_key_checks_detect_duplicate_null_and_orphan_keys(spark, either_size):
    df = make_join_input(spark, "id", {"twice": 2, "once": 1, None: 1, "orphan": 20})
    expected = [
        ("twice", "repeated_key", 2),
        (None, "null_key", 1),
        ("orphan", "repeated_key", 20),
    ]
    assert_rows(find_key_violations(df, ["key"]), expected)
    parent_df = make_join_input(spark, "other", {"twice": 1, "once": 1})
    assert_rows(orphan_rows(df, parent_df, "key", "id"), [("orphan",)] * 20, "key")
