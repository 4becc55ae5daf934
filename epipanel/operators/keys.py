"""Primary and foreign key checks, which Spark's own tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import lookup_join
from epipanel.operators.projection import all_not_null


def find_key_violations(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys that contain nulls or are duplicated, with ``problem`` and ``row_count``."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"), *aggregates)
    problem = F.when(~all_not_null(key), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    agg_cols = key_counts.columns[len(key) :]
    return key_counts.select(*key, problem.alias("problem"), *agg_cols).dropna(
        subset="problem"
    )


def mark_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Add an ``orphan`` flag for rows whose non-null ``key`` is missing from ``parent_df``.

    Joins against the unmatched keys rather than the matched ones, since there are usually few.
    """
    unmatched_keys = (
        df.select(key).dropna().distinct().join(parent_df, key, "left_anti")
    )
    flagged_df = lookup_join(
        df, unmatched_keys.withColumn("orphan", F.lit(True)), [key], row_id
    )
    return flagged_df.withColumn("orphan", F.col("orphan").isNotNull())


def orphan_rows(
    df: DataFrame, parent_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the rows whose non-null ``key`` is missing from ``parent_df``."""
    return mark_orphans(df, parent_df, key, row_id).filter("orphan").select(*df.columns)
