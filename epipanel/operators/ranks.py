"""Exact ranks and medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.series import Series
from epipanel.session import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Rank the distinct values in each group, returning one row per group and value.

    ``ties`` counts the rows with that value and ``below`` the rows with a lower one. Any extra
    ``aggregates`` are computed over the rows with that value.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"), *aggregates)
    )
    ranked = (
        Series.of(value_counts, keys, [value_col]).running_total("ties", "below").rows()
    )
    return ranked.withColumn("below", F.col("below") - F.col("ties"))


def mean_rank() -> Column:
    """Return the 1-based average rank of the tied values in a :func:`rank_values` row."""
    return F.col("below") + (F.col("ties") + 1) / 2


def median_of_ranked(value_col: str, group_size_col: str) -> Column:
    """Aggregate :func:`rank_values` rows to the median, averaging the one or two middle values."""
    midpoint = F.col(group_size_col) / 2
    spans_midpoint = midpoint.between(F.col("below"), F.col("below") + F.col("ties"))
    return F.avg(F.when(spans_midpoint, F.col(value_col)))
