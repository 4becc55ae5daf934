"""Deduplication to the latest row or the last non-null values per key.

These operators use aggregations rather than windows, so even a heavily duplicated key is reduced
within each input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.numbers import as_column
from epipanel.operators.division import PartitionPlan
from epipanel.operators.projection import columns_of_type


def last_non_null(name: str, order: Column | str) -> Column:
    """Aggregate a column to its non-null value with the greatest ``order``."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), as_column(order)))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, nulls included, plus any ``aggregates``.

    ``order`` must not be null, and rows with the same key and ``order`` must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    latest_aggs = [F.max_by(name, order).alias(name) for name in value_cols]
    latest_df = df.groupBy(*keys).agg(
        F.max(order).alias(order), *latest_aggs, *aggregates
    )
    return latest_df.select(*df.columns, *latest_df.columns[len(df.columns) :])


def get_latest_rows_high_cardinality(
    df: DataFrame, plan: PartitionPlan, order: str, *aggregates: Column
) -> DataFrame:
    """Apply :func:`get_latest_rows` to a large table in which most keys occur about once.

    Map-side aggregation saves nothing for such keys and holds a whole input split in memory, so
    they are aggregated after the shuffle, in fixed-size tasks. Only hot keys are pre-aggregated.
    """
    non_hot_df = plan.ordinary(df).repartition(plan.tasks, *plan.keys)
    latest_df = get_latest_rows(non_hot_df, plan.keys, order, *aggregates)
    if plan.is_hot is None:
        return latest_df
    return latest_df.union(
        get_latest_rows(df.filter(plan.is_hot), plan.keys, order, *aggregates)
    )


def upsert_latest(
    base_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: str,
    candidate_filter: str = "true",
) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df``, keeping the latest row per key.

    ``base_df`` must have one row per non-null key. Only updated keys are aggregated; when Spark can
    broadcast them, the rest of ``base_df`` passes through without a shuffle. Only base rows that
    match the SQL predicate ``candidate_filter`` can take precedence over an update, so files with
    no such rows are scanned just once.
    """
    updated_keys = updates_df.select(*keys).distinct()
    candidates_df = (
        base_df.filter(candidate_filter)
        .join(updated_keys, list(keys), "left_semi")
        .unionByName(updates_df)
    )
    unchanged_df = base_df.join(updated_keys, list(keys), "left_anti")
    return unchanged_df.unionByName(get_latest_rows(candidates_df, keys, order)).select(
        *base_df.columns
    )


def last_known(
    df: DataFrame, keys: Sequence[str], order: str, count_col: str | None = None
) -> DataFrame:
    """Return each column's last non-null value by ``order`` per key, and an optional row count."""
    count_aggs = [F.count("*").alias(count_col)] if count_col else []
    total_count_aggs = [F.sum(count_col).alias(count_col)] if count_col else []
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    string_cols = [name for name in columns_of_type(df, "string") if name in value_cols]
    if not string_cols:
        latest_aggs = (last_non_null(name, order).alias(name) for name in value_cols)
        return df.groupBy(*keys).agg(*latest_aggs, *count_aggs)

    # Spark sorts its whole input to aggregate strings. Grouping by the string columns instead keeps
    # the large step a hash aggregation and leaves only a few rows per key to be sorted.
    partial_df = df.groupBy(*keys, *string_cols).agg(
        *(
            last_non_null(name, order).alias(name)
            for name in value_cols
            if name not in string_cols
        ),
        *(
            F.max(F.when(F.col(name).isNotNull(), F.col(order))).alias(f"_{name}_at")
            for name in value_cols
        ),
        *count_aggs,
    )
    return partial_df.groupBy(*keys).agg(
        *(last_non_null(name, f"_{name}_at").alias(name) for name in value_cols),
        *total_count_aggs,
    )
