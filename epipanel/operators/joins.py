"""Equi-joins that handle skewed join keys.

Adaptive query execution cannot split the right side of a left join, either side of a full join, or
a join fed directly by an aggregate, and those are the joins that raw reports go through. For each
hot key, this module salts the larger side and replicates the other side for every salt value.
Without hot keys it falls back to a plain join, which Spark broadcasts if one side is small enough.

The salt is a hash of an ID column, so it is deterministic across task retries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.division import PartitionPlan
from epipanel.operators.hot_keys import (
    MAX_SPLITS,
    select_top_hot_keys,
    get_max_splits,
    get_rows_per_split,
    sample_keys,
)
from epipanel.operators.projection import all_not_null, union_with_label
from epipanel.session import materialize

# Partition ID column added by :func:`join_non_hot_keys`.
TASK = "_task"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast threshold.

    Spark's own estimate for a filter or an aggregate is roughly the size of its entire input.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    max_bytes = int(number) * 1024 ** " kmgtp".index(unit or " ")
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    )
    row_bytes = sum(byte_lengths, F.lit(8 + 8 * len(df.columns)))
    return (
        max_bytes > 0 and df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    plan: PartitionPlan | None = None,
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup``, which must have one row per key.

    A small lookup is broadcast to avoid shuffling ``df``. With a large lookup, ``df`` is evaluated
    an extra time to detect hot keys, unless a partition ``plan`` for the same keys is provided.
    """
    lookup, keys = materialize(lookup), list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, "left")
    hot_keys = _plan_hot_key_splits({"left": df}, keys) if plan is None else plan.is_hot
    if hot_keys is not None:
        df = _with_split_counts(df, hot_keys, keys).select(
            *df.columns, _row_salt(keys, row_id)
        )
        lookup = _with_split_counts(lookup, hot_keys, keys).select(
            *lookup.columns, _explode_salts(_all_salts())
        )
        keys.append("_salt")
    # Deduplicating tells Catalyst the keys are unique, so it can drop the join if no lookup column is used.
    return df.join(lookup.dropDuplicates(keys), keys, "left").drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot keys. Supports inner, left and full."""
    hot_keys = _plan_hot_key_splits({"left": left, "right": right}, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)

    def add_salt(df: DataFrame, side: str, row_id: str) -> DataFrame:
        is_replica = F.coalesce(F.col("_split_side") != side, F.lit(False))
        salts = F.when(is_replica, _all_salts()).otherwise(
            F.array(_row_salt(keys, row_id))
        )
        columns = (
            *df.columns,
            is_replica.alias(f"_{side}_copy"),
            _explode_salts(salts),
        )
        return _with_split_counts(df, hot_keys, keys).select(*columns)

    joined = add_salt(left, "left", left_id).join(
        add_salt(right, "right", right_id), [*keys, "_salt"], how
    )
    # Drop unmatched replicas: their key is known to match, so they only indicate an empty split.
    is_matched = all_not_null(["_left_copy", "_right_copy"])
    is_original = ~F.coalesce("_left_copy", "_right_copy")
    return joined.filter(is_matched | is_original).drop(
        "_salt", "_left_copy", "_right_copy"
    )


def plan_join_partitions(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_key: str,
    record: str | None = None,
) -> PartitionPlan:
    """Plan partitioning by one join key. A value is hot if it has too many input or output rows.

    Both sides are sampled, by the ``record`` ID column if provided. See :func:`sample_keys`.
    """
    samples = {
        "left": sample_keys(left, keys, record),
        "right": sample_keys(right, keys, record),
    }
    side_counts = (
        F.sum(F.when(F.col("_side") == side, F.col("rows"))) for side in samples
    )
    # Subtract one sampled row per side: a key sampled once on each is not evidence of join fan-out.
    left_duplicates, right_duplicates = (count - F.max("rows") for count in side_counts)
    estimated_rows = F.sum("rows") + F.zeroifnull(left_duplicates * right_duplicates)
    key_counts = (
        union_with_label(samples, "_side")
        .groupBy(*keys)
        .agg(estimated_rows.alias("rows"))
    )
    return PartitionPlan.of_sizes(key_counts, [partition_key])


def join_non_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    plan: PartitionPlan,
) -> DataFrame:
    """Join rows with non-hot keys, adding their partition ID in the ``TASK`` column.

    Windows partitioned by that column and the plan's keys need no additional shuffle.
    """
    partition_id = F.pmod(F.xxhash64(*plan.keys), F.lit(plan.tasks)).cast("int")
    left, right = (
        plan.ordinary(df)
        .withColumn(TASK, partition_id)
        .repartitionById(plan.tasks, TASK)
        for df in (left, right)
    )
    # Put ``TASK`` last: it is constant per partition, and a sort is only fast if its first key varies.
    return left.join(right, [*keys, TASK], how)


def _plan_hot_key_splits(
    sides: dict[str, DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return the side to salt and the split count for each hot key, or None if there are none."""
    spark = sides["left"].sparkSession
    sample = union_with_label(
        {side: sample_keys(df, keys) for side, df in sides.items()}, "_side"
    )
    left_count, right_count = (
        F.coalesce(F.sum(F.when(F.col("_side") == side, F.col("rows"))), F.lit(1.0))
        for side in ("left", "right")
    )
    target_splits = F.least(
        left_count * right_count / get_rows_per_split(spark),
        F.greatest(left_count, right_count),
    )
    key_counts = sample.groupBy(*keys).agg(
        (left_count * right_count).alias("rows"),
        F.when(left_count >= right_count, "left")
        .otherwise("right")
        .alias("_split_side"),
        F.ceil(F.least(target_splits, F.lit(get_max_splits(spark)))).alias("_pieces"),
    )
    hot_keys = select_top_hot_keys(key_counts).drop("rows").toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_split_counts(
    df: DataFrame, hot_keys: DataFrame | Column, keys: Sequence[str]
) -> DataFrame:
    """Add each key's split count as ``_pieces``, using a hot-key lookup table or predicate."""
    if isinstance(hot_keys, Column):
        num_splits = F.when(hot_keys, get_max_splits(df.sparkSession)).otherwise(1)
        return df.withColumn("_pieces", num_splits.cast("bigint"))
    # Safe to broadcast: ``hot_keys`` has at most MAX_HOT_KEYS rows.
    return df.join(F.broadcast(hot_keys), list(keys), "left").fillna(
        1, subset="_pieces"
    )


def _row_salt(keys: Sequence[str], row_id: str) -> Column:
    # Rows with a null join key never match, so they can go to any partition.
    num_splits = F.when(all_not_null(keys), F.col("_pieces")).otherwise(MAX_SPLITS)
    return F.pmod(F.xxhash64(row_id), num_splits).alias("_salt")


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.col("_pieces") - 1)


def _explode_salts(salts: Column) -> Column:
    return F.explode(salts).alias("_salt")
