"""Plan partitioning by key, scaling the partition count with the row count.

Non-hot keys are shuffled without salting into partitions of a fixed target size. The few hot keys
are processed separately, so only their rows incur the overhead of skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.hot_keys import select_top_hot_keys, sample_keys
from epipanel.session import partition_count_for_rows


@dataclass(frozen=True)
class PartitionPlan:
    """A sample-based plan for partitioning a table by ``keys``. It never affects query results."""

    keys: Sequence[str]
    tasks: int
    # Predicate matching rows with a hot key; None if there are no hot keys.
    is_hot: Column | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> PartitionPlan:
        """Build a plan by sampling ``df``, which requires one scan of its key columns."""
        return cls.of_sizes(sample_keys(df, keys), keys)

    @classmethod
    def of_sizes(cls, key_counts: DataFrame, keys: Sequence[str]) -> PartitionPlan:
        """Build a plan from the estimated row counts in the ``rows`` column of ``key_counts``."""
        key_hash = F.xxhash64(*keys)
        grouped = key_counts.select(key_hash.alias("key"), "rows").rollup("key")
        hot_key_counts = dict(
            select_top_hot_keys(grouped.agg(F.sum("rows").alias("rows"))).collect()
        )
        # Hashes are never null, so the null key is the rollup's grand total.
        num_partitions = partition_count_for_rows(
            key_counts.sparkSession, hot_key_counts.pop(None, 0)
        )
        return cls(
            keys,
            num_partitions,
            key_hash.isin(list(hot_key_counts)) if hot_key_counts else None,
        )

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Filter out rows with a hot key."""
        return df if self.is_hot is None else df.filter(~self.is_hot)
