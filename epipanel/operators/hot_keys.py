"""Detect hot keys, which have too many rows for a single task.

Sampling only determines partitioning. Every row is processed regardless of the sample, so a poor
estimate can hurt performance but never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.numbers import hashed_uniform
from epipanel.session import get_shuffle_parallelism

HOT_ROWS_SETTING = "spark.epipanel.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Only the largest keys are split. Any other key holds under 0.1% of the rows and takes the
# non-hot path, which gives the same results.
MAX_HOT_KEYS = 1024
MAX_SPLITS = 32_768

_SAMPLED_ROWS_PER_HOT_KEY = 500


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_rows_per_split(spark: SparkSession) -> int:
    """Return the target split size, small enough for hash partitioning to spread splits evenly."""
    return max(1, get_hot_key_threshold(spark) // 8)


def get_max_splits(spark: SparkSession) -> int:
    """Return the maximum splits per key: several per shuffle task, capped at ``MAX_SPLITS``."""
    return min(MAX_SPLITS, 8 * get_shuffle_parallelism(spark))


def sample_keys(
    frame: DataFrame, keys: Sequence[Column | str], record: str | None = None
) -> DataFrame:
    """Sample the key columns, adding a ``rows`` weight: the input rows each sampled row represents.

    For rows exploded from a parent record, pass its ID column as ``record`` to sample by that ID.
    Only the sampled records then need to be exploded.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(frame.sparkSession)
    )
    if record is None:
        sample = frame.select(*keys).sample(fraction, seed=1)
    else:
        sample = frame.filter(hashed_uniform(record) < fraction).select(*keys)
    return sample.withColumn("rows", F.lit(1 / fraction))


def select_top_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the largest keys whose ``rows`` exceeds the threshold."""
    hot_keys = key_counts.filter(
        F.col("rows") > get_hot_key_threshold(key_counts.sparkSession)
    )
    return hot_keys.orderBy(F.desc("rows")).limit(MAX_HOT_KEYS)
