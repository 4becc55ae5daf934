"""Shuffle utilities that keep partitions balanced under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import sizes_to_offsets, find_run_offsets, flag_run_starts
from epipanel.operators.joins import lookup_join
from epipanel.session import materialize, repartition_across_cores

BlockFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and immediately delete its upstream shuffle files.

    Otherwise Spark keeps them until a later garbage collection, alongside those of the next step.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def map_groups(
    df: DataFrame, func: BlockFunction, schema: str, block_rows: int
) -> DataFrame:
    """Apply ``func`` to blocks of about ``block_rows`` rows without splitting any ``group``.

    Each block is sorted by ``group``. Unlike ``applyInArrow``, a single call can process thousands
    of small groups. The caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches, block_rows):
            yield from func(block)

    return (
        repartition_across_cores(df, "group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_offsets(rows["group"].to_numpy())[:-1]
        block_starts = group_starts[
            flag_run_starts(group_starts // block_rows)
        ].tolist()
        for start, end in pairwise(block_starts):
            yield rows[start:end]
        pending = [rows[block_starts[-1] :]]
    yield from pending


def tile_by_key(df: DataFrame, key: str, salt_col: str, tile_rows: int) -> DataFrame:
    """Replace ``key`` with a ``group`` holding at most about ``tile_rows`` rows from each side.

    The boolean column ``probe`` separates the probe side from the build side. Every probe row still
    shares a group with every build row of the same key: a skewed key is split into a grid by the
    hash of ``salt_col``, with each probe row replicated across one grid row and each build row
    across one grid column. ``df`` is scanned more than once.
    """
    is_probe = F.col("probe")
    grid_rows, grid_cols = (
        F.greatest(F.ceil(F.count_if(side) / tile_rows), F.lit(1))
        for side in (is_probe, ~is_probe)
    )
    grid_sizes = df.groupBy(key).agg(
        grid_rows.alias("lines"), grid_cols.alias("columns")
    )
    skewed_keys = grid_sizes.filter(F.col("lines") * F.col("columns") > 1)
    with_grid_sizes = lookup_join(df, skewed_keys, [key], salt_col).fillna(
        1, ["lines", "columns"]
    )

    salt = F.pmod(
        F.xxhash64(salt_col),
        F.when(is_probe, F.col("lines")).otherwise(F.col("columns")),
    )
    n_replicas = F.when(is_probe, F.col("columns")).otherwise(F.col("lines"))
    replicated = with_grid_sizes.withColumn(
        "across", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    tile_id = F.when(is_probe, F.xxhash64(key, salt, "across")).otherwise(
        F.xxhash64(key, "across", salt)
    )
    return replicated.select(
        tile_id.alias("group"), *(name for name in df.columns if name != key)
    )


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], count_if: Column | None = None
) -> DataFrame:
    """Add ``position``, the number of preceding rows (matching ``count_if``, if given) when sorted.

    The rows are range-partitioned by ``order_by``, and only per-partition counts are collected.
    ``df`` is scanned twice.
    """
    increments = df.withColumn(
        "position", (F.lit(1) if count_if is None else count_if).cast("long")
    )
    sorted_df = increments.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed = checkpoint_and_free_shuffles(
        sorted_df.withColumn("part", F.spark_partition_id())
    )
    partition_counts = dict(
        sorted(checkpointed.groupBy("part").sum("position").collect())
    )
    partition_offsets = dict(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
    )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in filter(len, batches):
            local_offsets = (
                sizes_to_offsets(batch["position"].to_numpy()) + running_count
            )
            positions = pa.array(
                local_offsets[:-1] + partition_offsets[batch["part"][0].as_py()]
            )
            yield batch.drop_columns(["position", "part"]).append_column(
                "position", positions
            )
            running_count = local_offsets[-1]

    return checkpointed.mapInArrow(assign_positions, increments.schema)
