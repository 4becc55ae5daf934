"""Parallel row numbering of text files that matches sequential read order.

Each task reads a file split in order. A record's row number is therefore its position in its split
plus the row counts of the preceding splits, so only the splits have to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.numbers import as_column
from epipanel.operators.joins import fits_broadcast
from epipanel.operators.series import Series
from epipanel.session import materialize

FILE_PATH = "_file_path"
SPLIT_START = "_split_start"

_SPLIT_KEY = (FILE_PATH, SPLIT_START)


def with_file_metadata(scan: DataFrame) -> DataFrame:
    """Add each record's file path and split offset. Call directly on a batch or streaming scan."""
    path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    return scan.withColumns(dict(zip(_SPLIT_KEY, (path, split_start), strict=True)))


def number_records(
    records: DataFrame, across_files: str | None = None, in_file: str | None = None
) -> DataFrame:
    """Add 1-based row numbers to the unshuffled output of :func:`with_file_metadata`.

    ``across_files`` names a column numbered across all files in path order, and ``in_file`` names
    one that restarts for each file. Either may be omitted.
    """
    indexed_df = materialize(
        records.withColumn("_tag", F.monotonically_increasing_id())
    )
    split_stats = materialize(
        indexed_df.groupBy(*_SPLIT_KEY).agg(
            F.count("*").alias("_size"), F.max("_tag").alias("_last_tag")
        )
    )
    # Compute the row numbers of the last record in each split.
    split_ends = split_stats
    if across_files:
        split_ends = (
            Series.of(split_ends, [], _SPLIT_KEY)
            .running_total("_size", across_files)
            .rows()
        )
    if in_file:
        file_window = Window.partitionBy(FILE_PATH).orderBy(SPLIT_START)
        split_ends = split_ends.withColumn(in_file, F.sum("_size").over(file_window))
    if fits_broadcast(split_stats):
        split_ends = F.broadcast(split_ends)

    offset_from_end = F.col("_last_tag") - F.col("_tag")
    row_numbers = (
        (F.col(name) - offset_from_end).alias(name)
        for name in (across_files, in_file)
        if name
    )
    return indexed_df.join(split_ends, list(_SPLIT_KEY)).select(
        *map(as_column, records.columns), *row_numbers
    )
