"""Skew-tolerant window operators for ordered series of any length.

A window sends each series to one task, which fails when one series holds a third of the table.
These operators split such a series into consecutive segments, run the window within each segment,
and propagate values across segment boundaries through a summary with one row per segment. The
summary has at most ``MAX_SPLITS + MAX_HOT_KEYS`` rows, so it is safe to broadcast, and the table
itself is shuffled once, however many operators are chained::

    Series.of(reports, ["location"], ["date", "row_id"]).forward_fill(["total"]).lead(...).rows()
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from epipanel.functions.numbers import clamp
from epipanel.operators.hot_keys import (
    MAX_SPLITS,
    select_top_hot_keys,
    get_max_splits,
    get_rows_per_split,
    sample_keys,
)
from epipanel.operators.latest import last_non_null
from epipanel.operators.projection import all_not_null, columns_of_type, evaluate_once

# The segment number for rows of a series that is small enough not to be split.
UNSEGMENTED = -1

_SEGMENT = "_segment"
_SAMPLED_ROWS_PER_SEGMENT = 8
# Segment by day only if no day has more rows than this multiple of the target segment size.
_MAX_DAY_SIZE_FACTOR = 4


@dataclass(frozen=True)
class Series:
    """A DataFrame treated as one ordered series per key. Create it with :meth:`of`."""

    segmented: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Predicate for rows whose series is split into segments; None if no series is split.
    is_cut: Column | None
    keep_sorted: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sort: bool = False,
    ) -> Series:
        """Create one series per key, ordered by the ``order`` columns, ascending with nulls last.

        Without keys the whole table is one series. With ``sort``, :meth:`rows` is sorted by the
        keys and then ``order``, with no extra shuffle. The input is scanned more than once, so
        materialize it first if it is expensive to compute.
        """
        segmented, is_segmented = _segment_series(df, keys, order)
        if sort:
            # Range partitioning on whole segments satisfies the windows just as hashing does.
            partition_cols = keys if is_segmented is None else [*keys, _SEGMENT]
            segmented = segmented.repartitionByRange(*_ascending(partition_cols))
        return cls(segmented, keys, order, is_segmented, sort)

    @classmethod
    def of_short(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Like :meth:`of`, but assume that no series needs splitting. The input is scanned once."""
        return cls(df.withColumn(_SEGMENT, F.lit(UNSEGMENTED)), keys, order, None)

    def forward_fill(self, columns: Sequence[str]) -> Series:
        """Fill nulls in ``columns`` with the series' last non-null value, with no lookback limit.

        Rows with a null key belong to no series: they are neither filled nor used to fill others.
        """
        fill_exprs = {
            name: F.last(name, ignorenulls=True).over(self._so_far())
            for name in columns
        }
        filled = self.segmented.withColumns(self._unless_keyless(fill_exprs))
        if self.is_cut is not None and columns:
            sort_key = _place(self.order)
            preceding = self._earlier_segments()
            last_values = self._summarize(
                *(last_non_null(name, sort_key).alias(name) for name in columns)
            )
            initial_values = last_values.withColumns(
                {
                    f"_{name}": F.last(name, ignorenulls=True).over(preceding)
                    for name in columns
                }
            )
            cross_segment_fills = {
                name: F.coalesce(name, f"_{name}") for name in columns
            }
            filled = self._attach(filled, initial_values.drop(*columns))
            filled = filled.withColumns(self._unless_keyless(cross_segment_fills))
        return self._with(filled)

    def lead(self, column: str, offset: int, output_col: str) -> Series:
        """Add ``output_col`` with the value of ``column`` ``offset`` rows later in the series.

        It is null for the last ``offset`` rows of a series and for rows with a null key.
        """
        if offset < 1:
            raise ValueError(f"the offset must be at least 1, not {offset}")
        window = self._in_segment()
        value = F.col(output_col)
        df = self.segmented.withColumn(output_col, F.lead(column, offset).over(window))
        if self.is_cut is not None:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            offset_past_end = (
                F.row_number().over(window) + offset - F.count("*").over(full_window)
            )
            df = df.withColumn("_overhang", offset_past_end)
            df = self._attach(df, self._values_after_segments(column, offset))
            cross_segment_value = F.get("_after", (F.col("_overhang") - 1).cast("int"))[
                column
            ]
            value = F.when(F.col("_overhang") > 0, cross_segment_value).otherwise(value)
        return self._with(df, F.when(all_not_null(self.keys), value).alias(output_col))

    def running_total(self, weight: Column | str, output_col: str) -> Series:
        """Add ``output_col`` with the inclusive cumulative sum of an integer ``weight``.

        Keys must not be null. A weight of 1 gives the row number within each series.
        """
        df = self.segmented.withColumn(output_col, F.sum(weight).over(self._so_far()))
        if self.is_cut is None:
            return self._with(df, output_col)
        segment_totals = self._summarize(F.sum(weight).alias("_before"))
        offsets = segment_totals.withColumn(
            "_before", F.sum("_before").over(self._earlier_segments())
        )
        total = F.col(output_col) + F.zeroifnull("_before")
        return self._with(self._attach(df, offsets), total.alias(output_col))

    def with_segment(self, output_col: str) -> Series:
        """Add a non-decreasing segment number that splits each series into small chunks."""
        return self._with(
            self.segmented, evaluate_once(F.col(_SEGMENT)).alias(output_col)
        )

    def rows(self) -> DataFrame:
        """Return the resulting DataFrame, including all filled and added columns."""
        df = self.segmented.drop(_SEGMENT)
        if self.keep_sorted:
            return df.sortWithinPartitions(*_ascending([*self.keys, *self.order]))
        return df

    def _with(self, df: DataFrame, *new_cols: Column | str) -> Series:
        return replace(self, segmented=df.select(*self.segmented.columns, *new_cols))

    def _unless_keyless(self, exprs: dict[str, Column]) -> dict[str, Column]:
        has_key = all_not_null(self.keys)
        return {
            name: F.when(has_key, expr).otherwise(F.col(name))
            for name, expr in exprs.items()
        }

    def _in_segment(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SEGMENT).orderBy(*_ascending(self.order))

    def _so_far(self) -> WindowSpec:
        return self._in_segment().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _across_segments(self) -> WindowSpec:
        """Return a window over each segmented series' summary rows, which fit in one task."""
        return Window.partitionBy(*self.keys, F.col(_SEGMENT) != UNSEGMENTED)

    def _earlier_segments(self) -> WindowSpec:
        return (
            self._across_segments()
            .orderBy(_SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _summarize(self, *aggregates: Column) -> DataFrame:
        return (
            self.segmented.filter(self.is_cut)
            .groupBy(*self.keys, _SEGMENT)
            .agg(*aggregates)
        )

    def _attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        return df.join(F.broadcast(summary), [*self.keys, _SEGMENT], "left")

    def _values_after_segments(self, column: str, count: int) -> DataFrame:
        """Return the next ``count`` values after each segment, spanning segments as needed."""
        rank = F.row_number().over(self._in_segment())
        ranked = self.segmented.filter(self.is_cut).withColumn("_rank", rank)
        following = (
            self._across_segments().orderBy(_SEGMENT, "_rank").rowsBetween(1, count)
        )
        return (
            ranked.filter(F.col("_rank") <= count)
            .withColumn("_after", F.collect_list(F.struct(column)).over(following))
            .groupBy(*self.keys, _SEGMENT)
            .agg(F.max_by("_after", "_rank").alias("_after"))
        )


def _segment_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Column | None]:
    """Return ``df`` with a segment column, and a predicate for rows whose series is split."""
    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    if keys:
        is_date_ordered = order[0] in columns_of_type(df, "date")
        day = F.unix_date(order[0]) if is_date_ordered else F.lit(None).cast("int")
        hot_series = _find_hot_series(df, key_hash, day)
        if not hot_series:
            return df.withColumn(_SEGMENT, F.lit(UNSEGMENTED)), None
        is_segmented = key_hash.isin([series.key for series in hot_series])
        row_count = sum(series.rows for series in hot_series)
        rows_per_segment = row_count / _segment_count(df.sparkSession, row_count)
        if (
            day_segment := _daily_segment(hot_series, day, rows_per_segment)
        ) is not None:
            return (
                df.withColumn(
                    _SEGMENT, F.when(is_segmented, day_segment).otherwise(UNSEGMENTED)
                ),
                is_segmented,
            )
    else:
        is_segmented, row_count = F.lit(True), df.count()

    keyed_df = df.withColumn("_place", F.when(is_segmented, _place(order, key_hash)))
    # The boundaries' fields are all nullable. Casting once here avoids a cast in every comparison.
    nullable_type = keyed_df.schema["_place"].dataType.toNullable()
    keyed_df = keyed_df.withColumn("_place", F.col("_place").cast(nullable_type))
    segmented = keyed_df.withColumn(_SEGMENT, F.when(is_segmented, 0))
    # Binary search, unrolled for codegen: each level adds one bit to the segment number.
    for boundaries in _build_boundary_tree(
        keyed_df.filter(is_segmented).select("_place"), row_count
    ):
        next_bit = F.when(
            F.get(boundaries, F.col(_SEGMENT)) < F.col("_place"), 1
        ).otherwise(0)
        segmented = segmented.withColumn(_SEGMENT, 2 * F.col(_SEGMENT) + next_bit)
    segment = F.coalesce(_SEGMENT, F.lit(UNSEGMENTED)).alias(_SEGMENT)
    return segmented.select(*df.columns, segment), is_segmented


def _find_hot_series(df: DataFrame, key_hash: Column, day: Column) -> list[Row]:
    """Estimate each hot key's total ``rows``, peak daily rows (``busiest``) and date range."""
    sample = sample_keys(df, [key_hash.alias("key"), day.alias("day")])
    daily_counts = sample.groupBy("key", "day").agg(F.sum("rows").alias("rows"))
    key_stats = daily_counts.groupBy("key").agg(
        F.sum("rows").alias("rows"),
        F.max("rows").alias("busiest"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return select_top_hot_keys(key_stats).collect()


def _daily_segment(
    hot_series: Sequence[Row], day: Column, rows_per_segment: float
) -> Column | None:
    """Assign one segment per day, or return None if the days are too large or too many.

    This avoids the boundary search. Days outside the sampled range are clamped to it, and rows
    with a null date go into a final segment.
    """
    day_bounds = {
        bound for series in hot_series for bound in (series.first_day, series.last_day)
    } - {None}
    if (
        not day_bounds
        or max(series.busiest for series in hot_series)
        > _MAX_DAY_SIZE_FACTOR * rows_per_segment
    ):
        return None
    first_day = min(day_bounds)
    last_day = max(day_bounds)
    if len(hot_series) * (last_day - first_day + 2) > MAX_SPLITS:
        return None
    return (
        F.when(day.isNull(), last_day + 1).otherwise(clamp(day, first_day, last_day))
        - first_day
    )


def _segment_count(spark: SparkSession, row_count: float) -> int:
    return min(
        get_max_splits(spark), max(2, math.ceil(row_count / get_rows_per_split(spark)))
    )


def _build_boundary_tree(sort_keys: DataFrame, row_count: float) -> list[Column]:
    """Build a binary search tree of evenly spaced segment boundaries, one array per level.

    The boundaries are sampled once and embedded as literals, so that every later scan and every
    retried task assigns a row to the same segment.
    """
    num_segments = _segment_count(sort_keys.sparkSession, row_count)
    fraction = min(1.0, num_segments * _SAMPLED_ROWS_PER_SEGMENT / max(row_count, 1))
    sorted_sample = F.sort_array(F.collect_list(sort_keys.columns[0]))
    quantiles = F.filter(
        sorted_sample, lambda _, index: index % _SAMPLED_ROWS_PER_SEGMENT == 0
    )
    boundaries_df = sort_keys.sample(fraction, seed=1).agg(
        F.slice(quantiles, 1, MAX_SPLITS - 1).alias("cuts")
    )
    (boundaries,) = boundaries_df.select(
        F.transform("cuts", lambda boundary: F.to_json(boundary))
    ).first()

    steps = (
        2**level for level in reversed(range(max(len(boundaries), 1).bit_length()))
    )
    levels = ("[" + ",".join(boundaries[step - 1 :: 2 * step]) + "]" for step in steps)
    return [
        F.from_json(F.lit(level), boundaries_df.schema["cuts"].dataType)
        for level in levels
    ]


def _place(order: Sequence[str], *prefix: Column) -> Column:
    """Build a struct sort key from ``prefix`` and then ``order``, ascending with nulls last."""
    parts = [
        *prefix,
        *(part for name in order for part in (F.isnull(name), F.col(name))),
    ]
    return F.struct(*(part.alias(f"p{index}") for index, part in enumerate(parts)))


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]
