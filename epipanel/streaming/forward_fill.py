"""Forward-fill vaccination reports using only the data available at their arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.columns import FORWARD_FILLED_MEASURES, DAY_KEY
from epipanel.maintenance.updates import get_missing_key_rows
from epipanel.operators.joins import lookup_join
from epipanel.operators.latest import last_non_null
from epipanel.operators.series import UNSEGMENTED, Series
from epipanel.panel import select_keyed_reports
from epipanel.session import partition_count_for_rows
from epipanel.streaming.base import ARRIVAL_ORDER, StreamJob

_REPORTED_COLUMNS = tuple(f"reported_{name}" for name in FORWARD_FILLED_MEASURES)


class ForwardFill(StreamJob):
    """Appends each report to the ``cleaned`` table with its cumulative counts forward-filled.

    A missing count is filled from the location's earlier arrivals dated on or before the report.
    The latest date wins, with ties broken by latest arrival; if there is no such value, it is 0.
    Output is append-only. Batches must be in arrival order, but their boundaries can be arbitrary.

    State is stored in the ``known`` table: the last reported counts per location and date.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.cleaned = self.table("cleaned")
        self.known = self.table("known")

    def prepare(self, vaccinations: DataFrame) -> DataFrame:
        return vaccinations.select(*ARRIVAL_ORDER, *DAY_KEY, *FORWARD_FILLED_MEASURES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = select_keyed_reports(
            batch_df, ["received_at", *FORWARD_FILLED_MEASURES]
        ).withColumnsRenamed(
            dict(zip(FORWARD_FILLED_MEASURES, _REPORTED_COLUMNS, strict=True))
        )
        state_updates = _get_last_reported_values(
            reports.dropna(how="all", subset=list(_REPORTED_COLUMNS))
        )
        # Commit state last, so a replayed batch never fills from its own later reports.
        if not self.cleaned.has_batch(batch_id):
            history = (
                self.known.read() if self.known.exists() else state_updates.limit(0)
            )
            self.cleaned.append(
                _forward_fill_as_of_arrival(reports, history),
                batch_id,
                refused=get_missing_key_rows(batch_df),
            )
        self.known.append(state_updates, batch_id, condense=_get_last_reported_values)

    def result(self) -> DataFrame:
        return self.cleaned.read()


def _get_last_reported_values(reports: DataFrame) -> DataFrame:
    """Return each count's last non-null value and the latest arrival per location and date."""
    arrival = F.struct(*ARRIVAL_ORDER)
    last_values = (
        last_non_null(name, arrival).alias(name) for name in _REPORTED_COLUMNS
    )
    daily_values = reports.groupBy(*DAY_KEY).agg(
        F.max(arrival).alias("arrival"), *last_values
    )
    return daily_values.select(*DAY_KEY, "arrival.*", *_REPORTED_COLUMNS)


def _forward_fill_as_of_arrival(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Forward-fill ``reports``, all of which must have arrived after ``history``.

    The lookback is bounded by both date and arrival order, which a single window cannot express.
    Instead, the days before each report are split into aligned blocks of 1, 2, 4, ... days, as in a
    Fenwick tree, and a running maximum finds the latest available value in each block. More recent
    blocks take precedence. All windows share one shuffle, with skewed locations split into segments.
    Each window re-sorts its partition, so the partition count scales with the row count.
    """
    min_date, max_date, row_count = reports.agg(
        F.min("date"), F.max("date"), F.count("*")
    ).first()
    num_partitions = partition_count_for_rows(
        reports.sparkSession, row_count + history.count()
    )
    segmented = (
        Series.of(reports, ["location"], ARRIVAL_ORDER).with_segment("segment").rows()
    )
    df = segmented.unionByName(
        _get_segment_start_values(segmented, history), allowMissingColumns=True
    )
    df = df.repartition(num_partitions, "location", "segment")
    # Segment start values have a null arrival time, so they sort first.
    arrival_rank = F.row_number().over(
        Window.partitionBy("location", "segment").orderBy(*ARRIVAL_ORDER)
    )
    df = df.withColumns(
        {"turn": arrival_rank, "day": F.datediff("date", F.lit(min_date).cast("date"))}
    )

    block_window = Window.partitionBy("location", "segment", "block").orderBy("turn")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measures = dict(zip(FORWARD_FILLED_MEASURES, _REPORTED_COLUMNS, strict=True))
    same_day_values = {
        name: F.last(raw, ignorenulls=True).over(running_window)
        for name, raw in measures.items()
    }
    df = df.withColumn("block", F.col("day")).withColumns(same_day_values)
    recency = F.shiftleft(F.col("day").cast("bigint"), 32) + F.col("turn")
    for level in range((max_date - min_date).days.bit_length() if min_date else 0):
        in_later_half = F.bit_get("day", F.lit(level)) == 1
        candidates = {
            name: last_non_null(raw, F.when(~in_later_half, recency))
            for name, raw in measures.items()
        }
        filled = {
            name: F.coalesce(
                name, F.when(in_later_half, candidates[name].over(running_window))
            )
            for name in candidates
        }
        df = df.withColumn("block", F.shiftright("day", level + 1)).withColumns(filled)
    return (
        df.dropna(subset="row_id")
        .select("row_id", *DAY_KEY, *FORWARD_FILLED_MEASURES)
        .fillna(0.0)
    )


def _get_segment_start_values(segmented: DataFrame, history: DataFrame) -> DataFrame:
    """For each segment and date, return the last values that arrived before the segment started."""
    location_bounds = segmented.groupBy("location").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("segment").alias("first_segment"),
        F.max("segment").alias("last_segment"),
    )
    candidates = history.unionByName(
        segmented.filter(F.col("segment") != UNSEGMENTED), allowMissingColumns=True
    )
    relevant_reports = (
        lookup_join(candidates, location_bounds, ["location"], "row_id")
        .withColumn("serves_from", F.coalesce(F.col("segment") + 1, "first_segment"))
        .filter(F.col("date") <= F.col("last_date"))
        .filter(F.col("serves_from") <= F.col("last_segment"))
    )
    # Collapse all dates up to the batch's first date, since only their latest values are needed.
    clamped_date = F.greatest("date", "first_date").alias("date")
    recency = F.struct("date", *ARRIVAL_ORDER)
    last_values = relevant_reports.groupBy(
        "location", clamped_date, "serves_from", "last_segment"
    ).agg(*(last_non_null(name, recency).alias(name) for name in _REPORTED_COLUMNS))
    version_window = Window.partitionBy(*DAY_KEY).orderBy("serves_from")
    valid_to_segment = F.coalesce(
        F.lead("serves_from").over(version_window) - 1, "last_segment"
    )
    effective_values = last_values.select(
        *DAY_KEY,
        *(
            F.last(name, ignorenulls=True).over(version_window).alias(name)
            for name in _REPORTED_COLUMNS
        ),
        F.sequence("serves_from", valid_to_segment).alias("segment"),
    )
    return effective_values.withColumn("segment", F.explode("segment"))
