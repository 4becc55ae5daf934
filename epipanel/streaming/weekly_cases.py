"""Aggregate weekly case totals, applying restatements until each week closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY
from epipanel.functions.dates import utc_midnight, week_start
from epipanel.panel import select_keyed_reports
from epipanel.session import materialize
from epipanel.streaming.base import StreamJob
from epipanel.maintenance.live_table import MergeOnReadTable


class WeeklyCases(StreamJob):
    """Publishes each location's Monday-to-Sunday totals ``days_open`` days after the week starts.

    Spark's watermarks cannot express this, since weeks are assigned by report date while the
    watermark advances on ``received_at``. The job therefore keeps daily rows for open weeks only
    in its own state table. Reports for a closed week are available from :meth:`late_reports`.
    """

    def __init__(self, spark: SparkSession, output_dir: str, days_open: int = 14):
        super().__init__(spark, output_dir)
        self.days_open = days_open
        self.open_days = self.table("open_days")
        self.weeks = MergeOnReadTable(
            self.table("weeks"), ("location", "week_start"), "reports"
        )

    def prepare(self, indicators: DataFrame) -> DataFrame:
        return select_keyed_reports(indicators, ["received_at", "new_cases"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.open_days.has_batch(batch_id):
            return
        received_micros = F.unix_micros("received_at")
        previous_watermark = self.open_days.notes().get("clock", -(2**63))
        watermark = batch_df.agg(
            F.greatest(F.max(received_micros), F.lit(previous_watermark))
        ).first()[0]
        is_on_time = self._closing_time() > F.greatest(
            received_micros, F.lit(previous_watermark)
        )

        daily_cases = (
            batch_df.filter(is_on_time)
            .drop("received_at")
            .withColumn("reports", F.lit(1))
        )
        if self.open_days.exists():
            daily_cases = daily_cases.unionByName(self.open_days.read())
        daily_cases = materialize(
            daily_cases.groupBy(*DAY_KEY).agg(
                F.max("row_id").alias("row_id"),
                F.max_by("new_cases", "row_id").alias("new_cases"),
                F.sum("reports").alias("reports"),
            )
        )
        is_closed = self._closing_time() <= watermark
        # Commit state last, so a replayed batch starts from the same open days.
        self.weeks.upsert(
            _aggregate_weekly_totals(daily_cases.filter(is_closed)),
            batch_id,
            refused=batch_df.filter(~is_on_time),
        )
        self.open_days.replace(
            daily_cases.filter(~is_closed), batch=batch_id, notes={"clock": watermark}
        )

    def finish(self) -> None:
        """Flush the current totals of all open weeks at the end of the stream.

        If the stream resumes, the final totals replace these provisional ones.
        """
        self.weeks.upsert(_aggregate_weekly_totals(self.open_days.read()))

    def result(self) -> DataFrame:
        return self.weeks.read()

    def late_reports(self) -> DataFrame:
        """Return the reports excluded from the totals for arriving after their week closed."""
        return self.weeks.stored.quarantine.read()

    def _closing_time(self) -> Column:
        return F.unix_micros(utc_midnight(F.date_add(week_start(), self.days_open)))


def _aggregate_weekly_totals(daily_cases: DataFrame) -> DataFrame:
    return daily_cases.groupBy("location", week_start().alias("week_start")).agg(
        F.sum("reports").alias("reports"),
        F.count("new_cases").cast("int").alias("days"),
        F.sum("new_cases").alias("cases"),
    )
