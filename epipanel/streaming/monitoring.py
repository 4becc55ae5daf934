"""Coverage milestone alerts and reporting delay metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.coverage import THRESHOLDS
from epipanel.functions.dates import utc_date
from epipanel.operators.projection import all_not_null, union_with_label
from epipanel.panel import HORIZON, select_keyed_reports
from epipanel.streaming.base import ARRIVAL_ORDER, StreamJob

_COUNT_COLUMNS = ("reports", "keyless", "late", "first_reports")
_SOURCE_KEY = ("source", *DAY_KEY)


class CoverageMilestones(StreamJob):
    """Appends one alert when a location is first reported at or above each threshold.

    Batches must be in arrival order. The ``alerts`` table also serves as the deduplication state,
    so output and state are committed atomically. Alerts are never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Sequence[int] = THRESHOLDS,
    ):
        super().__init__(spark, output_dir)
        self.thresholds = list(thresholds)
        self.alerts = self.table("alerts")

    def prepare(self, vaccinations: DataFrame) -> DataFrame:
        return (
            select_keyed_reports(vaccinations, ["received_at", COVERAGE_COLUMN])
            .withColumnRenamed(COVERAGE_COLUMN, "coverage")
            .withColumn("threshold", F.explode(F.lit(self.thresholds)))
            .filter(F.col("coverage") >= F.col("threshold"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_key = ["location", "threshold"]
        earliest_report = F.min(F.struct(*ARRIVAL_ORDER, "date", "coverage"))
        new_alerts = batch_df.groupBy(*alert_key).agg(earliest_report.alias("first"))
        if self.alerts.exists():
            new_alerts = new_alerts.join(self.alerts.read(), alert_key, "left_anti")
        detail_columns = (
            f"first.{name}" for name in ("row_id", "date", "received_at", "coverage")
        )
        self.alerts.append(new_alerts.select(*alert_key, *detail_columns), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ReportingDelays(StreamJob):
    """Maintains the ``delays`` table: report counts and delays per source and UTC arrival day.

    A report is late if it arrives more than ``late_after`` days after its date, and a restatement if
    its location and date have been seen at any earlier time. Batches must be in arrival order.

    Seen keys never expire, so they are stored in the ``first_arrivals`` table rather than a
    state store, which by default would hold them all in executor memory.
    """

    def __init__(self, spark: SparkSession, output_dir: str, late_after: int = HORIZON):
        super().__init__(spark, output_dir)
        self.late_after = late_after
        self.delays = self.table("delays")
        self.first_arrivals = self.table("first_arrivals")

    def prepare(self, vaccinations: DataFrame, indicators: DataFrame) -> DataFrame:
        columns = (*DAY_KEY, utc_date("received_at").alias("arrival_day"))
        sources = {"vaccinations": vaccinations, "indicators": indicators}
        return union_with_label(
            {name: df.select(*columns) for name, df in sources.items()}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.delays.has_batch(batch_id):
            return
        group_key = ("source", "arrival_day")
        delay_days = F.datediff("arrival_day", "date")
        metrics = batch_df.groupBy(*group_key).agg(
            F.count("*").alias("reports"),
            F.count_if(~all_not_null(DAY_KEY)).alias("keyless"),
            F.count_if(delay_days > self.late_after).alias("late"),
            F.max(delay_days).alias("max_delay_days"),
        )
        new_key_counts = (
            self._new_keys(batch_df, batch_id)
            .groupBy(*group_key)
            .agg(F.count("*").alias("first_reports"))
        )
        metrics = metrics.unionByName(new_key_counts, allowMissingColumns=True)
        if self.delays.exists():
            metrics = metrics.unionByName(self.delays.read())
        totals = metrics.groupBy(*group_key).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        self.delays.replace(totals, batch=batch_id)

    def result(self) -> DataFrame:
        restatements = F.col("reports") - F.col("keyless") - F.col("first_reports")
        daily_metrics = self.delays.read().withColumn("restatements", restatements)
        return daily_metrics.select(
            "source",
            "arrival_day",
            "reports",
            "keyless",
            "restatements",
            "late",
            "max_delay_days",
        )

    def _new_keys(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the keys first seen in this batch. The write is idempotent on replay."""
        keyed_reports = batch_df.filter(all_not_null(DAY_KEY))
        new_keys = keyed_reports.groupBy(*_SOURCE_KEY).agg(
            F.min("arrival_day").alias("arrival_day")
        )
        if self.first_arrivals.exists():
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
            seen_keys = self.first_arrivals.read().hint("merge")
            new_keys = new_keys.join(seen_keys, list(_SOURCE_KEY), "left_anti")
        stored = self.first_arrivals.append(new_keys, batch_id)
        return stored.read(stored.folders()[-1:])
