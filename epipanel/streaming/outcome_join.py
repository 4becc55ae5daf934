"""Join each coverage report to its outcome once the later case report arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.coverage import vaccination_level
from epipanel.functions.numbers import per_100k, positive_or_null
from epipanel.maintenance.live_table import MergeOnReadTable
from epipanel.operators.projection import all_not_null
from epipanel.panel import HORIZON, select_keyed_reports
from epipanel.streaming.base import StreamJob, rebuild_state


class OutcomeJoin(StreamJob):
    """Maintains the ``outcomes`` table: coverage joined to new cases ``horizon`` days later.

    A stream-stream join cannot retract a match when either side is restated, and would emit every
    combination of restatements. Both streams therefore feed one stateful aggregation that keeps
    the latest report from each side per location and date. Allowed lateness is unbounded, so
    this state is never evicted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, horizon: int = HORIZON):
        super().__init__(spark, output_dir)
        self.horizon = horizon
        self.outcomes = MergeOnReadTable(
            self.table("outcomes"), DAY_KEY, "batch", contenders="false"
        )

    def prepare(self, vaccinations: DataFrame, indicators: DataFrame) -> DataFrame:
        coverage = select_keyed_reports(vaccinations, [COVERAGE_COLUMN])
        cases = select_keyed_reports(indicators, ["new_cases", "population"])
        cases = cases.withColumn("date", F.date_sub("date", self.horizon))
        combined = coverage.withColumnRenamed("row_id", "coverage_id").unionByName(
            cases.withColumnRenamed("row_id", "cases_id"), allowMissingColumns=True
        )
        return combined.groupBy(*DAY_KEY).agg(
            F.max("coverage_id").alias("coverage_id"),
            F.max("cases_id").alias("cases_id"),
            F.max_by(COVERAGE_COLUMN, "coverage_id").alias("coverage"),
            F.max_by("new_cases", "cases_id").alias("future_new_cases"),
            F.max_by("population", "cases_id").alias("population"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.outcomes.stored.has_batch(batch_id):
            rebuild_state(batch_df)
            return
        id_columns = ("coverage_id", "cases_id")
        matched = batch_df.filter(all_not_null(id_columns)).drop(*id_columns)
        self.outcomes.upsert(
            matched.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.outcomes.read()
            .filter(F.col("coverage").isNotNull())
            .select(
                *DAY_KEY,
                "coverage",
                vaccination_level("coverage").alias("vaccination_level"),
                "future_new_cases",
                per_100k("future_new_cases", positive_or_null("population")).alias(
                    "future_cases_per_100k"
                ),
            )
        )
