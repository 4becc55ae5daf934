"""Queries that run maintenance jobs on a data directory, each writing to a new scratch path."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.maintenance import history, jobs
from epipanel.maintenance.updates import build_change_log
from epipanel.session import new_scratch_path
from epipanel.sources.inputs import read_table
from epipanel.sources.store import StoredTable

BACKFILL_FROM = datetime(2021, 10, 1, tzinfo=UTC)


def upsert_vaccination_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and return the stored vaccination table, keyed by ISO code and date."""
    output_path = new_scratch_path(spark, "vaccination-table")
    return jobs.merge_corrections(
        spark, *_read_reports_and_updates(spark, data_dir), output_path
    )


def refresh_cleaned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cleaned series with corrections applied and forward-filled."""
    output_path = new_scratch_path(spark, "cleaned-series")
    return jobs.refresh_series(
        spark, *_read_reports_and_updates(spark, data_dir), output_path
    )


def update_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net effect of the corrections and the changed columns per location and date."""
    return build_change_log(*_read_reports_and_updates(spark, data_dir))


def backfill_month_partitions(
    spark: SparkSession, data_dir: str, since: datetime = BACKFILL_FROM
) -> DataFrame:
    """Backfill case reports received at or after ``since`` and summarize the changes by month."""
    indicators = read_table(spark, data_dir, "indicators")
    output_path = new_scratch_path(spark, "case-table")
    jobs.load_cases(spark, indicators.filter(F.col("received_at") < since), output_path)
    return jobs.load_cases(
        spark, indicators.filter(F.col("received_at") >= since), output_path
    )


def location_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the history of each ISO code's name, continent and population."""
    versions = history.build_location_attribute_history(
        read_table(spark, data_dir, "indicators")
    )
    return (
        StoredTable(spark, new_scratch_path(spark, "history")).replace(versions).read()
    )


def cases_as_known_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly case totals as of 1, 7 and 28 days after month end, plus the final totals."""
    return history.compute_monthly_case_vintages(
        read_table(spark, data_dir, "indicators")
    )


def _read_reports_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("vaccinations", "vaccination_updates")
    ]
