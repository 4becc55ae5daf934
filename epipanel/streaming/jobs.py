"""Entry points that run streaming jobs on landing directories.

Each processes all available files and returns the job's result, so it can be scheduled like a
batch job. Given an ``interval`` such as '5 minutes', it keeps running instead. Reports and updates
land as Parquet files; for jobs that depend on arrival order, files must land in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.inputs import Source, open_rows
from epipanel.streaming.base import StreamJob
from epipanel.streaming.corrections import VaccinationUpsert
from epipanel.streaming.file_ingest import FileIngest
from epipanel.streaming.forward_fill import ForwardFill
from epipanel.streaming.monitoring import CoverageMilestones, ReportingDelays
from epipanel.streaming.outcome_join import OutcomeJoin
from epipanel.streaming.weekly_cases import WeeklyCases


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream Parquet files from a directory, which must already contain one for schema inference."""
    return spark.readStream.schema(spark.read.parquet(landing_dir).schema).parquet(
        landing_dir
    )


def watch_deliveries(
    spark: SparkSession, deliveries: str, output: str, interval: str | None = None
) -> DataFrame:
    """Ingest each incoming vaccination CSV file into a typed table exactly once."""
    job = FileIngest(spark, output, deliveries)
    job.start(job.arriving_lines(), interval=interval).awaitTermination()
    return job.result()


def watch_corrections(
    spark: SparkSession,
    vaccinations: Source,
    updates: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Seed a live vaccination table from the given reports and upsert incoming updates."""
    job = VaccinationUpsert(spark, output)
    job.seed(open_rows(spark, vaccinations))
    return _run(job, [updates], interval).result()


def watch_forward_fill(
    spark: SparkSession, vaccinations: str, output: str, interval: str | None = None
) -> DataFrame:
    """Forward-fill incoming vaccination reports using only the data available at arrival time."""
    return _run(ForwardFill(spark, output), [vaccinations], interval).result()


def watch_milestones(
    spark: SparkSession, vaccinations: str, output: str, interval: str | None = None
) -> DataFrame:
    """Emit an alert when a location's reported coverage first reaches 40%, and again at 70%."""
    return _run(CoverageMilestones(spark, output), [vaccinations], interval).result()


def watch_weekly_cases(
    spark: SparkSession,
    indicators: str,
    output: str,
    interval: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Publish weekly case totals as weeks close. If ``finish`` is set, also flush open weeks."""
    job = WeeklyCases(spark, output)
    _run(job, [indicators], interval)
    if finish:
        job.finish()
    return job.result()


def watch_outcomes(
    spark: SparkSession,
    vaccinations: str,
    indicators: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Join each coverage report to the case report dated 14 days later, once both have arrived."""
    return _run(
        OutcomeJoin(spark, output), [vaccinations, indicators], interval
    ).result()


def watch_delays(
    spark: SparkSession,
    vaccinations: str,
    indicators: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Monitor daily report volume, reporting delays and restatement counts."""
    return _run(
        ReportingDelays(spark, output), [vaccinations, indicators], interval
    ).result()


def _run(job: StreamJob, landing_dirs: list[str], interval: str | None) -> StreamJob:
    streams = (read_landing(job.spark, landing_dir) for landing_dir in landing_dirs)
    job.start(*streams, interval=interval).awaitTermination()
    return job
