"""Entry points for updating stored tables. Each job is safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.columns import CASE_COLUMNS, DAY_KEY
from epipanel.maintenance.tables import CaseTable, CleanedSeries, VaccinationTable
from epipanel.sources.inputs import Source, open_rows


def merge_corrections(
    spark: SparkSession, vaccinations: Source, updates: Source, output: str
) -> DataFrame:
    """Merge updates into the vaccination table keyed by ISO code and date, and return its rows.

    ``vaccinations`` is read only on the first run, to initialize the table.
    """
    return _refresh_table(VaccinationTable(spark, output), vaccinations, updates)


def refresh_series(
    spark: SparkSession, vaccinations: Source, updates: Source, output: str
) -> DataFrame:
    """Apply updates to the stored cleaned series, and return its rows.

    ``vaccinations`` is read only on the first run, to initialize the series.
    """
    return _refresh_table(CleanedSeries(spark, output), vaccinations, updates)


def load_cases(spark: SparkSession, indicators: Source, output: str) -> DataFrame:
    """Load case reports into the month-partitioned table, and return a per-month change summary."""
    return CaseTable(spark, output).load(
        open_rows(spark, indicators, DAY_KEY + CASE_COLUMNS)
    )


def _refresh_table(
    table: VaccinationTable | CleanedSeries, vaccinations: Source, updates: Source
) -> DataFrame:
    spark = table.stored.spark
    if not table.stored.exists():
        table.start(open_rows(spark, vaccinations))
    table.apply(open_rows(spark, updates, position="update_id"))
    return table.read()
