"""Query wrappers that run the batch jobs against a data directory.

Each runs its job end to end, writes to a new scratch directory and returns the stored output.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.csv_text import ISO_DATE, MISSING_TOKENS, ParseOptions
from epipanel.plans import exports, stages
from epipanel.session import materialize, new_scratch_path
from epipanel.sources.inputs import read_case_lines, read_reports, read_table
from epipanel.sources.store import StoredTable

FIRST_RELEASE_CUTOFF = datetime(2021, 10, 1, tzinfo=UTC)
LENIENT_CONVENTIONS = ParseOptions(
    date_formats=(ISO_DATE, "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "yyyyMMdd"),
    missing_tokens=(*MISSING_TOKENS, "null", "unknown", "-"),
)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vaccination reports to CSV and read them back."""
    vaccinations = read_table(spark, data_dir, "vaccinations")
    export = exports.export_reports(
        spark, vaccinations, new_scratch_path(spark, "export")
    )
    return exports.import_reports(export)


def sorted_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vaccination reports sorted by location and date, and return their positions."""
    vaccinations = read_table(spark, data_dir, "vaccinations")
    export = exports.export_sorted_panel(
        spark, vaccinations, new_scratch_path(spark, "sorted")
    )
    return exports.export_positions(export)


def case_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily new cases in wide format, 250 locations per sheet, and return the matrix."""
    indicators = read_table(spark, data_dir, "indicators")
    layout = exports.build_sheet_layout(indicators)
    matrix = materialize(exports.build_case_matrix(indicators, layout))
    exports.write_sheets(matrix, layout, new_scratch_path(spark, "sheets"))
    return matrix
