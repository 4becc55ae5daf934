"""Lossless, globally sorted and wide-format CSV exports of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY
from epipanel.functions.csv_text import quote, null_if_missing
from epipanel.operators.projection import all_not_null, columns_of_type, select_finite
from epipanel.operators.series import Series
from epipanel.panel import get_latest_daily_reports
from epipanel.session import materialize, get_shuffle_parallelism
from epipanel.sources.file_order import number_records, with_file_metadata
from epipanel.sources.inputs import Source, open_rows
from epipanel.sources.store import StoredTable

SHEET_SIZE = 250

# Spark pads part numbers to five digits, so file name order matches row order up to this limit.
_MAX_ORDERED_FILES = 100_000


def export_reports(spark: SparkSession, reports: Source, output: str) -> StoredTable:
    """Export reports as UTF-8 CSV, with empty cells for nulls and non-finite numbers."""
    df = open_rows(spark, reports)
    return StoredTable(spark, output).replace(select_finite(df, df.columns), "csv")


def import_reports(export: StoredTable) -> DataFrame:
    """Read an export like any CSV input: by column name, with tokens such as 'NA' as null."""
    df = export.read()
    string_columns = columns_of_type(df, "string")
    return df.withColumns({name: null_if_missing(name) for name in string_columns})


def export_sorted_panel(
    spark: SparkSession, reports: Source, output: str
) -> StoredTable:
    """Export reports as CSV files that, read in name order, run by location, date and row_id."""
    df = open_rows(spark, reports)
    sort_keys = [F.asc_nulls_last(name) for name in (*DAY_KEY, "row_id")]
    sorted_df = select_finite(df, df.columns).orderBy(*sort_keys)
    if get_shuffle_parallelism(spark) > _MAX_ORDERED_FILES:
        partitioned = sorted_df.repartitionByRange(_MAX_ORDERED_FILES, *sort_keys)
        sorted_df = partitioned.sortWithinPartitions(*sort_keys)
    return StoredTable(spark, output).replace(sorted_df, "csv")


def export_positions(export: StoredTable) -> DataFrame:
    """Return the 1-based position of each report across the files of an export."""
    records = with_file_metadata(export.read().select("row_id", *DAY_KEY))
    return number_records(records, "position").select("position", "row_id", *DAY_KEY)


def export_case_matrix(
    spark: SparkSession, indicators: Source, output: str, sheet_size: int = SHEET_SIZE
) -> StoredTable:
    """Export daily new cases as wide CSV files, with a row per date and a column per location."""
    reports = open_rows(spark, indicators, [*DAY_KEY, "new_cases"])
    layout = build_sheet_layout(reports, sheet_size)
    return write_sheets(build_case_matrix(reports, layout), layout, output)


def build_sheet_layout(
    indicators: DataFrame, sheet_size: int = SHEET_SIZE
) -> DataFrame:
    """Assign each reporting location a ``sheet`` and column index (``slot``), in name order."""
    locations = materialize(
        indicators.filter(all_not_null(DAY_KEY)).select("location").distinct()
    )
    ranked = (
        Series.of(locations, [], ["location"]).running_total(F.lit(1), "place").rows()
    )
    index = F.col("place") - 1
    slots = ranked.select(
        "location",
        (F.floor(index / sheet_size) + 1).alias("sheet"),
        (index % sheet_size).cast("int").alias("slot"),
    )
    window = Window.partitionBy("sheet")
    bounds = {
        "first_location": F.min("location").over(window),
        "last": F.max("slot").over(window),
    }
    return materialize(slots.withColumns(bounds))


def build_case_matrix(indicators: DataFrame, layout: DataFrame) -> DataFrame:
    """Pivot new cases into a ``cells`` array per sheet and reported date, null where missing."""
    joined = get_latest_daily_reports(indicators, ["new_cases"]).join(
        layout, "location"
    )
    grouped = joined.groupBy("sheet", "date", "first_location", "last").agg(
        F.sort_array(F.collect_list(F.struct("slot", "new_cases"))).alias("filled")
    )
    sparse_cells = F.col("filled")

    def left_pad_cell(cell: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(sparse_cells, index - 1)["slot"], F.lit(-1))
        return F.array_append(
            _null_array(cell["slot"] - previous_slot - 1), cell["new_cases"]
        )

    trailing_nulls = _null_array(F.col("last") - F.element_at(sparse_cells, -1)["slot"])
    cells = F.concat(
        F.flatten(F.transform(sparse_cells, left_pad_cell)), trailing_nulls
    )
    return grouped.select("sheet", "date", "first_location", cells.alias("cells"))


def write_sheets(matrix: DataFrame, layout: DataFrame, output: str) -> StoredTable:
    """Write one file per ``sheet=<n>`` partition, with a header and rows sorted by date.

    Each sheet has different columns, so the CSV lines are built here and written as text.
    """
    names = F.transform(
        F.sort_array(F.collect_list("location")), lambda name: quote(name)
    )
    headers = layout.groupBy("sheet").agg(
        F.concat_ws(",", F.lit("date"), names).alias("line")
    )
    csv_values = F.array_join(F.col("cells").cast("array<string>"), ",", "")
    data_lines = matrix.select(
        "sheet", "date", F.concat_ws(",", "date", csv_values).alias("line")
    )
    lines = (
        headers.unionByName(data_lines, allowMissingColumns=True)
        .repartition("sheet")
        .sortWithinPartitions("sheet", F.asc_nulls_first("date"))
        .select("line", "sheet")
    )
    return StoredTable(matrix.sparkSession, output).replace(
        lines, "text", partition_by="sheet"
    )


def _null_array(length: Column) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), length)
