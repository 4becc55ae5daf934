"""Parsers for the two delivery formats: long vaccination files and wide case matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import VACCINATION_MEASURES
from epipanel.functions.csv_text import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    field_text,
    parse_cell,
    parse_number,
    null_if_missing,
)
from epipanel.operators.projection import (
    evaluate_once,
    require_columns,
    union_with_label,
    wide_to_long,
)
from epipanel.session import materialize, create_small_dataframe
from epipanel.sources.csv_lines import (
    LINE_COLUMNS,
    REJECTED_SCHEMA,
    accepted,
    check_long_lines,
    check_wide_lines,
    explode_cells_with_headers,
    select_rejected_lines,
    unpivot_wide_lines,
)

_TYPES = {
    "location": "string",
    "iso_code": "string",
    **dict.fromkeys(VACCINATION_MEASURES, "double"),
}


def parse_deliveries(
    lines: DataFrame,
    origin: Sequence[str] = ("line_id", "file_name"),
    options: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Parse a lines table into typed reports with their ``origin`` columns, and rejected lines."""
    validated = check_long_lines(lines, _TYPES, options)
    columns = [*origin, "location", "iso_code", "date", *VACCINATION_MEASURES]
    return accepted(validated).select(*columns), select_rejected_lines(validated)


def read_matrix(
    matrix: DataFrame, value_col: str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """Unpivot a wide matrix to one row per cell, and return it with the rejected lines.

    ``matrix`` is a lines table, or a table that already has ``date`` and a column per location.
    """
    if set(LINE_COLUMNS) <= set(matrix.columns):
        validated = check_wide_lines(matrix, options)
        return unpivot_wide_lines(validated, value_col, options), select_rejected_lines(
            validated
        )
    require_columns(matrix, ["date"], f"the matrix of {value_col}")
    date = F.col("date").cast("date")
    if dict(matrix.dtypes)["date"] == "string":
        date = parse_cell("date", "date", options)
    # Rows can be exact duplicates. A materialized id lets even those be distributed across tasks.
    keys = {"date": date, "line_id": F.monotonically_increasing_id()}
    long_df = wide_to_long(
        materialize(matrix.withColumns(keys)), list(keys), "location", value_col
    )
    return long_df, create_small_dataframe(matrix.sparkSession, [], REJECTED_SCHEMA)


def parse_measure_cells(
    long_sources: Mapping[str, DataFrame],
    wide_sources: Mapping[str, tuple[DataFrame, str]],
    options: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per measure cell of the named lines tables, and the rejected lines.

    Each wide source is paired with the name of its measure. A cell's ``status`` is 'number' for a
    numeric value, 'missing' for a value the sender marked as missing, and 'spoiled' otherwise.
    """
    validated = {}
    cells = {}
    header = F.col("cell.names")
    for source, lines in long_sources.items():
        validated[source] = check_long_lines(
            lines,
            {"location": "string"},
            options,
            names=F.transform("names", _measure_name_or_null),
        )
        exploded = accepted(validated[source]).select(
            "line_id", "location", "date", explode_cells_with_headers()
        )
        cells[source] = exploded.withColumn("measure", header).dropna(subset="measure")
    for source, (lines, measure) in wide_sources.items():
        validated[source] = check_wide_lines(lines, options)
        exploded = (
            accepted(validated[source])
            .select("line_id", "date", explode_cells_with_headers())
            .filter("slot > 0")
        )
        cells[source] = exploded.withColumns(
            {"location": header, "measure": F.lit(measure)}
        )

    text = evaluate_once(null_if_missing(field_text(F.col("cell.fields")), options))
    status = F.when(F.isnull("text"), "missing").when(F.isnull("value"), "spoiled")
    parsed_df = (
        union_with_label(cells)
        .withColumn("text", text)
        .withColumns({"position": F.col("slot") + 1, "value": parse_number("text")})
        .withColumn("status", status.otherwise("number"))
    )
    columns = (
        "source",
        "line_id",
        "position",
        "location",
        "date",
        "measure",
        "value",
        "status",
    )
    rejected_df = union_with_label(
        {source: select_rejected_lines(lines) for source, lines in validated.items()}
    )
    return parsed_df.select(*columns), rejected_df


def _measure_name_or_null(name: Column, slot: Column) -> Column:
    """Return the header name if it is the first occurrence of a vaccination measure, else null."""
    is_first = F.array_position("names", name) == slot + 1
    return F.when(name.isin(*VACCINATION_MEASURES) & is_first, name)
