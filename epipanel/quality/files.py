"""Data quality checks for raw CSV files loaded as one row per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.csv_text import null_if_missing
from epipanel.operators.projection import union_with_label
from epipanel.sources.csv_files import inferred_type
from epipanel.sources.csv_lines import (
    check_long_lines,
    check_wide_lines,
    parse_data_lines,
    parse_file_headers,
    select_rejected_lines,
)


def find_rejected_lines(
    wide_sources: Mapping[str, DataFrame], long_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each source line that cannot be loaded, with its first rejection reason.

    The reasons are 'no_header', 'bad_quoting', 'field_count' and 'bad_date'. An invalid number
    is parsed as null and does not cause the line to be rejected.
    """
    checked = {name: check_wide_lines(lines) for name, lines in wide_sources.items()}
    checked |= {
        name: check_long_lines(lines, {}) for name, lines in long_sources.items()
    }
    return union_with_label(
        {name: select_rejected_lines(lines) for name, lines in checked.items()}
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, and count its present and missing values."""
    headers = parse_file_headers(lines).select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    valid_lines = parse_data_lines(lines).filter(F.col("reason").isNull())
    cells = valid_lines.select(
        "file_name", F.posexplode("fields").alias("index", "field")
    )
    values = cells.withColumn("value", null_if_missing("field"))
    profiles = values.groupBy("file_name", "index").agg(
        inferred_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("present"),
        F.count_if(F.isnull("value")).alias("missing"),
    )
    schemas = headers.join(profiles, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        *profiles.columns[2:],
    )
    return schemas.fillna({"inferred_type": "double", "present": 0, "missing": 0})
