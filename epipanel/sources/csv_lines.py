"""Line-by-line parsing and validation of CSV files whose headers may differ.

Files are loaded into a *lines table*: ``line_id`` (position across all files), ``file_name``,
``line_no`` (line 1 is the header) and ``line``. Multiline records are not supported. A *long* file
has a column per measure; a *wide* file has the date first and then a column per location.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.errors import MalformedInputError
from epipanel.functions.csv_text import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    field_text,
    parse_cell,
    parse_date,
    split_fields,
    null_if_missing,
)
from epipanel.operators.joins import lookup_join
from epipanel.operators.projection import evaluate_once
from epipanel.sources.file_order import FILE_PATH, number_records, with_file_metadata
from epipanel.sources.files import Folder

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
REJECTED_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, reason string, line string"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder recursively, into a lines table."""
    scan = spark.read.text(path, recursiveFileLookup=True)
    return number_lines(with_file_metadata(scan), path)


def number_lines(scan: DataFrame, path: str, ordered_ids: bool = True) -> DataFrame:
    """Build a lines table from a text scan of ``path``, with file names relative to ``path``.

    If ``ordered_ids`` is false, ``line_id`` is a hash, which avoids sorting the files.
    """
    numbered_df = number_records(scan, "line_id" if ordered_ids else None, "line_no")
    line_id = F.col("line_id") if ordered_ids else F.xxhash64(FILE_PATH, "line_no")
    file_name = _relative_name(Folder(scan.sparkSession, path).path)
    return numbered_df.select(line_id, file_name, "line_no", "value").toDF(
        *LINE_COLUMNS
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file with a non-empty, correctly quoted header."""
    first_lines = lines.filter(F.col("line_no") == 1).groupBy("file_name")
    headers = first_lines.agg(F.min_by("line", "line_id").alias("line"))
    fields = split_fields(F.nullif("line", F.lit("")))
    names = F.transform(fields, field_text)
    return headers.select("file_name", names.alias("names")).filter(
        F.col("names").isNotNull()
    )


def parse_data_lines(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Split non-empty data lines into ``fields`` and flag structural errors in ``reason``.

    ``reason`` is null for a correctly quoted line with the same field count as its header. Each
    keyword argument adds a column that is computed once per file from the header's ``names``.
    """
    header_columns = {"width": F.size("names"), **header_exprs}
    headers = parse_file_headers(lines).select(
        "file_name", *(c.alias(n) for n, c in header_columns.items())
    )
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = evaluate_once(split_fields("line")).alias("fields")
    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    joined_df = lookup_join(data_lines, headers, ["file_name"], "line_id")
    return joined_df.select("*", fields).withColumn("reason", reason)


def check_long_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
    **header_exprs: Column,
) -> DataFrame:
    """Validate long-format data lines, adding ``date``, ``reason`` and the columns in ``types``.

    Types must be string or double. Columns are matched by exact name, using the first occurrence
    of a duplicate; a column missing from a file is null. The result retains ``fields``, and
    ``header_exprs`` is handled as in :func:`parse_data_lines`.
    """
    names = ["date", *types]
    field_indices = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in names)
    )
    cells = (
        F.get("fields", F.col("places")[i]).alias(name) for i, name in enumerate(names)
    )
    parsed_df = parse_data_lines(lines, places=field_indices, **header_exprs)
    # As with ``evaluate_once``, the generator prevents re-evaluating each lookup wherever it is used.
    extracted_df = parsed_df.select("*", F.inline(F.array(F.struct(*cells))))
    values = (
        parse_cell(
            field_text(name) if dtype == "string" else name, dtype, conventions
        ).alias(name)
        for name, dtype in types.items()
    )
    checked_df = _with_checked_date(extracted_df, F.col("date"), conventions)
    return checked_df.select(
        *LINE_COLUMNS, "reason", "date", *values, "fields", *header_exprs
    )


def check_wide_lines(
    lines: DataFrame, conventions: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Validate wide-format data lines, adding ``date``, ``reason``, ``fields`` and header ``names``.

    The date is the key for the whole line, so missing-value tokens apply to it only if the caller
    has overridden the defaults.
    """
    if set(conventions.missing_tokens) == set(DEFAULT_PARSE_OPTIONS.missing_tokens):
        conventions = replace(conventions, missing_tokens=())
    parsed_df = parse_data_lines(lines, names=F.col("names"))
    return _with_checked_date(parsed_df, F.get("fields", 0), conventions)


def unpivot_wide_lines(
    checked_df: DataFrame,
    value_column: str,
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Unpivot accepted wide-format lines to one row per line and location, including empty cells."""
    cells = accepted(checked_df).select("line_id", "date", explode_cells_with_headers())
    return cells.filter(F.col("slot") > 0).select(
        "line_id",
        "slot",
        "date",
        F.col("cell.names").alias("location"),
        parse_cell(F.col("cell.fields"), "double", conventions).alias(value_column),
    )


def explode_cells_with_headers() -> Column:
    """Explode ``names`` and ``fields`` into a zero-based ``slot`` and a ``cell`` struct per field."""
    return F.posexplode(F.arrays_zip("names", "fields")).alias("slot", "cell")


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return checked_df.filter(F.col("reason").isNull())


def select_rejected_lines(checked_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their position, reason and raw text."""
    rejected_df = checked_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("line_id", "file_name", "line_no", "reason", "line")


def fail_on_bad_date(rejected_df: DataFrame) -> None:
    """Enforce strict mode by raising on the first line rejected for a malformed date, if any."""
    first_error = (
        rejected_df.filter(F.col("reason") == "bad_date").orderBy("line_id").first()
    )
    if first_error is not None:
        raise MalformedInputError(
            f"malformed date in {first_error.file_name}, line {first_error.line_no}"
        )


def _with_checked_date(
    parsed_df: DataFrame, raw_date: Column, conventions: ParseOptions
) -> DataFrame:
    df = parsed_df.withColumn(
        "date_text", evaluate_once(null_if_missing(raw_date, conventions))
    )
    df = df.withColumn("date", evaluate_once(parse_date("date_text", conventions)))
    is_malformed = F.col("date_text").isNotNull() & F.col("date").isNull()
    return df.withColumn(
        "reason", F.coalesce("reason", F.when(is_malformed, "bad_date"))
    )


def _relative_name(root: str) -> Column:
    """Return the URL-decoded path relative to ``root``, or the file name if ``root`` is the file."""
    scheme_and_host = r"^[a-zA-Z][\w+.-]*:(//[^/]*)?"
    encoded_path = F.regexp_replace(FILE_PATH, scheme_and_host, "")
    full_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        full_path, F.lit(len(re.sub(scheme_and_host, "", root)) + 2)
    )
    return F.coalesce(
        F.nullif(relative_path, F.lit("")), F.substring_index(full_path, "/", -1)
    )
