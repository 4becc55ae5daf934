"""Parallel detection and validation of CSV records, without reading a whole file in one task.

Spark's reader treats everything after an unclosed quote as a single cell, and misses wrong field
counts once columns are pruned. This module validates every record first. A line starts inside a
quoted cell if and only if an odd number of quotes precedes it in its file. That count is a running
total, so even files with multiline records can be read in splits.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.errors import MalformedInputError
from epipanel.functions.csv_text import field_count, field_text, split_fields
from epipanel.operators.projection import evaluate_once
from epipanel.operators.series import Series
from epipanel.session import materialize
from epipanel.sources.file_order import (
    FILE_PATH,
    SPLIT_START,
    number_records,
    with_file_metadata,
)

_RECORD_KEY = (FILE_PATH, "start")


def check_lines(
    spark: SparkSession, path: str, columns: list[str]
) -> tuple[bool, str | None]:
    """Check that every non-empty line has one correctly quoted field for each of ``columns``.

    Return ``(is_valid, header)``. The header line is None unless the check passes and the header
    matches ``columns``, starts every file and occurs nowhere else.
    """
    lines = with_file_metadata(spark.read.text(path)).filter(F.col("value") != "")
    if (first_row := lines.first()) is None:
        return True, None
    header = first_row.value
    indexed_df = lines.withColumn("turn", F.monotonically_increasing_id())
    is_header = F.col("value") == header
    split_stats = indexed_df.groupBy(FILE_PATH, SPLIT_START).agg(
        F.bool_and(field_count("value").eqNullSafe(len(columns))).alias("sound"),
        F.count_if(is_header).alias("headers"),
        F.min_by(is_header, "turn").alias("headed"),
    )
    file_stats = split_stats.groupBy(FILE_PATH).agg(
        F.bool_and("sound").alias("sound"),
        (F.min_by("headed", SPLIT_START) & (F.sum("headers") == 1)).alias("headed"),
    )
    is_valid, has_common_header = file_stats.agg(
        F.bool_and("sound"), F.bool_and("headed")
    ).first()
    return is_valid, (
        header
        if is_valid and has_common_header and list(csv.reader([header])) == [columns]
        else None
    )


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str], position: str | None
) -> DataFrame:
    """Read data records as string columns, adding row numbers in ``position`` if it is given.

    Malformed quoting, a wrong field count or a header that differs from the first file's fails
    the read. The error reports the file and the line on which the record starts.
    """
    scan = with_file_metadata(spark.read.text(path, lineSep="\n"))
    lines = materialize(_with_record_starts(number_records(scan, in_file="line_no")))
    _fail_on_malformed_records(
        _find_badly_quoted_records(lines), F.lit("broken quoting")
    )

    fields = evaluate_once(split_fields("value")).alias("fields")
    records = (
        _concat_record_lines(lines)
        .filter(F.col("value") != "")
        .select(*_RECORD_KEY, fields)
    )
    headers = records.groupBy(FILE_PATH).agg(
        F.min(F.struct("start", "fields")).alias("first")
    )
    headers = materialize(headers.select(FILE_PATH, "first.*"))
    expected_header = F.lit(headers.orderBy(FILE_PATH).first().fields)
    _fail_on_malformed_records(
        headers.filter(F.col("fields") != expected_header), F.lit("a different header")
    )
    field_count_error = F.format_string(
        f"%d fields instead of {len(columns)}", F.size("fields")
    )
    _fail_on_malformed_records(
        records.filter(F.size("fields") != len(columns)), field_count_error
    )

    data_records = records.join(headers, list(_RECORD_KEY), "left_anti")
    cells = [
        field_text(F.col("fields")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    if position is None:
        return data_records.select(cells)
    numbered_df = (
        Series.of(data_records, [], _RECORD_KEY)
        .running_total(F.lit(1), "number")
        .rows()
    )
    return numbered_df.select(F.col("number").alias(position), *cells)


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``start`` (the record's first line number) and ``open`` (the line ends inside quotes)."""
    quote_counts = lines.withColumn("quotes", F.regexp_count("value", F.lit('"')))
    running_totals = (
        Series.of(quote_counts, [FILE_PATH], ["line_no"])
        .running_total("quotes", "so_far")
        .rows()
    )
    start = F.when(
        (F.col("so_far") - F.col("quotes")) % 2 == 0, F.col("line_no")
    ).alias("start")
    has_open_quote = (F.col("so_far") % 2 == 1).alias("open")
    marked_lines = running_totals.select(
        FILE_PATH, "line_no", "value", start, has_open_quote
    )
    return (
        Series.of(marked_lines, [FILE_PATH], ["line_no"]).forward_fill(["start"]).rows()
    )


def _find_badly_quoted_records(lines: DataFrame) -> DataFrame:
    """Find records with malformed or unclosed quotes, before their lines are concatenated."""
    opening_quote = F.when(F.col("start") < F.col("line_no"), '"').otherwise("")
    balanced_line = _strip_carriage_return(
        F.concat(opening_quote, "value", F.when(F.col("open"), '"').otherwise(""))
    )
    last_lines = lines.groupBy(FILE_PATH).agg(
        F.max(F.struct("line_no", "start", "open")).alias("last")
    )
    unclosed_records = last_lines.filter("last.open").select(FILE_PATH, "last.start")
    return (
        lines.filter(F.isnull(split_fields(balanced_line)))
        .select(*_RECORD_KEY)
        .union(unclosed_records)
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    is_single_line = (F.col("start") == F.col("line_no")) & ~F.col("open")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy(*_RECORD_KEY)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records = (
        lines.filter(is_single_line)
        .select(*_RECORD_KEY, "value")
        .union(multiline_records)
    )
    return records.withColumn("value", _strip_carriage_return(F.col("value")))


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _fail_on_malformed_records(records: DataFrame, reason: Column) -> None:
    if (
        first_error := records.select(reason, *_RECORD_KEY)
        .orderBy(*_RECORD_KEY)
        .first()
    ):
        raise MalformedInputError("{} in {}, line {}".format(*first_error))
