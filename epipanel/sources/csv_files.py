"""Lossless Spark reads and writes of CSV files that share a header.

Spark's defaults trim whitespace, escape quotes with a backslash, truncate timestamps to
milliseconds and apply a schema by position. The options here override those defaults.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epipanel.functions.csv_text import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    parse_cell,
    parse_integer,
    parse_number,
)
from epipanel.functions.numbers import as_column
from epipanel.operators.projection import columns_of_type
from epipanel.sources.csv_batches import parse_numbers, parse_lines
from epipanel.sources.csv_records import check_lines, read_records
from epipanel.sources.file_order import number_records, with_file_metadata

# Types that can be inferred for a string column, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "enforceSchema": "false", "mode": "FAILFAST"}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    # Limit file size, because a multiline CSV file is read by a single task.
    "maxRecordsPerFile": "2000000",
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    columns: Collection[str] | None = None,
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files, parsing the columns listed in ``types`` and leaving the rest as strings.

    Missing-value tokens become null, as do non-numeric values in numeric columns. Malformed
    quoting, a wrong field count, a malformed date, or a header mismatch between files fails the
    read, so rows are never dropped or misaligned. Cells may contain line breaks.

    If ``columns`` is given, all other columns are pruned. ``position`` names a column of row
    numbers in file order, which is added unless the files already contain it.
    """
    raw_df, types = spark.read.options(**_READ_OPTIONS).csv(path), types or {}
    names = [
        n for n in raw_df.columns if columns is None or n in columns or n == position
    ]
    parsed_columns = [
        parse_cell(n, types.get(n, "string"), conventions).alias(n) for n in names
    ]
    if position in names:
        position = None
    lines_are_records, header = check_lines(spark, path, raw_df.columns)
    if not lines_are_records:
        records = read_records(spark, path, raw_df.columns, position)
        return records.select(
            [position, *parsed_columns] if position else parsed_columns
        )
    # Let Spark's reader handle mismatched or repeated headers, and single-column blank lines.
    use_arrow = header is not None and len(names) > 1
    scan = spark.read.text(path) if use_arrow else raw_df.select(parsed_columns)
    df = with_file_metadata(scan) if position else scan
    if use_arrow:
        selected_types = {name: types.get(name, "string") for name in names}
        data_lines = df.filter(~F.col("value").isin("", header))
        df = parse_lines(data_lines, raw_df.columns, selected_types, conventions)
    if position is None:
        return df
    return number_records(df, position).select(position, *map(as_column, names))


def infer_numeric_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of ``INFERRED_TYPES`` that fits all its values."""
    names = columns_of_type(df, "string")
    if not names:
        return df
    strings_df = df.select(
        *(as_column(name).alias(f"c{index}") for index, name in enumerate(names))
    )
    partition_types = strings_df.mapInArrow(
        _infer_type_indices, "slot bigint, width bigint"
    )
    type_indices = dict(partition_types.groupBy("slot").agg(F.max("width")).collect())
    types = [INFERRED_TYPES[type_indices.get(index, 1)] for index in range(len(names))]
    casts = {
        name: as_column(name).cast(dtype)
        for name, dtype in zip(names, types, strict=True)
    }
    return df.withColumns(casts)


def inferred_type(value: Column) -> Column:
    """Return an aggregate expression for the name of the narrowest type that fits every value.

    ``value`` is a string column with nulls for missing values. Integer columns that contain nulls
    are inferred as 'double', since that is how most consumers read them.
    """
    type_index = (
        F.when(value.isNull(), 1)
        .when(parse_integer(value).isNotNull(), 0)
        .when(parse_number(value).isNotNull(), 1)
        .otherwise(2)
    )
    return F.get(F.lit(list(INFERRED_TYPES)), F.coalesce(F.max(type_index), F.lit(1)))


def read_written_csv(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written with ``WRITE_OPTIONS`` losslessly, preserving strings like '' and 'NA'."""
    # Spark substitutes the null token for an unquoted empty cell. With a token that matches no
    # real value, a quoted empty cell remains an empty string.
    options = {
        **_READ_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(list(folders))


def _infer_type_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each column's :func:`inferred_type` in a partition, as an ``INFERRED_TYPES`` index."""
    type_indices = {}
    for batch in filter(len, batches):
        for column_index, strings in enumerate(batch.columns):
            type_index = type_indices.get(column_index, 0)
            if type_index == 0 and not _all_integers(strings):
                type_index = 1
            if (
                type_index == 1
                and parse_numbers(strings.unique().drop_null()).null_count
            ):
                type_index = 2
            type_indices[column_index] = type_index
    if type_indices:
        yield pa.record_batch(
            {"slot": list(type_indices), "width": list(type_indices.values())}
        )


def _all_integers(strings: pa.Array) -> bool:
    if (
        strings.null_count
        or pc.match_substring_regex(strings, r"\A[+-]?[0-9]+\z").false_count
    ):
        return False
    try:
        pc.ascii_ltrim(strings, "+").cast(pa.int64())
    except pa.ArrowInvalid:
        return False
    return True
