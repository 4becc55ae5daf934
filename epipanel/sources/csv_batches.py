"""Vectorized CSV parsing with Arrow inside Spark tasks.

Spark's CSV reader allocates several objects per cell, which dominates the cost for wide files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from epipanel.functions.csv_text import ParseOptions, parse_cell

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_lines(
    lines: DataFrame,
    header: Sequence[str],
    types: Mapping[str, str],
    conventions: ParseOptions,
) -> DataFrame:
    """Replace the ``value`` column with the parsed columns listed in ``types``.

    Each ``value`` must be a well-formed CSV record that matches ``header``. Cells are parsed with
    the same rules as :func:`parse_cell`, and row order is preserved.
    """
    passthrough_schema = lines.drop("value").schema
    null_values = ["", *conventions.missing_tokens]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = _cells(batch["value"], header, list(types), null_values)
            values = {
                n: parse_numbers(cells[n]) if types[n] == "double" else cells[n]
                for n in types
            }
            yield from pa.table(
                values | {name: batch[name] for name in passthrough_schema.names}
            ).to_batches()

    fields = [
        StructField(n, DoubleType() if types[n] == "double" else StringType())
        for n in types
    ]
    utf8_lines = lines.withColumn("value", F.make_valid_utf8("value"))
    parsed_df = utf8_lines.mapInArrow(
        parse_batches, StructType([*fields, *passthrough_schema])
    )
    unparsed_columns = [
        name for name, dtype in types.items() if dtype not in ("double", "string")
    ]
    return parsed_df.withColumns(
        {name: parse_cell(name, types[name], conventions) for name in unparsed_columns}
    )


def parse_numbers(strings: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Parse strings as doubles, returning null for anything that is not a finite decimal number."""
    decimals = pc.if_else(
        pc.match_substring_regex(strings, _DECIMAL_PATTERN), strings, None
    )
    values = pc.ascii_ltrim(decimals, "+").cast(pa.float64())
    return pc.if_else(pc.is_finite(values), values, None)


def _cells(
    lines: pa.Array, header: Sequence[str], columns: list[str], null_values: list[str]
) -> pa.Table:
    # The empty first line keeps Arrow from dropping a cell's leading byte order mark.
    csv_bytes = b"\n".join([b"", *lines.cast(pa.large_binary()).to_pylist(), b""])
    read_options = csv.ReadOptions(
        column_names=header, block_size=len(csv_bytes) + 1, use_threads=False
    )
    convert_options = csv.ConvertOptions(
        include_columns=columns,
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=null_values,
        strings_can_be_null=True,
    )
    return csv.read_csv(
        pa.py_buffer(csv_bytes), read_options, convert_options=convert_options
    )
