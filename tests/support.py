"""Shared test helpers: small test tables, DuckDB views and order-independent assertions."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import VACCINATION_MEASURES
from epipanel.expected_sql import INDICATOR_NUMERIC_COLUMNS, OBSERVATIONS_CTE
from epipanel.sources.files import Folder
from epipanel.sources.store import StoredTable

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_KEY_FIELDS = [
    ("location", pa.string()),
    ("iso_code", pa.string()),
    ("date", pa.date32()),
]
_MEASURE_FIELDS = [(name, pa.float64()) for name in VACCINATION_MEASURES]
_LINES_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
    }
)
SCHEMAS = {
    "vaccinations": pa.schema(
        [
            ("row_id", pa.int64()),
            *_KEY_FIELDS,
            *_MEASURE_FIELDS,
            ("source_note", pa.string()),
            ("received_at", _TIMESTAMP_TYPE),
        ]
    ),
    "indicators": pa.schema(
        [
            ("row_id", pa.int64()),
            *_KEY_FIELDS,
            ("continent", pa.string()),
            ("tests_units", pa.string()),
            *((name, pa.float64()) for name in INDICATOR_NUMERIC_COLUMNS),
            ("received_at", _TIMESTAMP_TYPE),
        ]
    ),
    "vaccination_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            *_KEY_FIELDS,
            *_MEASURE_FIELDS,
            ("withdrawn", pa.bool_()),
            ("issued_at", _TIMESTAMP_TYPE),
        ]
    ),
    "new_case_lines": _LINES_SCHEMA,
    "total_case_lines": _LINES_SCHEMA,
    "vaccination_lines": _LINES_SCHEMA,
}


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 2021-01-04 (day 0)."""
    return date(2021, 1, 4) + timedelta(days=int(number))


def utc_timestamp(days: float) -> datetime:
    """Return the timestamp ``days`` days after 00:00 UTC on day 0."""
    return datetime(2021, 1, 4, tzinfo=UTC) + timedelta(days=days)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from partial rows.

    By default, IDs count from 1, timestamps are the start of day 0 and other columns are null.
    """
    schema = SCHEMAS[name]
    defaults = {"received_at": utc_timestamp(0), "issued_at": utc_timestamp(0)}
    records = [
        {schema.names[0]: index, **defaults, **row} for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a raw table as a DataFrame from tuples matching the space-separated ``columns``."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return spark.createDataFrame(arrow_table(name, records))


def line_rows(files: Mapping[str, Sequence[str | None]]) -> list[dict]:
    """Build rows for a lines table. None entries are skipped but still consume a line number."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def lines_table(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Build a DataFrame with one row per line of the given files."""
    return spark.createDataFrame(arrow_table("vaccination_lines", line_rows(files)))


def write_data_dir(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all six raw tables as Parquet and return the folder. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_observations(data_dir: str) -> pd.DataFrame:
    """Query the observations in ``data_dir``, including location attributes, with DuckDB."""
    return run_sql(
        data_dir, f"WITH {OBSERVATIONS_CTE} SELECT * FROM observations"
    ).to_pandas()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``folder`` without newline translation and return the folder."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_files_recursive(folder: Path) -> list[Path]:
    """Recursively list all files and directories under ``folder``, sorted by path."""
    return sorted(folder.rglob("*"))


def list_data_files(stored_table: StoredTable) -> list[Path]:
    """List a stored table's current data files, sorted by path."""
    (folder,) = stored_table.folders()
    return sorted(Path(folder.removeprefix("file:")).rglob("part-*"))


def read_csv_records(stored_table: StoredTable) -> list[dict[str, str]]:
    """Read a stored table's CSV records in file order using Python's ``csv`` module."""
    buffers = (
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in list_data_files(stored_table)
    )
    return [record for buffer in buffers for record in csv.DictReader(buffer)]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a ``Counter`` of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def assert_rows(df: DataFrame, expected: Iterable[Sequence], *columns: str) -> None:
    """Assert that ``df`` has the expected rows in any order, checking only ``columns`` if given."""
    assert collect_row_counts(df, *columns) == Counter(map(tuple, expected))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    columns = zip(
        actual.column_names,
        _sort_for_comparison(actual),
        _sort_for_comparison(expected),
        strict=True,
    )
    for name, left, right in columns:
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def stored_frames(spark: SparkSession) -> Iterator[dict[str, list[DataFrame]]]:
    """Capture the DataFrames 'written' to stored tables or 'checkpointed' within the context."""
    captured = {"written": [], "checkpointed": []}
    df_class = type(spark.range(0))
    original_write = StoredTable._write
    original_checkpoint = df_class.checkpoint

    def record_write(stored_table: StoredTable, current, df: DataFrame, *options):
        captured["written"].append(df)
        return original_write(stored_table, current, df, *options)

    def record_checkpoint(df: DataFrame) -> DataFrame:
        captured["checkpointed"].append(df.alias("unexecuted"))
        return original_checkpoint(df)

    with mock.patch.object(StoredTable, "_write", record_write):
        with mock.patch.object(df_class, "checkpoint", record_checkpoint):
            yield captured


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_permanent_failure(df: DataFrame, column: str = "id") -> DataFrame:
    """Wrap ``df`` so that evaluating a non-null value of ``column`` always fails the job."""
    failure = F.when(F.col(column).isNotNull(), F.raise_error("planted failure"))
    return df.withColumn(column, failure.otherwise(F.col(column)))


def inject_transient_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that the first task attempt for partition 0 fails."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        context = TaskContext.get()
        if (context.partitionId(), context.attemptNumber()) == (0, 0):
            raise OSError("planted failure")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def stop_at_commit(table_name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before a commit to ``table_name``, or just after if ``after``."""
    original_create_text = Folder.create_text

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table_name}")
        if after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("planted stop")

    with mock.patch.object(Folder, "create_text", create_or_fail):
        yield


def _sort_for_comparison(data: pa.Table) -> list[pa.ChunkedArray]:
    """Sort rows by non-float scalar columns, then by rounded floats, and return the columns."""
    exact_keys, float_keys = [], []
    for column in data.columns:
        if pa.types.is_floating(column.type):
            mantissa, exponent = np.frexp(column.to_numpy())
            float_keys.append(np.ldexp(np.around(mantissa, 11), exponent))
        elif not pa.types.is_list(column.type):
            exact_keys.append(column)
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + float_keys)}
    )
    indices = pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    return data.take(indices).columns
