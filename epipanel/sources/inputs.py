"""Readers for job inputs in any supported source format."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import COLUMN_TYPES
from epipanel.errors import EpipanelError
from epipanel.functions.csv_text import DEFAULT_PARSE_OPTIONS, ParseOptions, parse_cell
from epipanel.functions.numbers import as_column
from epipanel.sources.csv_files import read_csv
from epipanel.sources.csv_lines import read_lines
from epipanel.sources.files import Folder
from epipanel.sources.store import StoredTable

CATALOG_PREFIX = "table:"
REPORT_TABLES = ("vaccinations", "indicators")
CASE_LINE_TABLES = ("new_case_lines", "total_case_lines")

# A DataFrame, "table:<catalog name>", or a path to an upstream job's output, Parquet or CSV.
Source = DataFrame | str


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = REPORT_TABLES
) -> dict[str, DataFrame]:
    """Read tables from ``data_dir`` into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_reports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``vaccinations`` and ``indicators`` tables from ``data_dir``, in that order."""
    return list(read_tables(spark, data_dir).values())


def read_case_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the wide-format lines tables for new cases and total cases, in that order."""
    return list(read_tables(spark, data_dir, CASE_LINE_TABLES).values())


def open_rows(
    spark: SparkSession,
    source: Source,
    columns: Collection[str] | None = None,
    position: str | None = "row_id",
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Load a table of reports, matching known columns by name and casting to their standard types.

    The last report is determined by file order, which the ``position`` column records: CSV rows
    are numbered, and previously ingested rows use their ``line_id``. Numbering materializes the
    rows, so pass the required ``columns`` of a wide CSV file to prune the rest.
    """
    df = _open_typed(spark, source)
    if df is None:
        return read_csv(
            spark,
            source,
            COLUMN_TYPES,
            columns=columns,
            conventions=conventions,
            position=position,
        )
    column_exprs = {
        name: (
            parse_cell(name, target_type, conventions)
            if dtype == "string"
            else F.col(name).cast(target_type)
        )
        for name, dtype in df.dtypes
        if (target_type := COLUMN_TYPES.get(name, dtype)) != dtype
    }
    if position and position not in df.columns and "line_id" in df.columns:
        column_exprs[position] = F.col("line_id")
    return df.withColumns(column_exprs)


def open_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load a lines table from raw CSV files or from an existing lines table."""
    if isinstance(source, str) and not source.startswith(CATALOG_PREFIX):
        stored_table = StoredTable(spark, source)
        if stored_table.exists() and stored_table.file_format() != "parquet":
            return read_lines(spark, *stored_table.folders())
    df = _open_typed(spark, source)
    return read_lines(spark, source) if df is None else df


def fingerprint(spark: SparkSession, source: Source) -> str | None:
    """Return a fingerprint for detecting source changes, or None if the path does not exist.

    Files are hashed by path, size and modification time, so their contents are not read.
    DataFrames and catalog tables are hashed by content.
    """
    if isinstance(source, DataFrame) or source.startswith(CATALOG_PREFIX):
        df = _open_typed(spark, source)
    elif Folder(spark, source).exists():
        files = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
        df = files.drop("content")
    else:
        return None
    # Summing the hashes in three bit ranges is exact and avoids per-row decimal arithmetic.
    hashes = df.select(F.xxhash64(*map(as_column, df.columns)).alias("hash"))
    low_parts = [F.shiftright("hash", shift).bitwiseAND(2**21 - 1) for shift in (0, 21)]
    count, *sums = hashes.agg(
        F.count("*"), *map(F.sum, [*low_parts, F.shiftright("hash", 42)])
    ).first()
    checksum = (
        sum(part << 21 * index for index, part in enumerate(sums)) if count else None
    )
    return f"{count}:{checksum}"


def _open_typed(spark: SparkSession, source: Source) -> DataFrame | None:
    """Load a source that has its own schema, or return None if it is raw text."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    folder = Folder(spark, source)
    stored_table = StoredTable(spark, source)
    if not folder.exists():
        raise EpipanelError(f"the input {source} does not exist")
    if stored_table.was_begun():
        return stored_table.read()
    if (folder.first_data_file() or "").endswith(".parquet"):
        return spark.read.parquet(source)
    return None
