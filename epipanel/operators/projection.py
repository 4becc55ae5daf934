"""Helpers for selecting, validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.errors import MissingColumnsError
from epipanel.functions.numbers import as_column, finite_or_null


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise an error naming the input and all missing columns if ``df`` lacks any ``columns``."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{description}: required columns are absent: {missing}"
        )


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns that have one of the given SQL types."""
    return [name for name, dtype in df.dtypes if dtype in types]


def select_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, replacing NaN and infinite values with null."""
    float_cols = columns_of_type(df, "double", "float")
    return df.select(
        *(
            finite_or_null(name).alias(name) if name in float_cols else as_column(name)
            for name in columns
        )
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(
        lambda a, b: a & b, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so it is evaluated once. Select it with an alias.

    Catalyst inlines a projected expression into every filter that uses it, but not a generator.
    """
    return F.explode(F.array(expr))


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each one's mapping key."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def wide_to_long(
    df: DataFrame, id_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot the non-id columns into (column name, numeric value) rows, keeping nulls."""
    measure_cols = [name for name in df.columns if name not in id_cols]
    numeric_exprs = (
        finite_or_null(as_column(name).try_cast("double")).alias(name)
        for name in measure_cols
    )
    return df.select(*id_cols, *numeric_exprs).unpivot(
        list(id_cols), None, variable_col, value_col
    )


def unpivot_checks(
    df: DataFrame,
    id_cols: Sequence[str],
    checks: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot each row's non-null check results into (check name, result) rows."""
    results = df.select(*id_cols, F.array(*checks.values()).alias("_results"))
    # Nearly all rows pass every check, so filter them out before the explode.
    flagged = results.filter(F.array_max("_results").isNotNull())
    exploded = flagged.select(
        *id_cols, F.posexplode("_results").alias("_check", value_col)
    )
    check_name = F.lit(list(checks))[F.col("_check")]
    return exploded.filter(F.col(value_col).isNotNull()).select(
        *id_cols, check_name.alias(label_col), value_col
    )
