"""Month-partitioned tables, where an upsert rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import month_start
from epipanel.operators.latest import get_latest_rows, upsert_latest
from epipanel.sources.store import StoredTable


def list_month_partitions(df: DataFrame) -> list[str]:
    """Return the month partition names in ``df``, collecting only one row per month."""
    months = df.select(month_start().alias("month")).distinct()
    return [
        month for (month,) in months.select(F.col("month").cast("string")).collect()
    ]


def overwrite_month_partitions(
    table: StoredTable, df: DataFrame, months: Collection[str] | None = None
) -> StoredTable:
    """Overwrite the given month partitions, or the whole table, with ``df`` in one commit."""
    return table.replace_partitions(
        df.withColumn("month", month_start()), "month", months
    )


def upsert_by_month(
    table: StoredTable, changes: DataFrame, keys: Sequence[str], order_col: str
) -> StoredTable:
    """Upsert ``changes``, keeping the row with the highest ``order_col`` for each key.

    The upsert is idempotent and does not rewrite files in unaffected partitions.
    """
    if not table.exists():
        return overwrite_month_partitions(
            table, get_latest_rows(changes, keys, order_col)
        )
    months = list_month_partitions(changes)
    if not months:
        return table
    merged = upsert_latest(table.read_partitions(months), changes, keys, order_col)
    return overwrite_month_partitions(table, merged, months)
