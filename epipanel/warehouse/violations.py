"""Find primary key, foreign key and type violations in the raw sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import CODE_DAY_KEY
from epipanel.operators.keys import find_key_violations, orphan_rows
from epipanel.operators.projection import union_with_label
from epipanel.warehouse.schema import find_type_violations


def primary_key_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source's (iso_code, date) keys that contain nulls or are duplicated."""
    row_id_bounds = F.min("row_id").alias("first_row_id"), F.max("row_id").alias(
        "last_row_id"
    )
    return union_with_label(
        {
            name: find_key_violations(df, CODE_DAY_KEY, *row_id_bounds)
            for name, df in sources.items()
        }
    )


def foreign_key_orphans(
    sources: Mapping[str, DataFrame], locations: DataFrame
) -> DataFrame:
    """Return each source's rows whose ISO code is not in ``locations``, ignoring null codes."""

    def find_orphans(df: DataFrame) -> DataFrame:
        projected = df.select("row_id", "iso_code", "location", "date")
        return orphan_rows(projected, locations, "iso_code", "row_id")

    return union_with_label({name: find_orphans(df) for name, df in sources.items()})


def declared_type_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find each source's values that are too long, non-finite, out of range or fractional."""
    violations = {
        name: find_type_violations(df, df.columns) for name, df in sources.items()
    }
    return union_with_label(violations)
