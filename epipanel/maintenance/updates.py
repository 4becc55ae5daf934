"""Corrections to vaccination reports and their change log.

An update replaces, inserts or deletes an entire daily record. Updatable tables store *entries*: a
key, its measures, a ``precedence`` and a ``withdrawn`` flag. Withdrawn records are retained as
tombstones, so an older update that arrives out of order cannot restore them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY, VACCINATION_MEASURES
from epipanel.operators.joins import fits_broadcast
from epipanel.operators.projection import all_not_null
from epipanel.panel import get_latest_daily_reports, select_keyed_reports
from epipanel.session import materialize

# Original reports have lower precedence than any update.
_ORIGINAL_PRECEDENCE = -(2**63)
IS_UPDATE = f"precedence > {_ORIGINAL_PRECEDENCE}"


def build_base_entries(
    vaccinations: DataFrame,
    entity_col: str,
    measures: Sequence[str] = VACCINATION_MEASURES,
) -> DataFrame:
    """Convert the latest reports to entries with lower precedence than any update."""
    metadata_cols = {
        "precedence": F.lit(_ORIGINAL_PRECEDENCE),
        "withdrawn": F.lit(False),
    }
    return get_latest_daily_reports(vaccinations, measures, entity_col).withColumns(
        metadata_cols
    )


def build_update_entries(
    updates: DataFrame, entity_col: str, measures: Sequence[str] = VACCINATION_MEASURES
) -> DataFrame:
    """Convert updates with a non-null entity and date to entries, without deduplicating keys."""
    keyed = select_keyed_reports(
        updates, [*measures, "withdrawn"], entity_col, order="update_id"
    )
    return keyed.withColumnRenamed("update_id", "precedence").fillna(
        False, subset="withdrawn"
    )


def get_active_rows(entries: DataFrame, entity_col: str) -> DataFrame:
    """Return the entries that are not withdrawn, with the applied ``update_id``, if any."""
    update_id = F.nullif("precedence", F.lit(_ORIGINAL_PRECEDENCE)).alias("update_id")
    active_rows = entries.filter(~F.col("withdrawn"))
    return active_rows.select(entity_col, "date", *VACCINATION_MEASURES, update_id)


def get_missing_key_rows(df: DataFrame, entity_col: str = "location") -> DataFrame:
    """Return rows with a null entity or date, tagged with a quarantine ``reason``."""
    reason = F.when(F.isnull(entity_col), f"null_{entity_col}").otherwise("null_date")
    return df.filter(~all_not_null([entity_col, "date"])).select(
        reason.alias("reason"), "*"
    )


def build_change_log(vaccinations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update's effect and changed measures per updated location and date."""
    distinct_updates = build_update_entries(updates, "location").distinct()
    latest_updates = distinct_updates.groupBy(*DAY_KEY).agg(
        F.max("precedence").alias("update_id"),
        F.count("*").alias("updates"),
        F.max_by("withdrawn", "precedence").alias("withdrawn"),
        *(
            F.max_by(name, "precedence").alias(f"new_{name}")
            for name in VACCINATION_MEASURES
        ),
    )
    # When few locations are affected, a broadcast semi-join avoids shuffling the others.
    affected_locations = materialize(updates.select("location").distinct())
    if fits_broadcast(affected_locations):
        vaccinations = vaccinations.join(
            F.broadcast(affected_locations), "location", "left_semi"
        )
    current = get_latest_daily_reports(vaccinations, VACCINATION_MEASURES).withColumn(
        "exists", F.lit(True)
    )
    change_markers = (
        F.when(~F.equal_null(name, f"new_{name}"), name)
        for name in VACCINATION_MEASURES
    )
    changed_cols = F.sort_array(F.array_compact(F.array(*change_markers)))
    withdrawn = F.col("withdrawn")
    exists = F.col("exists").isNotNull()
    compared = latest_updates.join(current, list(DAY_KEY), "left").withColumn(
        "changed_columns",
        F.when(exists & ~withdrawn, changed_cols).otherwise(F.array()),
    )
    effect = (
        F.when(withdrawn & exists, "delete")
        .when(~withdrawn & ~exists, "insert")
        .when(F.size("changed_columns") > 0, "change")
        .otherwise("none")
        .alias("effect")
    )
    return compared.select(*DAY_KEY, "update_id", "updates", effect, "changed_columns")
