"""Stored tables updated incrementally from batches of corrections and late-arriving reports.

Every change is a single atomic, idempotent commit, so an interrupted job can safely be
rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.columns import (
    FORWARD_FILLED_MEASURES,
    CASE_COLUMNS,
    CLEANED_MEASURES,
    CODE_DAY_KEY,
    DAY_KEY,
    SAME_DAY_MEASURES,
)
from epipanel.functions.dates import month_start
from epipanel.maintenance.live_table import MergeOnReadTable
from epipanel.maintenance.monthly import upsert_by_month
from epipanel.maintenance.updates import (
    IS_UPDATE,
    get_missing_key_rows,
    build_base_entries,
    build_update_entries,
    get_active_rows,
)
from epipanel.operators.latest import get_latest_rows
from epipanel.operators.projection import existing_columns, union_with_label
from epipanel.panel import select_keyed_reports, forward_fill_value
from epipanel.sources.store import StoredTable


class VaccinationTable:
    """Vaccination measures by ISO code and date, with one delta layer per correction batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path)
        self._entries = MergeOnReadTable(
            self.stored, CODE_DAY_KEY, "precedence", IS_UPDATE
        )

    def start(self, vaccinations: DataFrame) -> None:
        """Overwrite the table with the latest report for each ISO code and date."""
        self.stored.replace(build_base_entries(vaccinations, "iso_code"))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, quarantining rows with a null key."""
        _quarantine_rejected_rows(
            self.stored.quarantine, get_missing_key_rows(updates, "iso_code")
        )
        changes = build_update_entries(updates, "iso_code")
        self._entries.upsert(get_latest_rows(changes, CODE_DAY_KEY, "precedence"))

    def read(self) -> DataFrame:
        """Return one row per ISO code and date, excluding withdrawn rows."""
        return get_active_rows(self._entries.read(), "iso_code")


class CleanedSeries:
    """The cleaned vaccination series, with corrections forward-filled to later dates.

    Each row stores both reported and forward-filled values, so a location can be recomputed
    without rereading the raw reports. A batch writes only the rows that it changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path)
        self._days = MergeOnReadTable(
            self.stored, DAY_KEY, "revision", contenders="false"
        )

    def start(self, vaccinations: DataFrame) -> None:
        """Clean the latest reports and overwrite the table with the result."""
        entries = build_base_entries(vaccinations, "location", CLEANED_MEASURES)
        self.stored.replace(self._as_next_revision(_forward_fill_measures(entries)))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, recomputing only the affected locations."""
        _quarantine_rejected_rows(self.stored.quarantine, get_missing_key_rows(updates))
        changes = build_update_entries(updates, "location", CLEANED_MEASURES)
        latest_updates = get_latest_rows(changes, DAY_KEY, "precedence")
        entry = F.struct("precedence", "withdrawn", *CLEANED_MEASURES)
        filled_values = F.struct(
            *(f"carried_{name}" for name in FORWARD_FILLED_MEASURES)
        )
        affected_rows = self._days.read().join(
            changes.select("location").distinct(), "location"
        )
        existing = affected_rows.select(
            *DAY_KEY, entry.alias("old"), filled_values.alias("old_carried")
        )
        joined = existing.join(
            latest_updates.select(*DAY_KEY, entry.alias("new")), list(DAY_KEY), "full"
        )
        corrected = joined.withColumn("new", F.greatest("old", "new")).select(
            "*", "new.*"
        )

        is_unchanged = F.equal_null("old", "new") & F.equal_null(
            "old_carried", filled_values
        )
        changed = (
            _forward_fill_measures(corrected)
            .filter(~is_unchanged)
            .drop("old", "old_carried", "new")
        )
        self._days.upsert(self._as_next_revision(changed))

    def read(self) -> DataFrame:
        """Return one cleaned row per location and date, excluding withdrawn rows."""
        filled_cols = (
            F.col(f"carried_{name}").alias(name) for name in FORWARD_FILLED_MEASURES
        )
        active_rows = self._days.read().filter(~F.col("withdrawn"))
        return active_rows.select(*DAY_KEY, *filled_cols, *SAME_DAY_MEASURES).fillna(
            0.0
        )

    def _as_next_revision(self, df: DataFrame) -> DataFrame:
        return df.withColumn("revision", F.lit(self.stored.version()).cast("bigint"))


class CaseTable:
    """The latest case report for each location and date, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path)

    def load(self, indicators: DataFrame) -> DataFrame:
        """Upsert new and late reports, returning monthly row and case counts before and after."""
        previous_folders = self.stored.folders()
        reports = select_keyed_reports(
            indicators, existing_columns(indicators, CASE_COLUMNS)
        )
        current_folders = upsert_by_month(
            self.stored, reports, DAY_KEY, "row_id"
        ).folders()

        folders_by_status = {
            "kept": [
                folder for folder in current_folders if folder in previous_folders
            ],
            "dropped": [
                folder for folder in previous_folders if folder not in current_folders
            ],
            "written": [
                folder for folder in current_folders if folder not in previous_folders
            ],
        }
        rows = union_with_label(
            {status: self.stored.read(f) for status, f in folders_by_status.items()},
            "part",
        )
        in_previous = F.col("part") != "written"
        in_current = F.col("part") != "dropped"
        return rows.groupBy(month_start().alias("month")).agg(
            F.count_if(in_previous).alias("rows_before"),
            F.count_if(in_current).alias("rows_after"),
            F.sum(F.when(in_previous, F.col("new_cases"))).alias("cases_before"),
            F.sum(F.when(in_current, F.col("new_cases"))).alias("cases_after"),
            F.bool_or(~in_previous).alias("rewritten"),
        )

    def read(self) -> DataFrame:
        """Return one row per location and date."""
        return self.stored.read()


def _quarantine_rejected_rows(quarantine: StoredTable, rejected: DataFrame) -> None:
    if quarantine.exists():
        rejected = rejected.unionByName(quarantine.read(), allowMissingColumns=True)
    quarantine.replace(rejected.distinct())


def _forward_fill_measures(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            f"carried_{name}": forward_fill_value(
                F.when(~F.col("withdrawn"), F.col(name))
            )
            for name in FORWARD_FILLED_MEASURES
        }
    )
