"""Upsert a stream of corrections into a live vaccination table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.columns import DAY_KEY
from epipanel.maintenance.live_table import MergeOnReadTable
from epipanel.maintenance.updates import (
    IS_UPDATE,
    get_missing_key_rows,
    build_base_entries,
    build_update_entries,
    get_active_rows,
)
from epipanel.operators.latest import get_latest_rows
from epipanel.streaming.base import StreamJob


class VaccinationUpsert(StreamJob):
    """Upserts updates by location and date, tolerating out-of-order and duplicate delivery.

    The highest ``update_id`` wins regardless of arrival order. Updates with a null key are quarantined.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.live = MergeOnReadTable(
            self.table("vaccinations"), DAY_KEY, "precedence", IS_UPDATE
        )

    def seed(self, vaccinations: DataFrame) -> None:
        """Initialize the table from the current reports if it does not exist yet."""
        if not self.live.stored.exists():
            self.live.upsert(build_base_entries(vaccinations, "location"))

    def prepare(self, updates: DataFrame) -> DataFrame:
        return updates

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_updates = get_latest_rows(
            build_update_entries(batch_df, "location"), DAY_KEY, "precedence"
        )
        self.live.upsert(
            latest_updates, batch_id, refused=get_missing_key_rows(batch_df)
        )

    def result(self) -> DataFrame:
        return get_active_rows(self.live.read(), "location")
