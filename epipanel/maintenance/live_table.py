"""A merge-on-read table that supports frequent small upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from epipanel.operators.latest import get_latest_rows, upsert_latest
from epipanel.sources.store import StoredTable


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table where the current row for each key is the one with the greatest ``order``.

    Each batch writes only its own rows, as a delta layer that is merged at read time. The store
    compacts small deltas together, and into the base only once they reach a substantial fraction
    of its size. ``contenders`` is a SQL predicate matching the stored rows that can take
    precedence over a row written later.
    """

    stored: StoredTable
    keys: Sequence[str]
    order: str
    contenders: str = "true"

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        refused: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key, and quarantine ``refused``."""
        self.stored.append(df, batch_id, refused=refused, condense=self._standing)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = self.stored.folders()
        base = self.stored.read(folders[:1])
        if len(folders) == 1:
            return base
        deltas = self.stored.read(folders[1:])
        return upsert_latest(base, deltas, self.keys, self.order, self.contenders)

    def _standing(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.keys, self.order)
