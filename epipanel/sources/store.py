"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job loses the
data, and a job that reads its own target destroys its input. Here each version is written to a new
subfolder, and a small commit file, created last, lists the current folders::

    <path>/version-000002-1f3a9c0b/part-00000-....csv
    <path>/_commits/0000000002.json

Readers see either the old version or the new one, never a mixture. Nothing is ever deleted:
:meth:`StoredTable.superseded_folders` lists what a retention policy may remove. Concurrent writers
to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epipanel.errors import EpipanelError, UnsafeWriteError
from epipanel.session import run_concurrently, create_small_dataframe
from epipanel.sources.csv_files import WRITE_OPTIONS, read_written_csv
from epipanel.sources.files import Folder

# Compact the newest folders at this count, so that commits, listings and reads stay small.
MAX_FOLDERS = 32
# Compaction includes a folder only if the newer folders total at least this fraction of its size.
# Each row is thus rewritten O(log n) times, and small appends do not rewrite a large table.
_MERGE_THRESHOLD_RATIO = 0.5

_COMMITS_FOLDER = "_commits"
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    file_format: str = "parquet"
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batch: int = -1
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned table of Parquet, CSV or text files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def beside(self, suffix: str) -> StoredTable:
        """Return the sibling table at ``<path>_<suffix>``."""
        return StoredTable(self.spark, f"{self.path}_{suffix}")

    @property
    def quarantine(self) -> StoredTable:
        """The sibling table that stores rows rejected from this table."""
        return self.beside("quarantine")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._current().number

    def was_begun(self) -> bool:
        """Return whether any write has started, even if it was never committed."""
        return self._folder.last_match(f"{_VERSION_PREFIX}[0-9]*-????????") is not None

    def has_batch(self, batch: int) -> bool:
        """Return whether a streaming batch is already committed and must be skipped on replay."""
        return self._current().batch >= batch

    def file_format(self) -> str:
        """Return the file format of the current version."""
        return self._current().file_format

    def notes(self) -> dict:
        """Return the custom metadata committed with the current version."""
        return self._current().notes

    def folders(self) -> list[str]:
        """List the data folders of the current version, oldest first."""
        return [self._folder.child(name) for name in self._current().folders]

    def superseded_folders(self) -> list[str]:
        """List the version folders, committed or abandoned, that the current version does not use."""
        commit = self._current()
        active_folders = {name.split("/")[0] for name in commit.folders}
        return [
            self._folder.child(name)
            for name in self._folder.names()
            if name.startswith(_VERSION_PREFIX)
            and name not in active_folders
            and int(name.split("-")[1]) <= commit.number
        ]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or a subset of :meth:`folders`, unaffected by later writes."""
        commit = self._current()
        if commit.number == 0:
            raise EpipanelError(f"no completed output at {self.path}")
        return self._load(commit, folders)

    def read_partitions(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions of the current version without scanning the others."""
        return self.read(
            [
                path
                for path in self.folders()
                if _partition_value(path) in partition_values
            ]
        )

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        refused: DataFrame | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
        batch: int | None = None,
        notes: dict | None = None,
    ) -> StoredTable:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself.

        ``refused`` rows overwrite the quarantine table, which is committed first.
        ``verify`` is called with the written rows before the commit and can raise to abort it.
        """
        writes = [
            lambda: self._write(self._current(), df, file_format, partition_by, batch)
        ]
        if refused is not None:
            writes.append(lambda: self.quarantine.replace(refused))
        commit = run_concurrently(self.spark, *writes)[0]
        if verify:
            verify(self._load(commit))
        return self._commit(replace(commit, notes=notes or {}))

    def replace_sifted(self, df: DataFrame, refused: str) -> StoredTable:
        """Overwrite the table and its quarantine table in a single pass over ``df``.

        Rows with a non-null struct in the ``refused`` column are excluded from the table, and the
        struct's fields are written to the quarantine table instead.
        """
        flagged_df = df.withColumn("accepted", F.isnull(refused))
        commit = self._write(self._current(), flagged_df, "parquet", "accepted", None)
        (version_folder,) = commit.folders
        self.quarantine.replace(
            self._load(commit).filter(~F.col("accepted")).select(f"{refused}.*")
        )
        if "accepted=true" not in self._folder.names(version_folder):
            return self.replace(df.drop(refused).limit(0))
        schema = df.drop(refused).schema.jsonValue()
        return self._commit(
            replace(commit, folders=[f"{version_folder}/accepted=true"], schema=schema)
        )

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        *,
        refused: DataFrame | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        """Append ``df`` to the table and ``refused`` rows to its quarantine table.

        A streaming ``batch`` that is already committed is skipped. During compaction, ``condense``
        may drop superseded rows from the folders being compacted.
        """
        if batch is not None and self.has_batch(batch):
            return self
        current = self._current()
        if len(current.folders) >= MAX_FOLDERS:
            current = self._merge_newest(current, condense)
        writes = [lambda: self._write(current, df, current.file_format, None, batch)]
        if refused is not None:
            writes.append(lambda: self.quarantine.append(refused, batch))
        commit = run_concurrently(self.spark, *writes)[0]
        return self._commit(replace(commit, folders=current.folders + commit.folders))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        partition_values: Collection[str] | None = None,
    ) -> StoredTable:
        """Overwrite the partitions in ``partition_values`` (all by default) with those of ``df``.

        The ``partition_by`` column is only used in folder names and is not returned on read.
        """
        current = self._current()
        rebalanced_df = df.hint("rebalance", partition_by)
        commit = self._write(current, rebalanced_df, "parquet", partition_by, None)
        (version_folder,) = commit.folders
        new_folders = [
            f"{version_folder}/{name}"
            for name in self._folder.names(version_folder)
            if "=" in name
        ]
        retained_folders = []
        if partition_values is not None:
            unexpected_folders = [
                name
                for name in new_folders
                if _partition_value(name) not in partition_values
            ]
            if unexpected_folders:
                raise UnsafeWriteError(
                    f"rows lie outside the partitions to replace: {unexpected_folders}"
                )
            retained_folders = [
                name
                for name in current.folders
                if _partition_value(name) not in partition_values
            ]
        schema = df.drop(partition_by).schema.jsonValue()
        return self._commit(
            replace(commit, folders=retained_folders + new_folders, schema=schema)
        )

    def new_version_folder(self) -> str:
        """Return a unique folder path for the next version, invisible to readers until committed."""
        next_version = self._current().number + 1
        if next_version == 1:
            self._refuse_place_of_other_data()
        return self._folder.child(
            f"{_VERSION_PREFIX}{next_version:06d}-{uuid.uuid4().hex[:8]}"
        )

    def _merge_newest(
        self, current: _Commit, condense: Callable[[DataFrame], DataFrame] | None
    ) -> _Commit:
        sizes = [self._folder.size(name) for name in current.folders]
        start = len(sizes) - 2
        while start and sum(sizes[start:]) >= _MERGE_THRESHOLD_RATIO * sizes[start - 1]:
            start -= 1
        df = self._load(replace(current, folders=current.folders[start:]))
        df = condense(df) if condense else df
        commit = self._write(current, df, current.file_format, None, None)
        commit = replace(commit, folders=current.folders[:start] + commit.folders)
        return self._commit(commit)._current()

    def _refuse_place_of_other_data(self) -> None:
        """Raise if the path holds unmanaged files or is inside another table.

        A new table must not shadow or mix with existing data, such as the job's own input.
        """
        unmanaged_names = [
            n
            for n in self._folder.names()
            if not n.startswith((_VERSION_PREFIX, _COMMITS_FOLDER))
        ]
        if unmanaged_names:
            raise UnsafeWriteError(
                f"{self.path} holds other data, such as {unmanaged_names[0]}, which may be this job's "
                "own input; choose an empty folder or an earlier output"
            )
        parent = Folder(self.spark, f"{self.path}/..")
        if parent.last_match("_SUCCESS"):
            raise UnsafeWriteError(f"{self.path} lies inside the table {parent.path}")

    def _write(
        self,
        current: _Commit,
        df: DataFrame,
        file_format: str,
        partition_by: str | None,
        batch: int | None,
    ) -> _Commit:
        folder = self.new_version_folder()
        options = WRITE_OPTIONS if file_format == "csv" else {}
        df.write.save(folder, file_format, "errorifexists", partition_by, **options)
        return _Commit(
            number=current.number + 1,
            file_format=file_format,
            schema=df.schema.jsonValue(),
            folders=[folder.rpartition("/")[2]],
            batch=current.batch if batch is None else batch,
        )

    def _load(
        self, commit: _Commit, folders: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if folders is None:
            folders = [self._folder.child(name) for name in commit.folders]
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        if commit.file_format == "csv":
            return read_written_csv(self.spark, list(folders), schema)
        return self.spark.read.load(list(folders), commit.file_format, schema)

    def _current(self) -> _Commit:
        name = self._folder.last_match(f"{_COMMITS_FOLDER}/*.json")
        if name is None:
            return _Commit()
        return _Commit(
            **json.loads(self._folder.read_text(f"{_COMMITS_FOLDER}/{name}"))
        )

    def _commit(self, commit: _Commit) -> StoredTable:
        commit_json = json.dumps(asdict(commit))
        self._folder.create_text(
            f"{_COMMITS_FOLDER}/{commit.number:010d}.json", commit_json
        )
        return self


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
