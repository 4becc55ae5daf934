"""Tests that writes to stored tables are atomic and non-destructive."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from epipanel.errors import EpipanelError, UnsafeWriteError
from epipanel.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from epipanel.sources.files import Folder
from epipanel.sources.inputs import fingerprint, open_rows
from epipanel.sources.store import StoredTable
from tests.support import (
    assert_rows,
    inject_permanent_failure,
    list_files_recursive,
    collect_row_counts,
)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_can_read_from_target_table(spark, stored, file_format):
    original_df = stored.replace(spark.range(3), file_format).read()
    stored.replace(original_df.withColumn("twice", F.col("id") * 2), file_format)
    assert_rows(stored.read(), [(0, 0), (1, 2), (2, 4)])
    assert_rows(original_df, [(0,), (1,), (2,)])


def test_failed_write_preserves_previous_version(spark, stored):
    stored.replace(spark.range(3))
    with pytest.raises(Exception, match="planted failure"):
        stored.replace(spark.range(5).union(inject_permanent_failure(spark.range(1))))
    assert stored.read().count() == 3
    assert stored.replace(spark.range(7)).read().count() == 7
    assert len(stored.superseded_folders()) == 2
    assert not set(stored.superseded_folders()) & set(stored.folders())


def test_uncommitted_first_write_is_not_visible(spark, stored):
    spark.range(3).write.parquet(stored.new_version_folder())
    assert not stored.exists()
    assert stored.superseded_folders() == []
    with pytest.raises(EpipanelError, match="no completed output"):
        open_rows(spark, stored.path)


def test_rows_that_fail_verification_are_never_visible(spark, stored):
    def fail_verification(df):
        raise ValueError(df.count())

    stored.replace(spark.range(3))
    with pytest.raises(ValueError, match="9"):
        stored.replace(spark.range(9), verify=fail_verification)
    assert stored.read().count() == 3


@pytest.mark.parametrize("target", ["raw/input", "raw", "raw/input/result"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, target):
    source = str(tmp_path / "raw" / "input")
    spark.range(3).write.parquet(source)
    files_before = list_files_recursive(tmp_path)
    with pytest.raises(UnsafeWriteError):
        StoredTable(spark, str(tmp_path / target)).replace(spark.read.parquet(source))
    assert list_files_recursive(tmp_path) == files_before


def test_append_is_idempotent_per_batch_id(spark, stored):
    for batch_id in (0, 1, 1, 0):
        stored.append(
            spark.range(batch_id, batch_id + 1), batch_id, refused=spark.range(1)
        )
    assert_rows(stored.read(), [(0,), (1,)])
    assert stored.quarantine.read().count() == 2


def test_append_compacts_to_stay_within_folder_limit(spark, stored, monkeypatch):
    monkeypatch.setattr("epipanel.sources.store.MAX_FOLDERS", 3)
    for batch_id in range(7):
        stored.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(stored.folders()) <= 3
        assert_rows(stored.read(stored.folders()[-1:]), [(batch_id,)])
    assert_rows(stored.read(), zip(range(7)))


def test_replaces_only_specified_partitions(spark, stored):
    def make_df(*ids):
        return (
            spark.range(30)
            .filter(F.col("id").isin(*ids))
            .withColumn("part", F.col("id") % 10)
        )

    stored.replace_partitions(make_df(1, 2, 3), "part")
    stored.replace_partitions(make_df(12), "part", ["2", "3"])
    assert_rows(stored.read(), [(1,), (12,)])
    assert_rows(stored.read_partitions(["2", "9"]), [(12,)])
    with pytest.raises(UnsafeWriteError):
        stored.replace_partitions(make_df(21), "part", ["2"])
    assert collect_row_counts(stored.read_partitions(["3"])).total() == 0


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("commit.json", "first")
    with pytest.raises(UnsafeWriteError):
        folder.create_text("commit.json", "second")
    assert folder.read_text("commit.json") == "first"


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_folder = get_shared_folder(spark)
    assert shared_folder == spark.conf.get(CHECKPOINT_SETTING, shared_folder)
    assert new_scratch_path(spark, "test").startswith(shared_folder)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - paths_before
    assert materialized_df.count() == 3


def test_shared_folder_is_required_outside_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(EpipanelError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
    session.sparkContext.master = "local[2]"
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


@pytest.mark.parametrize("size", [0, 1000])
def test_fingerprint_sums_hashes_exactly_without_decimal_type(spark, size):
    df = spark.range(size)
    hashes = [row[0] for row in df.select(F.xxhash64("id")).collect()]
    with mock.patch.object(
        type(df), "agg", autospec=True, side_effect=type(df).agg
    ) as agg:
        assert fingerprint(spark, df) == f"{size}:{sum(hashes) if size else None}"
    assert "decimal" not in str(agg.call_args).lower()
