"""Tests for streaming jobs with incremental file input and failures between a batch's commits."""

import random
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epipanel.functions.coverage import HIGH, LOW
from epipanel.session import TASK_ROWS_SETTING, create_small_dataframe
from epipanel.sources.store import StoredTable
from epipanel.streaming import jobs
from epipanel.streaming.corrections import VaccinationUpsert
from epipanel.streaming.file_ingest import FileIngest
from epipanel.streaming.forward_fill import ForwardFill
from epipanel.maintenance.live_table import MergeOnReadTable
from epipanel.streaming.monitoring import CoverageMilestones
from epipanel.streaming.weekly_cases import WeeklyCases
from tests.support import (
    arrow_table,
    assert_rows,
    day,
    utc_timestamp,
    physical_plan,
    settings,
    stop_at_commit,
    stored_frames,
    write_files,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def land(tmp_path):
    """Provide a helper that writes raw table rows to a new file and returns the landing folder."""

    def write_landing_file(table_name, columns, rows):
        folder = tmp_path / table_name
        folder.mkdir(exist_ok=True)
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        pq.write_table(
            arrow_table(table_name, records), folder / f"{uuid.uuid4().hex}.parquet"
        )
        return str(folder)

    return write_landing_file


def interrupt_and_resume(run, table_name, after):
    with stop_at_commit(table_name, after), pytest.raises(
        StreamingQueryException, match="planted"
    ):
        run()
    return run()


before_and_after_commit = pytest.mark.parametrize("after", [False, True])


@before_and_after_commit
def test_stale_updates_do_not_overwrite_or_undelete_rows(spark, land, output, after):
    initial_rows = [(location, day(0), 1.0) for location in "ABC"]
    vaccinations = land("vaccinations", "location date people_vaccinated", initial_rows)
    columns = "update_id location date people_vaccinated withdrawn"
    newer_updates = [(8, "A", day(0), None, None), (9, "B", day(0), None, True)]
    updates = land("vaccination_updates", columns, newer_updates)

    def run():
        return jobs.watch_corrections(spark, vaccinations, updates, output)

    run()
    older_updates = [
        (n, location, day(0), 5.0, False)
        for n, location in enumerate(["A", "B", "D", None])
    ]
    land("vaccination_updates", columns, older_updates + newer_updates[:1])
    result = interrupt_and_resume(run, "vaccinations", after)
    expected = [("A", None, 8), ("C", 1, None), ("D", 5, 2)]
    assert_rows(result, expected, "location", "people_vaccinated", "update_id")
    quarantined_df = VaccinationUpsert(spark, output).live.stored.quarantine.read()
    assert_rows(quarantined_df, [(3, "null_location")], "update_id", "reason")


@before_and_after_commit
def test_each_file_is_loaded_exactly_once(spark, tmp_path, output, after):
    # The malformed lines are synthetic test data.
    landing = write_files(
        tmp_path / "in", {"b.csv": "location,date\nA,2021-01-04\nA,soon\n"}
    )

    def run():
        return jobs.watch_deliveries(spark, landing, output)

    run()
    new_files = {
        "a.csv": 'date,location\n2021-01-06,A\n\n2021-01-05,B\n"x\n',
        "c.csv": "date\n",
    }
    write_files(tmp_path / "in", new_files)
    expected = [("a.csv", 2, 1, 2, day(1), day(2)), ("b.csv", 1, 1, 1, day(0), day(0))]
    header_only = ("c.csv", 0, 0, 0, None, None)
    assert_rows(interrupt_and_resume(run, "reports", after), [*expected, header_only])
    quarantined_df = FileIngest(spark, output, landing).reports.quarantine.read()
    assert_rows(quarantined_df, [("a.csv", 5), ("b.csv", 3)], "file_name", "line_no")


def test_max_files_splits_backlog_into_batches(spark, tmp_path, output):
    landing = write_files(
        tmp_path / "in", {f"{n}.csv": "location\nA\n" for n in range(3)}
    )
    job = FileIngest(spark, output, landing)
    job.catch_up(job.arriving_lines(max_files=2))
    assert len(job.reports.folders()) == 2
    assert job.reports.read().count() == 3


@pytest.mark.parametrize("cuts", [(), (1, 150, 151, 390)])
def test_forward_fill_is_point_in_time_correct_across_batch_boundaries(
    spark, land, output, either_size, cuts
):
    rng = random.Random(1)
    ids = rng.sample(range(1000), 400)
    arrivals = sorted(
        (
            utc_timestamp(n // 3),
            ids[n],
            rng.choice(["busy", "busy", "busy", "A", "B", None]),
            day(n // 20 - rng.choice([0, 0, 0, 1, 5, 30, -4])),
            float(n) if rng.random() < 0.15 else None,
        )
        for n in range(400)
    )
    expected = []
    for n, (_, row_id, location, date, _) in enumerate(arrivals):
        candidates = [
            (seen_date, seq, value)
            for seq, (_, _, seen_location, seen_date, value) in enumerate(
                arrivals[: n + 1]
            )
            if seen_location == location and seen_date <= date and value is not None
        ]
        if location:
            expected.append((row_id, max(candidates)[2] if candidates else 0))

    for start, end in zip((0, *cuts), (*cuts, 400), strict=True):
        columns = "received_at row_id location date people_vaccinated"
        landing = land("vaccinations", columns, arrivals[start:end][::-1])
        result = jobs.watch_forward_fill(spark, landing, output)
    assert_rows(result, expected, "row_id", "people_vaccinated")
    assert ForwardFill(spark, output).cleaned.quarantine.read().count() == 400 - len(
        expected
    )


@before_and_after_commit
def test_forward_fill_state_survives_restart(spark, land, output, after):
    columns = "row_id location date people_vaccinated"
    landing = land("vaccinations", columns, [(1, "A", day(0), 5.0)])
    jobs.watch_forward_fill(spark, landing, output)
    land("vaccinations", columns, [(2, "A", day(2), None), (3, "A", day(1), 7.0)])
    result = interrupt_and_resume(
        lambda: jobs.watch_forward_fill(spark, landing, output), "cleaned", after
    )
    assert_rows(result, [(1, 5), (2, 5), (3, 7)], "row_id", "people_vaccinated")


@pytest.mark.parametrize(
    ("table_name", "after"), [("weeks", False), ("weeks", True), ("open_days", True)]
)
def test_weekly_window_accepts_restatements_until_closed(
    spark, land, output, table_name, after
):
    def write_cases(*rows):
        records = [
            (n, "A", day(date), cases, utc_timestamp(arrival))
            for n, date, cases, arrival in rows
        ]
        return land("indicators", "row_id location date new_cases received_at", records)

    def run(finish=False):
        return jobs.watch_weekly_cases(spark, landing, output, finish=finish)

    landing = write_cases((5, 0, 1.0, 1), (6, 6, 2.0, 7))
    assert run().isEmpty()
    write_cases(
        (7, 0, 4.0, 13.9), (1, 6, 50.0, 13.9), (8, 1, 99.0, 14), (9, 7, 8.0, 14)
    )
    closed_week = ("A", day(0), 4, 2, 6.0)
    assert_rows(interrupt_and_resume(run, table_name, after), [closed_week])
    job = WeeklyCases(spark, output)
    assert_rows(job.late_reports(), [(8,)], "row_id")
    assert_rows(job.open_days.read(), [(day(7),)], "date")

    assert_rows(run(finish=True), [closed_week, ("A", day(7), 1, 1, 8.0)])
    write_cases((10, 8, 1.0, 15), (11, 21, 0.0, 22))
    assert_rows(run(), [closed_week, ("A", day(7), 2, 2, 9.0)])


@before_and_after_commit
def test_restatements_correct_or_remove_published_outcomes(spark, land, output, after):
    def write_vaccinations(*rows):
        columns = "row_id location people_vaccinated_per_hundred date"
        return land("vaccinations", columns, [(*row, day(0)) for row in rows])

    def write_cases(*rows):
        columns = "row_id location new_cases population date"
        return land("indicators", columns, [(*row, day(14)) for row in rows])

    def run():
        return jobs.watch_outcomes(spark, *landings, output).drop("date")

    landings = [
        write_vaccinations((5, "A", 80.0), (6, "B", 10.0)),
        write_cases((5, "A", 1.0, 1000.0), (6, "C", 3.0, 0.0)),
    ]
    assert_rows(run(), [("A", 80, HIGH, 1, 100)])
    write_vaccinations((7, "A", None), (8, "C", 70.0))
    write_cases((8, "B", 2.0, 1000.0))
    null_rate_row = ("C", 70, HIGH, 3, None)
    assert_rows(
        interrupt_and_resume(run, "outcomes", after),
        [("B", 10, LOW, 2, 200), null_rate_row],
    )
    write_cases((9, "B", 4.0, 1000.0), (1, "C", 9.0, 1000.0), (10, "A", 5.0, 1000.0))
    assert_rows(run(), [("B", 10, LOW, 4, 400), null_rate_row])


@before_and_after_commit
def test_alerts_are_emitted_exactly_once(spark, land, output, after):
    columns = "row_id location date people_vaccinated_per_hundred"
    landing = land(
        "vaccinations", columns, [(1, "A", day(5), 39.9), (2, "A", day(6), 40.0)]
    )
    jobs.watch_milestones(spark, landing, output)
    second_batch = [
        (3, "A", day(0), 75.0),
        (4, "B", day(1), 70.0),
        (5, "B", day(0), 90.0),
    ]
    land("vaccinations", columns, second_batch)
    result = interrupt_and_resume(
        lambda: jobs.watch_milestones(spark, landing, output), "alerts", after
    )
    expected = [("A", 40, 2), ("A", 70, 3), ("B", 40, 4), ("B", 70, 4)]
    assert_rows(result, expected, "location", "threshold", "row_id")


def test_running_query_processes_new_files(spark, land, output):
    columns = "location date people_vaccinated_per_hundred"
    landing = land("vaccinations", columns, [("A", day(0), 50.0)])
    job = CoverageMilestones(spark, output)
    query = job.start(jobs.read_landing(spark, landing), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        land("vaccinations", columns, [("B", day(0), 50.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [("A",), ("B",)], "location")


@before_and_after_commit
def test_delays_and_restatements_are_counted_once(spark, land, output, after):
    columns = "location date received_at"
    first_batch = [("A", day(0), utc_timestamp(1)), ("A", day(0), utc_timestamp(1.5))]
    null_date_rows = [("A", None, utc_timestamp(1))]
    landings = land("vaccinations", columns, first_batch), land(
        "indicators", columns, null_date_rows
    )
    jobs.watch_delays(spark, *landings, output)
    land(
        "vaccinations",
        columns,
        [("A", day(3), utc_timestamp(1.9)), ("A", day(0), utc_timestamp(15))],
    )
    land("indicators", columns, [("A", day(0), utc_timestamp(14))])
    interrupt_and_resume(
        lambda: jobs.watch_delays(spark, *landings, output), "delays", after
    )
    land("indicators", columns, [("A", day(0), utc_timestamp(14.5))])
    result = jobs.watch_delays(spark, *landings, output)
    expected = [
        ("vaccinations", day(1), 3, 0, 1, 0, 1),
        ("vaccinations", day(15), 1, 0, 1, 1, 15),
    ]
    expected += [
        ("indicators", day(1), 1, 1, 0, 0, None),
        ("indicators", day(14), 2, 0, 1, 0, 14),
    ]
    assert_rows(result, expected)


def test_compaction_preserves_committed_batch_ids(spark, output, monkeypatch):
    monkeypatch.setattr("epipanel.sources.store.MAX_FOLDERS", 3)
    table = MergeOnReadTable(StoredTable(spark, output), ["key"], "turn")
    for batch_id in range(6):
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id % 4, batch_id)], "key int, turn int"
            ),
            batch_id,
        )
        assert len(table.stored.folders()) <= 3 and table.stored.has_batch(batch_id)
    assert_rows(table.read(), [(0, 4), (1, 5), (2, 2), (3, 3)])


def test_many_small_upserts_do_not_rewrite_base(spark, output):
    table = MergeOnReadTable(
        StoredTable(spark, output), ["key"], "turn", contenders="false"
    )
    table.upsert(spark.range(100_000).selectExpr("id AS key", "0 AS turn"))
    (base_folder,) = table.stored.folders()
    for batch_id in range(1, 101):
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id % 50, batch_id)], "key bigint, turn int"
            ),
            batch_id,
        )
    assert (
        table.stored.folders()[0] == base_folder and len(table.stored.folders()) <= 32
    )
    assert table.read().count() == 100_000
    assert_rows(
        table.read().where("key < 50"),
        [(batch_id % 50, batch_id) for batch_id in range(51, 101)],
    )


def test_forward_fill_does_not_use_python_udfs_or_read_its_output(spark, land, output):
    with stored_frames(spark) as captured:
        for n in range(2):
            landing = land("vaccinations", "row_id location date", [(n, "A", day(n))])
            jobs.watch_forward_fill(spark, landing, output)
    for df in (*captured["written"], *captured["checkpointed"]):
        assert not re.search("Python|Pandas|Arrow", physical_plan(df))
        assert not any("/cleaned/" in path for path in df.inputFiles())


def test_seen_keys_are_tracked_without_state_store(spark, land, output, tmp_path):
    columns = "location date received_at"
    for arrival in (1, 400):
        rows = [("A", day(0), utc_timestamp(arrival))]
        landings = land("vaccinations", columns, rows), land("indicators", columns, [])
        result = jobs.watch_delays(spark, *landings, output)
    assert_rows(result, [(day(1), 0), (day(400), 1)], "arrival_day", "restatements")
    assert not list((tmp_path / "job" / "checkpoint").glob("state/*"))


def test_forward_fill_shuffle_partitions_scale_with_batch_size(spark, land, output):
    rows = [(f"L{n // 2}", day(n % 2), None if n % 2 else 3.0) for n in range(600)]
    landing = land("vaccinations", "location date people_vaccinated", rows)
    with settings(spark, {TASK_ROWS_SETTING: "20"}), stored_frames(spark) as captured:
        result = jobs.watch_forward_fill(spark, landing, output)
    assert_rows(result, [(3.0,)] * 600, "people_vaccinated")
    num_partitions = max(30, spark.sparkContext.defaultParallelism)
    shuffle_pattern = (
        rf"hashpartitioning\(location#\d+, segment#\d+, {num_partitions}\)"
    )
    assert any(
        re.search(shuffle_pattern, physical_plan(df)) for df in captured["written"]
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, output):
    cores = spark.sparkContext.defaultParallelism
    files = {f"{n}.csv": "location\nA\n" for n in range(64 * cores)}
    job = FileIngest(spark, output, write_files(tmp_path / "in", files))
    conf_before = spark.conf.getAll
    with stored_frames(spark) as captured:
        job.catch_up(job.arriving_lines())
    assert captured["checkpointed"][0].rdd.getNumPartitions() <= cores
    assert job.reports.read().count() == len(files)
    assert spark.conf.getAll == conf_before
