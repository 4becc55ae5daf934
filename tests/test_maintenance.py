"""Test applying corrections and late-arriving reports to stored tables."""

import pytest
from pyspark.sql import functions as F

from epipanel.maintenance import expected_sql, jobs
from epipanel.maintenance.tables import CaseTable, CleanedSeries, VaccinationTable
from epipanel.panel import get_latest_daily_reports
from epipanel.sources.inputs import read_table
from epipanel.sources.store import StoredTable
from tests.support import (
    assert_rows,
    assert_same_table,
    day,
    collect_row_counts,
    run_sql,
    stop_at_commit,
    table,
)


def reports(spark, rows):
    keyed_rows = [(name, name, *rest) for name, *rest in rows]
    return table(
        spark, "vaccinations", "location iso_code date people_vaccinated", keyed_rows
    )


def updates(spark, rows):
    keyed_rows = [(update_id, name, name, *rest) for update_id, name, *rest in rows]
    columns = "update_id location iso_code date people_vaccinated withdrawn"
    return table(spark, "vaccination_updates", columns, keyed_rows)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.merge_corrections, expected_sql.UPSERT_VACCINATION_FACTS, id="table"
        ),
        pytest.param(
            jobs.refresh_series, expected_sql.REFRESH_CLEANED_SERIES, id="series"
        ),
    ],
)
def test_handles_late_empty_and_replayed_batches(
    spark, awkward_dir, tmp_path, job, statement
):
    vaccinations = read_table(spark, awkward_dir, "vaccinations")
    updates_df = read_table(spark, awkward_dir, "vaccination_updates")
    is_newer = F.col("update_id") > 0
    for batch_filter in (is_newer, ~is_newer, F.lit(False), is_newer):
        result = job(
            spark, vaccinations, updates_df.filter(batch_filter), str(tmp_path / "out")
        )
    assert_same_table(result.toArrow(), run_sql(awkward_dir, statement))
    null_key_df = updates_df.filter("date IS NULL").distinct()
    quarantined_df = (
        StoredTable(spark, str(tmp_path / "out"))
        .quarantine.read()
        .filter("date IS NULL")
    )
    assert collect_row_counts(quarantined_df, "update_id") == collect_row_counts(
        null_key_df, "update_id"
    )


@pytest.mark.parametrize("kind", [VaccinationTable, CleanedSeries])
def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path, kind):
    target = kind(spark, str(tmp_path / "table"))
    target.start(reports(spark, [("A", day(0), 1.0), ("A", day(40), 2.0)]))
    valid_rows = [(1, "A", day(0), 5.0, False), (2, "A", day(40), None, True)]
    batch = updates(spark, [*valid_rows, (3, "A", None, 9.0, False)])
    with stop_at_commit("table"), pytest.raises(OSError, match="planted stop"):
        target.apply(batch)
    assert_rows(target.read(), [(day(0), 1), (day(40), 2)], "date", "people_vaccinated")
    target.apply(batch)
    assert_rows(target.read(), [(day(0), 5)], "date", "people_vaccinated")
    assert_rows(
        target.stored.quarantine.read(), [(3, "null_date")], "update_id", "reason"
    )


def test_withdrawal_recomputes_forward_fill_for_affected_days_only(spark, tmp_path):
    series = CleanedSeries(spark, str(tmp_path / "series"))
    rows = [
        ("A", day(0), 1.0),
        ("A", day(40), 99.0),
        ("A", day(80), None),
        ("B", day(120), 7.0),
    ]
    series.start(reports(spark, rows))
    (base_dir,) = series.stored.folders()
    series.apply(updates(spark, [(1, "A", day(40), None, True)]))
    expected = [(day(0), 1), (day(80), 1), (day(120), 7)]
    assert_rows(series.read(), expected, "date", "people_vaccinated")
    current_base_dir, delta_dir = series.stored.folders()
    assert current_base_dir == base_dir
    assert_rows(series.stored.read([delta_dir]), [(day(40),), (day(80),)], "date")


@pytest.mark.parametrize("kind", [VaccinationTable, CleanedSeries])
def test_update_across_all_months_writes_only_changed_rows(spark, tmp_path, kind):
    target = kind(spark, str(tmp_path / "table"))
    target.start(
        reports(spark, [(name, day(n), 1.0) for name in "AB" for n in range(360)])
    )
    (base_dir,) = target.stored.folders()
    target.apply(updates(spark, [(n, "A", day(30 * n), 2.0, False) for n in range(12)]))
    current_base_dir, delta_dir = target.stored.folders()
    assert (current_base_dir, target.stored.read([delta_dir]).count()) == (base_dir, 12)
    assert target.read().agg(F.sum("people_vaccinated")).first()[0] == 732


def test_backfill_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_cases_df(rows):
        return table(spark, "indicators", "row_id location date new_cases", rows)

    initial_df = make_cases_df(
        [(5, "A", day(0), 1.0), (6, "A", day(40), 2.0), (7, "A", day(41), 4.0)]
    )
    backfill_df = make_cases_df(
        [(8, "A", day(40), 8.0), (1, "A", day(41), 16.0), (9, "A", day(80), None)]
    )
    target = CaseTable(spark, str(tmp_path / "cases"))
    target.load(initial_df)
    january, february = target.stored.folders()
    expected_months = [
        (1, 1, 1, 1, False),
        (2, 2, 6, 12, True),
        (0, 1, None, None, True),
    ]
    assert_rows(target.load(backfill_df).drop("month"), expected_months)
    assert (
        january in target.stored.folders() and february not in target.stored.folders()
    )

    target.load(backfill_df)
    full_load_df = get_latest_daily_reports(
        initial_df.union(backfill_df), ["new_cases"]
    )
    assert collect_row_counts(
        target.read(), *full_load_df.columns
    ) == collect_row_counts(full_load_df)
