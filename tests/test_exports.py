"""Tests for the layout and contents of exported files when read outside Spark."""

import csv

from epipanel.panel import get_latest_daily_values
from epipanel.plans import exports
from epipanel.plans.deliveries import read_matrix
from epipanel.plans.expected_sql import SORTED_PANEL_EXPORT
from epipanel.sources.inputs import open_lines, read_table
from tests.support import (
    read_csv_records,
    list_data_files,
    collect_row_counts,
    run_sql,
    settings,
)


def test_export_is_globally_sorted_in_file_name_order(spark, awkward_dir, tmp_path):
    vaccinations = read_table(spark, awkward_dir, "vaccinations")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = exports.export_sorted_panel(spark, vaccinations, str(tmp_path))
    records = read_csv_records(export)
    expected = run_sql(awkward_dir, f"{SORTED_PANEL_EXPORT} ORDER BY position")
    assert len(list_data_files(export)) > 1
    assert list(records[0]) == vaccinations.columns
    assert [int(record["row_id"]) for record in records] == expected[
        "row_id"
    ].to_pylist()


def test_case_matrix_round_trips_as_wide_csv(spark, awkward_dir, tmp_path, either_size):
    indicators = read_table(spark, awkward_dir, "indicators")
    export = exports.export_case_matrix(spark, indicators, str(tmp_path), sheet_size=5)

    sheets = [
        list(csv.reader(path.read_text().splitlines()))
        for path in list_data_files(export)
    ]
    locations = [location for header, *_ in sheets for location in header[1:]]
    assert [len(header) - 1 for header, *_ in sheets] == [5, 5, 5, 2]
    assert locations == sorted(set(locations)) and 'Co"ria, Rep.' in locations
    for header, *rows in sheets:
        assert header[0] == "date"
        assert [row[0] for row in rows] == sorted({row[0] for row in rows})

    parsed_df, rejected_df = read_matrix(open_lines(spark, export.path), "new_cases")
    latest_df = get_latest_daily_values(indicators, "new_cases")
    assert collect_row_counts(
        parsed_df.dropna(), *latest_df.columns
    ) == collect_row_counts(latest_df)
    assert rejected_df.isEmpty()
