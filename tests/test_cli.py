"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from epipanel.catalog import get_all_queries
from epipanel.cli import COMMANDS, main
from epipanel.sources.store import StoredTable
from tests.support import assert_rows, write_files

FILES = {
    "doses.csv": "location,date,people_vaccinated,people_vaccinated_per_hundred\n"
    "A,2021-01-04,5,50\nA,2021-01-05,,\n",
    "cases.csv": "location,date,population,new_cases,total_cases\nA,2021-01-05,10,1,1\n",
    "wide.csv": "date,A\n2021-01-05,1\n",
}


@pytest.fixture
def inputs(tmp_path):
    folder = write_files(tmp_path / "in", FILES)
    return [f"--vaccinations={folder}/doses.csv", f"--indicators={folder}/cases.csv"]


def test_job_prints_output_folders(spark, inputs, tmp_path, capsys):
    output = str(tmp_path / "out")
    assert main(["one-shot", *inputs, "--output", output, "--horizon", "1"]) == 0
    stored_table = StoredTable(spark, output)
    assert capsys.readouterr().out.splitlines() == stored_table.folders()
    assert_rows(
        stored_table.read(), [(5, 1), (5, 0)], "people_vaccinated", "future_new_cases"
    )
    assert main(["folders", "--output", output, "--superseded"]) == 0
    assert capsys.readouterr().out == ""


def test_release_with_custom_parse_options_is_readable_as_plain_csv(
    spark, inputs, tmp_path
):
    doses = FILES["doses.csv"].replace("2021-01-04", "01/04/2021") + "A,null,,\n"
    write_files(tmp_path / "in", {"doses.csv": doses})
    parse_options = [
        "--date-formats",
        "yyyy-MM-dd",
        "MM/dd/yyyy",
        "--missing-tokens",
        "null",
    ]
    assert main(["one-shot", *inputs, *parse_options, f"--output={tmp_path}/out"]) == 0
    for _ in range(2):
        assert (
            main(["release", f"--source={tmp_path}/out", f"--output={tmp_path}/public"])
            == 0
        )
    released_df = spark.read.csv(
        f"{tmp_path}/public", header=True, recursiveFileLookup=True
    )
    assert_rows(released_df, [("2021-01-04",), ("2021-01-05",), (None,)], "date")


def test_queries_can_be_listed_and_run_by_name(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_all_queries())
    assert main(["query", "--name", "future_rate_by_level", "--data", sample_dir]) == 0
    assert "High (>=70%)" in capsys.readouterr().out


def test_unknown_query_prints_error_and_returns_nonzero(spark, capsys):
    assert main(["query", "--name", "nothing", "--data", "."]) == 1
    assert capsys.readouterr().err.startswith("error: there is no query 'nothing'")


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids=str)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: epipanel" in capsys.readouterr().out
