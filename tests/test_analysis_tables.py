"""End-to-end CSV tests of the pipeline stages and both analysis tables on a hand-computed example.

The example uses a horizon of two rows instead of 14 to keep the data small.
"""

import pytest

from epipanel.errors import MissingColumnsError, UnsafeWriteError
from epipanel.plans import stages
from epipanel.plans.staged_run import (
    ANALYSIS_STAGE,
    CASES_STAGE,
    STAGES,
    describe_run,
    run_stages,
)
from epipanel.sources.csv_lines import read_lines
from epipanel.sources.inputs import open_rows
from epipanel.sources.store import StoredTable
from tests.support import (
    assert_rows,
    inject_permanent_failure,
    collect_row_counts,
    write_files,
)

FILES = {
    # Unsorted, with leading and interior nulls, a missing date and coverage above 100.
    "doses.csv": """\
people_vaccinated_per_hundred,iso_code,location,date,people_vaccinated
70,ALA,Aland,2021-01-08,700
,ALA,Aland,2021-01-04,
40,ALA,Aland,2021-01-05,400
NA,ALA,Aland,2021-01-06,
,BRE,St. Bree,2021-01-04,
105,BRE,St. Bree,2021-01-05,2100
5,COR,Coria,2021-01-04,50
""",
    # St. Bree's last population in file order is not its latest by date. Coria has no population.
    "cases.csv": """\
location,date,new_cases,total_cases,population
Aland,2021-01-04,1,1,1100
Aland,2021-01-05,2,3,1000
Aland,2021-01-07,4,7,
Aland,2021-01-08,5,12,
St. Bree,2021-01-05,20,30,1900
St. Bree,2021-01-04,10,10,2000
""",
    "new.csv": "date,Aland,St. Bree,Empty\n2021-01-04,1,10,\n2021-01-05,2,,\n2021-01-08,5,50,\n",
    "total.csv": "date,Aland,Coria\n2021-01-04,1,7\n2021-01-07,7,9\n",
}
COMPARED_COLUMNS = (
    *(
        "location",
        "date",
        "people_vaccinated",
        "population",
        "new_cases",
        "unvaccinated",
    ),
    *(
        "unvaccinated_per_hundred",
        "vaccination_level",
        "future_new_cases",
        "future_cases_per_100k",
    ),
)


@pytest.fixture
def inputs(tmp_path):
    folder = write_files(tmp_path / "in", FILES)
    return [f"{folder}/{name}" for name in FILES]


def test_clean_series_selects_available_columns_in_expected_order(spark, inputs):
    cleaned = stages.clean_series(open_rows(spark, inputs[0]))
    assert cleaned.columns[3:] == ["people_vaccinated", "people_vaccinated_per_hundred"]


def test_error_names_missing_required_column(spark, inputs):
    vaccinations, indicators = (open_rows(spark, path) for path in inputs[:2])
    with pytest.raises(MissingColumnsError, match="indicators.*population"):
        stages.build_one_shot_table(vaccinations, indicators.drop("population"))
    with pytest.raises(MissingColumnsError, match="people_vaccinated"):
        stages.attach_population(vaccinations.drop("people_vaccinated"), indicators)


def test_run_resumes_after_third_stage_failure(spark, inputs, tmp_path):
    output = str(tmp_path / "stopped")
    failing_df = inject_permanent_failure(read_lines(spark, inputs[2]), "line")
    with pytest.raises(Exception, match="planted failure"):
        run_stages(spark, *inputs[:2], failing_df, inputs[3], output)
    assert not StoredTable(spark, f"{output}/{CASES_STAGE}").exists()

    # Completed stages are skipped on resume, so their inputs are no longer needed.
    resumed = run_stages(spark, "gone", "gone", *inputs[2:], output)
    expected_summary = zip(
        STAGES, [7, 7, 12, 6], [True, True, False, False], strict=True
    )
    assert_rows(describe_run(resumed), expected_summary, "stage", "row_count", "reused")
    baseline = run_stages(spark, *inputs, str(tmp_path / "straight"), file_format="csv")
    assert collect_row_counts(
        resumed[ANALYSIS_STAGE].table.read()
    ) == collect_row_counts(baseline[ANALYSIS_STAGE].table.read())


def test_completed_stage_is_not_reused_when_inputs_change(spark, inputs, tmp_path):
    doses = {"doses.csv": "location,date\nA,2021-01-04\n"}
    args = (write_files(tmp_path / "new", doses), *inputs[1:], str(tmp_path / "run"))
    run_stages(spark, *args, until=STAGES[0])
    assert run_stages(spark, *args, until=STAGES[0])[STAGES[0]].reused
    write_files(tmp_path / "new", {"doses.csv": doses["doses.csv"] + "B,2021-01-04\n"})
    with pytest.raises(UnsafeWriteError, match="other inputs"):
        run_stages(spark, *args)
