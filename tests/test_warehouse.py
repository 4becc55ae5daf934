"""Tests for publishing typed tables: catalog entries, quarantine, key constraints and reruns."""

import uuid

import pytest

from epipanel.errors import EpipanelError, KeyViolationError, UnsafeWriteError
from epipanel.session import create_small_dataframe
from epipanel.warehouse import loader, queries
from epipanel.warehouse.schema import (
    CASE_FACTS,
    LOCATION,
    STAR_TABLES,
    VACCINATION_FACTS,
)
from tests.support import (
    assert_rows,
    day,
    inject_permanent_failure,
    collect_row_counts,
    table,
)


@pytest.fixture
def database(spark):
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def reports(spark):
    vaccination_rows = [
        ("A", day(0), 10.0),
        ("A", day(0), 20.5),
        ("B", day(0), 1.0),
        ("A", None, 1.0),
    ]
    indicator_rows = [
        ("A", "Aland", day(0), 100.0),
        ("A", "L" * 101, day(1), 1e30),
        ("ELEVEN_LONG", "Bree", day(0), 1.0),
        (None, "Coria", day(0), 1.0),
    ]
    return (
        table(
            spark, "vaccinations", "iso_code date people_vaccinated", vaccination_rows
        ),
        table(spark, "indicators", "iso_code location date population", indicator_rows),
    )


def get_catalog_types(spark, table_name):
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE {table_name}").collect()
    }


def test_star_schema_audit_accounts_for_every_row(spark, reports, tmp_path, database):
    folder = str(tmp_path / "it's here")
    audit = loader.publish_star_schema(spark, *reports, folder, database)
    expected = [("location", 4, 2, 0, 1, 1), ("case_facts", 4, 2, 0, 0, 2)]
    expected += [("testing_facts", 4, 2, 0, 0, 2), ("vaccination_facts", 4, 1, 1, 1, 1)]
    assert_rows(audit, [*expected, ("unvaccinated_facts", 4, 1, 1, 1, 1)])

    assert_rows(
        spark.table(f"{database}.location"), [("Aland", 100)], "location", "population"
    )
    assert_rows(
        spark.table(f"{database}.unvaccinated_facts"), [("A", day(0), 79, 79.0)]
    )
    assert (
        get_catalog_types(spark, f"{database}.testing_facts")["tests_units"]
        == "varchar(50)"
    )

    warehouse = loader.Warehouse(spark, folder)
    quarantined_df = warehouse.table(VACCINATION_FACTS).quarantine.read()
    assert_rows(
        quarantined_df, [(3, "unknown_code"), (4, "null_key")], "row_id", "reason"
    )
    type_violations = [
        (2, "location", "too_long"),
        (2, "population", "out_of_range"),
        (3, "iso_code", "too_long"),
    ]
    assert_rows(warehouse.table(LOCATION).beside("misfits").read(), type_violations)


def test_rerun_completes_failed_load_and_is_idempotent(
    spark, reports, tmp_path, database
):
    def snapshot_tables():
        return [
            collect_row_counts(spark.table(f"{database}.{spec.name}"))
            for spec in STAR_TABLES
        ]

    vaccinations, indicators = reports
    failing_df = inject_permanent_failure(vaccinations, "people_vaccinated")
    with pytest.raises(Exception, match="planted failure"):
        loader.publish_star_schema(
            spark, failing_df, indicators, str(tmp_path), database
        )
    loader.publish_star_schema(spark, *reports, str(tmp_path), database)
    snapshot = snapshot_tables()
    assert [row_counts.total() for row_counts in snapshot] == [1, 2, 2, 1, 1]
    loader.publish_star_schema(spark, *reports, str(tmp_path), database)
    assert snapshot_tables() == snapshot


def test_facts_with_unknown_location_are_not_published(spark, reports, tmp_path):
    warehouse = loader.Warehouse(spark, str(tmp_path))
    stale_locations = create_small_dataframe(spark, [("Z",)], "iso_code string")
    with pytest.raises(KeyViolationError, match="unknown_code"):
        warehouse.load_indicator_facts(CASE_FACTS, reports[1], stale_locations)
    assert not warehouse.table(CASE_FACTS).exists()


@pytest.mark.parametrize(
    ("codes", "problem"), [(["A", "A"], "repeated_key"), ([None], "null_key")]
)
def test_primary_key_violation_raises(spark, codes, problem):
    with pytest.raises(KeyViolationError, match=problem):
        loader.verify_keys(
            create_small_dataframe(spark, zip(codes), "iso_code string"), LOCATION, None
        )


def test_dropped_rows_are_not_counted_as_superseded(
    spark, reports, tmp_path, monkeypatch
):
    original_complete = loader.rows.complete
    monkeypatch.setattr(
        loader.rows, "complete", lambda *args: original_complete(*args).limit(0)
    )
    with pytest.raises(EpipanelError, match="not published"):
        loader.Warehouse(spark, str(tmp_path)).load_locations(reports[1])


def test_location_dimension_declares_varchar_lengths(spark, empty_dir):
    databases_before = set(spark.sql("SHOW DATABASES").collect())
    queries.load_location_dimension(spark, empty_dir)
    ((database,),) = set(spark.sql("SHOW DATABASES").collect()) - databases_before
    types = list(get_catalog_types(spark, f"{database}.location").values())
    assert types[:3] == ["varchar(10)", "varchar(100)", "varchar(50)"]


def test_declared_columns_missing_from_source_are_null(spark, reports, tmp_path):
    indicators = reports[1].select("row_id", "iso_code", "population")
    locations = loader.Warehouse(spark, str(tmp_path)).load_locations(indicators)
    assert_rows(locations, [("A", None, None, 100, *[None] * 14)])


def test_flat_table_recomputes_derived_columns_and_quarantines_invalid_rows(
    spark, tmp_path, database
):
    schema = "location string, population double, people_vaccinated double, unvaccinated double"
    rows = [
        ("Aland", 10.4, 2.5, 99.0),
        ("Coria", 0.0, 50.0, 0.0),
        ("L" * 101, 1.0, 1.0, 0.0),
    ]
    rows += [("Huge", 1e19, 1.0, 0.0), ("Overflow", 9e18, -9e18, 0.0)]
    table_name = f"{database}.flat"
    output = str(tmp_path / "flat")
    loader.create_database(spark, database, str(tmp_path))

    stored = loader.publish_flat_table(
        spark, create_small_dataframe(spark, rows, schema), output, table_name
    )
    columns = (
        "location",
        "people_vaccinated",
        "unvaccinated",
        "unvaccinated_per_hundred",
    )
    assert_rows(
        spark.table(table_name),
        [("Aland", 3, 7, 70.0), ("Coria", 50, -50, None)],
        *columns,
    )
    reasons = [
        "location_too_long",
        "population_out_of_range",
        "unvaccinated_out_of_range",
    ]
    assert_rows(stored.quarantine.read(), zip(reasons), "reason")
    assert list(get_catalog_types(spark, table_name).values())[:3] == [
        "varchar(100)",
        "date",
        "bigint",
    ]

    loader.publish_flat_table(
        spark, create_small_dataframe(spark, rows[:1], schema), output, table_name
    )
    assert_rows(spark.table(table_name), [("Aland",)], "location")
    assert (
        "location VARCHAR(100)"
        in spark.sql(f"SHOW CREATE TABLE {table_name}").first()[0]
    )


def test_publish_does_not_overwrite_unrelated_catalog_table(spark, tmp_path, database):
    loader.create_database(spark, database, str(tmp_path / "database"))
    spark.range(3).write.saveAsTable(f"{database}.taken")
    schema = "location string, population double, people_vaccinated double"
    analysis_df = create_small_dataframe(spark, [], schema)
    with pytest.raises(UnsafeWriteError):
        loader.publish_flat_table(
            spark, analysis_df, str(tmp_path / "flat"), f"{database}.taken"
        )
    assert spark.table(f"{database}.taken").count() == 3
