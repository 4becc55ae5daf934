"""Warehouse loads and data quality checks, exposed as queries over a data directory.

Each load writes to a new scratch folder and a new catalog database, so a query
never overwrites existing tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans.stages import build_one_shot_table
from epipanel.session import new_scratch_path
from epipanel.sources.inputs import read_tables, read_reports, read_table
from epipanel.warehouse import loader, violations
from epipanel.warehouse.rows import build_location_dimension
from epipanel.warehouse.schema import CASE_FACTS, FLAT_TABLE, TESTING_FACTS


def load_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the one-shot analysis table into the typed 18-column catalog table."""
    analysis = build_one_shot_table(*read_reports(spark, data_dir))
    folder = new_scratch_path(spark, "flat")
    database = _generate_scratch_database_name()
    loader.create_database(spark, database, folder)
    name = f"{database}.{FLAT_TABLE.name}"
    return loader.publish_flat_table(
        spark, analysis, f"{folder}/{FLAT_TABLE.name}", name
    ).read()


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension: name, continent, population and 14 attributes per ISO code."""
    return _create_scratch_warehouse(spark).load_locations(
        read_table(spark, data_dir, "indicators")
    )


def load_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily facts for cases, deaths, hospitalizations and policy stringency."""
    indicators = read_table(spark, data_dir, "indicators")
    return _create_scratch_warehouse(spark).load_indicator_facts(
        CASE_FACTS, indicators, build_location_dimension(indicators)
    )


def load_testing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily facts for test counts, positivity rate and test units."""
    indicators = read_table(spark, data_dir, "indicators")
    locations = build_location_dimension(indicators)
    return _create_scratch_warehouse(spark).load_indicator_facts(
        TESTING_FACTS, indicators, locations
    )


def load_vaccination_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily vaccination facts for the ISO codes in the location dimension."""
    vaccinations, indicators = read_reports(spark, data_dir)
    locations = build_location_dimension(indicators)
    return _create_scratch_warehouse(spark).load_vaccination_facts(
        vaccinations, indicators, locations
    )


def load_unvaccinated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unvaccinated count and population share for each ISO code and date."""
    vaccinations, indicators = read_reports(spark, data_dir)
    return _create_scratch_warehouse(spark).load_unvaccinated_facts(
        vaccinations, build_location_dimension(indicators)
    )


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables and return source row counts by load status."""
    folder = new_scratch_path(spark, "star")
    database = _generate_scratch_database_name()
    return loader.publish_star_schema(
        spark, *read_reports(spark, data_dir), folder, database
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (iso_code, date) keys in the raw reports that contain nulls or are duplicated."""
    return violations.primary_key_violations(read_tables(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports whose ISO code is missing from the location dimension."""
    sources = read_tables(spark, data_dir)
    return violations.foreign_key_orphans(
        sources, build_location_dimension(sources["indicators"])
    )


def declared_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that the declared column types would reject or silently change."""
    return violations.declared_type_violations(read_tables(spark, data_dir))


def _create_scratch_warehouse(spark: SparkSession) -> loader.Warehouse:
    folder = new_scratch_path(spark, "warehouse")
    database = _generate_scratch_database_name()
    loader.create_database(spark, database, folder)
    return loader.Warehouse(spark, folder, database)


def _generate_scratch_database_name() -> str:
    return f"epipanel_scratch_{uuid.uuid4().hex[:12]}"
