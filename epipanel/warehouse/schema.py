"""Warehouse table schemas, and helpers to cast and validate raw values against them."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import CODE_DAY_KEY, LOCATION_ATTRIBUTES, VACCINATION_SHARES
from epipanel.functions.numbers import (
    BIGINT_LIMIT,
    finite_or_null,
    fits_bigint,
    is_finite,
    to_bigint,
)
from epipanel.operators.projection import columns_of_type, existing_columns

# The maximum length of each text column, in code points.
TEXT_LENGTHS = {
    "iso_code": 10,
    "location": 100,
    "continent": 50,
    "tests_units": 50,
    "vaccination_level": 100,
}


@dataclass(frozen=True)
class TableSpec:
    """A table definition with ordered columns of type 'text', 'date', 'bigint' or 'double'."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    def of_type(self, dtype: str) -> list[str]:
        """Return the names of the columns with the given type."""
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == dtype
        ]

    def column_definitions(self) -> str:
        """Return the column definitions for the CREATE TABLE statement."""
        return ", ".join(
            f"`{name}` "
            + (f"VARCHAR({TEXT_LENGTHS[name]})" if dtype == "text" else dtype.upper())
            for name, dtype in self.columns.items()
        )


def _daily_fact_spec(name: str, **measures: str) -> TableSpec:
    return TableSpec(
        name, {"iso_code": "text", "date": "date", **measures}, CODE_DAY_KEY
    )


# The columns of the published tables, in their declared order.
LOCATION = TableSpec(
    "location",
    {
        "iso_code": "text",
        "location": "text",
        "continent": "text",
        "population": "bigint",
        **dict.fromkeys(LOCATION_ATTRIBUTES, "double"),
    },
    ("iso_code",),
)
CASE_FACTS = _daily_fact_spec(
    "case_facts",
    total_cases="bigint",
    new_cases="bigint",
    total_deaths="bigint",
    new_deaths="bigint",
    reproduction_rate="double",
    icu_patients="bigint",
    hosp_patients="bigint",
    weekly_icu_admissions="bigint",
    weekly_hosp_admissions="bigint",
    stringency_index="double",
)
TESTING_FACTS = _daily_fact_spec(
    "testing_facts",
    total_tests="bigint",
    new_tests="bigint",
    positive_rate="double",
    tests_per_case="double",
    tests_units="text",
)
VACCINATION_FACTS = _daily_fact_spec(
    "vaccination_facts",
    total_vaccinations="bigint",
    people_vaccinated="bigint",
    people_fully_vaccinated="bigint",
    total_boosters="bigint",
    new_vaccinations="bigint",
    daily_vaccinations="bigint",
    **dict.fromkeys(VACCINATION_SHARES, "double"),
)
UNVACCINATED_FACTS = _daily_fact_spec(
    "unvaccinated_facts", unvaccinated="bigint", unvaccinated_per_hundred="double"
)
# The part of the vaccination facts that comes from the case reports.
DAILY_DOSES = _daily_fact_spec("daily_doses", new_vaccinations="bigint")
FLAT_TABLE = TableSpec(
    "analysis",
    {
        "location": "text",
        "date": "date",
        "people_vaccinated": "bigint",
        "people_fully_vaccinated": "bigint",
        "total_vaccinations": "bigint",
        "daily_vaccinations": "bigint",
        "people_vaccinated_per_hundred": "double",
        "people_fully_vaccinated_per_hundred": "double",
        "total_vaccinations_per_hundred": "double",
        "population": "bigint",
        "new_cases": "bigint",
        "total_cases": "bigint",
        "unvaccinated": "bigint",
        "unvaccinated_per_hundred": "double",
        "vaccination_level": "text",
        "future_new_cases": "bigint",
        "new_cases_per_100k": "double",
        "future_cases_per_100k": "double",
    },
)
STAR_TABLES = (
    LOCATION,
    CASE_FACTS,
    TESTING_FACTS,
    VACCINATION_FACTS,
    UNVACCINATED_FACTS,
)

_COUNT_COLUMNS = {name for spec in STAR_TABLES for name in spec.of_type("bigint")}


def too_long(name: str) -> Column:
    """Check whether a text column's value exceeds its maximum length, including padding."""
    return F.length(name) > TEXT_LENGTHS[name]


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select the declared columns present in ``df``, casting non-key ones, plus ``extra_columns``.

    Counts are rounded to the nearest integer. Invalid values become null; nothing is truncated.
    """
    float_columns = columns_of_type(df, "double", "float")

    def cast_column(name: str) -> Column:
        dtype = spec.columns[name]
        if dtype == "text":
            return F.when(~too_long(name), F.col(name))
        if name in float_columns:
            return (
                to_bigint(name)
                if dtype == "bigint"
                else finite_or_null(name).cast(dtype)
            )
        return F.col(name).cast(dtype)

    columns = existing_columns(df, spec.columns)
    return df.select(
        *(c if c in spec.key else cast_column(c).alias(c) for c in columns),
        *extra_columns,
    )


def may_violate_types(df: DataFrame, columns: Iterable[str]) -> Column:
    """Build a cheap prefilter that rules out most rows before :func:`find_type_violations`."""
    text_columns, float_columns = _get_columns_to_validate(df, columns)
    conditions = [too_long(name) for name in text_columns]
    conditions += [
        F.col(name) != F.rint(name) for name in float_columns if name in _COUNT_COLUMNS
    ]
    conditions.append(
        F.array_max(F.array(F.lit(0.0), *map(F.abs, float_columns))) >= BIGINT_LIMIT
    )
    return reduce(operator.or_, conditions)


def find_type_violations(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return one row per value in ``columns`` that its declared type would reject or change."""
    text_columns, float_columns = _get_columns_to_validate(df, columns)
    # Classifying each column in place would generate a method too long for the JVM to compile.
    candidates = df.filter(may_violate_types(df, columns))
    check_values = F.array(
        *(F.length(name) - TEXT_LENGTHS[name] for name in text_columns), *float_columns
    )
    exploded = candidates.select(
        "row_id", F.posexplode(check_values).alias("index", "value")
    )
    name = F.lit(text_columns + float_columns)[F.col("index")]
    value = F.col("value").cast("double")
    violation = (
        F.when(F.col("index") < len(text_columns), F.when(value > 0, "too_long"))
        .when(~is_finite(value), "not_finite")
        .when(~name.isin(*_COUNT_COLUMNS), None)
        .when(~fits_bigint(value), "out_of_range")
        .when(value != F.rint(value), "fractional")
    )
    return exploded.select(
        "row_id", name.alias("column_name"), violation.alias("problem")
    ).dropna()


def _get_columns_to_validate(
    df: DataFrame, columns: Iterable[str]
) -> tuple[list[str], list[str]]:
    columns = existing_columns(df, columns)
    float_columns = [
        name for name in columns_of_type(df, "double", "float") if name in columns
    ]
    return [name for name in columns if name in TEXT_LENGTHS], float_columns
