"""Reference DuckDB SQL for the expected output of the warehouse loads and data quality checks."""

from collections.abc import Sequence

from epipanel.columns import (
    INDICATOR_COUNTS,
    INDICATOR_RATES,
    LOCATION_ATTRIBUTES,
    VACCINATION_COUNTS,
    VACCINATION_SHARES,
)
from epipanel.expected_sql import REPORTS_CTE, expand_template, standing
from epipanel.plans.expected_sql import ENRICHED, ONE_SHOT

_LOAD_STATUSES = ("bad_key", "orphan", "superseded", "loaded")
_SOURCE_TABLES = ("vaccinations", "indicators")
_FLAT_COUNT_COLUMNS = (
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_vaccinations",
    "daily_vaccinations",
    "population",
    "new_cases",
    "total_cases",
    "future_new_cases",
)


def _round_to_bigint_sql(*columns: str) -> str:
    return expand_template("try_cast(round(@) AS BIGINT) AS @", columns)


_STAR_CTES = f"""{REPORTS_CTE},
    fitting AS (
        SELECT * REPLACE (if(length(location) <= 100, location, NULL) AS location,
                          if(length(continent) <= 50, continent, NULL) AS continent,
                          {_round_to_bigint_sql("population")})
        FROM case_reports WHERE length(iso_code) <= 10),
    codes AS (
        SELECT iso_code, {expand_template("max_by(@, row_id) FILTER (@ IS NOT NULL) AS @",
                               ("location", "continent", "population", *LOCATION_ATTRIBUTES))}
        FROM fitting GROUP BY iso_code),
    case_facts AS ({standing("fitting", "iso_code")}),
    dose_facts AS (
        SELECT * FROM ({standing("dose_reports", "iso_code")}) SEMI JOIN codes USING (iso_code))"""

LOAD_FLAT_TABLE = f"""
WITH {ENRICHED}, {ONE_SHOT},
    whole AS (SELECT * REPLACE ({_round_to_bigint_sql(*_FLAT_COUNT_COLUMNS)}) FROM one_shot),
    derived AS (
        SELECT * REPLACE (try_cast(population::HUGEINT - people_vaccinated AS BIGINT)
                          AS unvaccinated)
        FROM whole)
SELECT * REPLACE (unvaccinated / nullif(population, 0) * 100 AS unvaccinated_per_hundred)
FROM derived
WHERE coalesce(length(location), 0) <= 100
  AND {expand_template("@ IS NOT NULL", (*_FLAT_COUNT_COLUMNS, "unvaccinated"), " AND ")}"""

LOAD_LOCATION_DIMENSION = f"WITH {_STAR_CTES} SELECT * FROM codes"

LOAD_CASE_FACTS = f"""
WITH {_STAR_CTES}
SELECT iso_code, date, {_round_to_bigint_sql("total_cases", "new_cases", "total_deaths", "new_deaths")},
       reproduction_rate, {_round_to_bigint_sql("icu_patients", "hosp_patients")},
       {_round_to_bigint_sql("weekly_icu_admissions", "weekly_hosp_admissions")}, stringency_index
FROM case_facts"""

LOAD_TESTING_FACTS = f"""
WITH {_STAR_CTES}
SELECT iso_code, date, {_round_to_bigint_sql("total_tests", "new_tests")}, positive_rate, tests_per_case,
       if(length(tests_units) <= 50, tests_units, NULL) AS tests_units
FROM case_facts"""

LOAD_VACCINATION_FACTS = f"""
WITH {_STAR_CTES}
SELECT iso_code, date,
       {_round_to_bigint_sql("total_vaccinations", "people_vaccinated", "people_fully_vaccinated")},
       {_round_to_bigint_sql("total_boosters", "new_vaccinations", "daily_vaccinations")},
       {expand_template("@", VACCINATION_SHARES)}
FROM dose_facts LEFT JOIN case_facts USING (iso_code, date)"""

LOAD_UNVACCINATED_FACTS = f"""
WITH {_STAR_CTES}
SELECT iso_code, date,
       try_cast(population::HUGEINT - try_cast(round(people_vaccinated) AS BIGINT) AS BIGINT)
           AS unvaccinated,
       unvaccinated / nullif(population, 0) * 100 AS unvaccinated_per_hundred
FROM dose_facts JOIN codes USING (iso_code)"""


def _audit_sql(target_table: str, source_table: str, primary_key: Sequence[str]) -> str:
    return f"""
SELECT '{target_table}' AS table_name, count(*) AS source_rows,
       {expand_template("count(*) FILTER (fate = '@') AS @_rows", _LOAD_STATUSES)}
FROM (SELECT CASE WHEN {expand_template("@ IS NULL", primary_key, " OR ")} OR length(iso_code) > 10 THEN 'bad_key'
                  WHEN NOT coalesce(iso_code IN (SELECT iso_code FROM indicators), false)
                      THEN 'orphan'
                  WHEN row_id < max(row_id) OVER (PARTITION BY {expand_template("@", primary_key)}) THEN 'superseded'
                  ELSE 'loaded' END AS fate
      FROM {source_table})"""


PUBLISH_STAR_SCHEMA = " UNION ALL ".join(
    [
        _audit_sql("location", "indicators", ["iso_code"]),
        _audit_sql("case_facts", "indicators", ["iso_code", "date"]),
        _audit_sql("testing_facts", "indicators", ["iso_code", "date"]),
        _audit_sql("vaccination_facts", "vaccinations", ["iso_code", "date"]),
        _audit_sql("unvaccinated_facts", "vaccinations", ["iso_code", "date"]),
    ]
)

PRIMARY_KEY_VIOLATIONS = expand_template(
    """
SELECT '@' AS source, iso_code, date,
       if(iso_code IS NULL OR date IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM @ GROUP BY iso_code, date HAVING iso_code IS NULL OR date IS NULL OR count(*) > 1""",
    _SOURCE_TABLES,
    " UNION ALL ",
)

FOREIGN_KEY_ORPHANS = expand_template(
    """
SELECT '@' AS source, row_id, iso_code, location, date FROM @
WHERE iso_code IS NOT NULL
  AND iso_code NOT IN (SELECT iso_code FROM indicators WHERE length(iso_code) <= 10)""",
    _SOURCE_TABLES,
    " UNION ALL ",
)


def _type_violations_sql(
    table: str,
    max_lengths: dict[str, int],
    count_columns: Sequence[str],
    rate_columns: Sequence[str],
) -> str:
    checks = {
        name: f"WHEN length({name}) > {limit} THEN 'too_long'"
        for name, limit in max_lengths.items()
    }
    checks |= {
        name: f"WHEN NOT isfinite({name}) THEN 'not_finite'"
        for name in (*count_columns, *rate_columns)
    }
    for name in count_columns:
        checks[name] += f" WHEN try_cast({name} AS BIGINT) IS NULL THEN 'out_of_range'"
        checks[name] += f" WHEN {name} <> floor({name}) THEN 'fractional'"
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS source, row_id, '{name}' AS column_name, CASE {when_clauses} END AS problem
FROM {table} WHERE {name} IS NOT NULL AND problem IS NOT NULL"""
        for name, when_clauses in checks.items()
    )


_KEY_LENGTHS = {"iso_code": 10, "location": 100}

DECLARED_TYPE_VIOLATIONS = " UNION ALL ".join(
    [
        _type_violations_sql(
            "vaccinations", _KEY_LENGTHS, VACCINATION_COUNTS, VACCINATION_SHARES
        ),
        _type_violations_sql(
            "indicators",
            {**_KEY_LENGTHS, "continent": 50, "tests_units": 50},
            INDICATOR_COUNTS,
            INDICATOR_RATES + LOCATION_ATTRIBUTES,
        ),
    ]
)
