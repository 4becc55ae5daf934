"""Reference DuckDB queries for the expected output of the maintenance jobs."""

from epipanel.columns import VACCINATION_MEASURES
from epipanel.expected_sql import (
    REPORTS_CTE,
    UPDATES_CTE,
    cleaned,
    expand_template,
    standing,
)

_MEASURES = expand_template("@", VACCINATION_MEASURES)


def corrected(entity: str) -> str:
    """Build the query for the current report per entity and date after applying all updates."""
    return f"""
WITH {REPORTS_CTE}, {UPDATES_CTE}, winners AS ({standing("corrections", entity, "update_id")})
SELECT {entity}, date, {_MEASURES}, update_id FROM winners WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT {entity}, date, {_MEASURES}, NULL
FROM ({standing("dose_reports", entity)}) ANTI JOIN winners USING ({entity}, date)"""


UPSERT_VACCINATION_FACTS = corrected("iso_code")

REFRESH_CLEANED_SERIES = f"""
WITH corrected AS ({corrected("location")})
SELECT * EXCLUDE (update_id) FROM ({cleaned("corrected", "update_id")})"""

UPDATE_CHANGE_LOG = f"""
WITH {REPORTS_CTE}, {UPDATES_CTE},
    counted AS (
        SELECT *, count(DISTINCT update_id) OVER (PARTITION BY location, date) AS updates
        FROM corrections),
    compared AS (
        SELECT location, date, update_id, updates, withdrawn, row_id, [
                   name FOR name IN
                   [{expand_template("if(u.@ IS DISTINCT FROM v.@, '@', NULL)", VACCINATION_MEASURES)}]
                   IF name IS NOT NULL] AS differing
        FROM ({standing("counted", order="update_id")}) u
        LEFT JOIN dose_days v USING (location, date))
SELECT location, date, update_id, updates,
       CASE WHEN withdrawn THEN if(row_id IS NULL, 'none', 'delete')
            WHEN row_id IS NULL THEN 'insert'
            WHEN len(differing) > 0 THEN 'change' ELSE 'none' END AS effect,
       if(effect = 'change', list_sort(differing), []) AS changed_columns
FROM compared"""


def _monthly_totals_sql(table: str) -> str:
    return f"""
        SELECT month, count(*) AS size, sum(new_cases) AS cases
        FROM ({standing(table)}) GROUP BY month"""


BACKFILL_MONTH_PARTITIONS = f"""
WITH {REPORTS_CTE},
    loads AS (
        SELECT *, date_trunc('month', date)::DATE AS month,
               received_at >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AS in_second_load
        FROM case_reports WHERE location IS NOT NULL AND date IS NOT NULL),
    first_load AS (SELECT * FROM loads WHERE NOT in_second_load)
SELECT month, coalesce(a.size, 0) AS rows_before, b.size AS rows_after,
       a.cases AS cases_before, b.cases AS cases_after,
       month IN (SELECT month FROM loads WHERE in_second_load) AS rewritten
FROM ({_monthly_totals_sql("loads")}) b LEFT JOIN ({_monthly_totals_sql("first_load")}) a USING (month)"""

LOCATION_ATTRIBUTE_HISTORY = f"""
WITH {REPORTS_CTE},
    carried AS (
        SELECT iso_code, date, {expand_template("last_value(@ IGNORE NULLS) OVER series AS @",
                                     ["location", "continent", "population"])}
        FROM ({standing("case_reports", "iso_code")})
        WINDOW series AS (PARTITION BY iso_code ORDER BY date)),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY iso_code ORDER BY date) - row_number() OVER (
                   PARTITION BY iso_code, location, continent, population ORDER BY date) AS run
        FROM carried)
SELECT iso_code, (row_number() OVER versions)::INT AS version, min(date) AS valid_from,
       lead(min(date)) OVER versions AS valid_to, location, continent, population
FROM runs GROUP BY iso_code, location, continent, population, run
WINDOW versions AS (PARTITION BY iso_code ORDER BY min(date))"""

CASES_AS_KNOWN_MONTHLY = f"""
WITH {REPORTS_CTE},
    moments AS (
        SELECT location, date, row_id, new_cases, received_at,
               date_trunc('month', date)::DATE AS month, unnest([1, 7, 28, NULL]) AS wait
        FROM case_reports WHERE location IS NOT NULL AND date IS NOT NULL),
    known AS (
        SELECT * FROM moments
        WHERE wait IS NULL
           OR epoch_us(received_at) < epoch_us(month + INTERVAL 1 MONTH + to_days(wait))
        QUALIFY row_number() OVER (PARTITION BY location, date, wait ORDER BY row_id DESC) = 1)
SELECT location, month, sum(new_cases) FILTER (wait = 1) AS after_1_day,
       sum(new_cases) FILTER (wait = 7) AS after_7_days,
       sum(new_cases) FILTER (wait = 28) AS after_28_days,
       sum(new_cases) FILTER (wait IS NULL) AS final_cases
FROM known GROUP BY location, month"""
