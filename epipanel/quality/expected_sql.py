"""DuckDB reference SQL for the expected output of the data quality checks."""

from collections.abc import Sequence

from epipanel.columns import VACCINATION_MEASURES
from epipanel.expected_sql import (
    INDICATOR_NUMERIC_COLUMNS,
    REPORTS_CTE,
    expand_template,
    level,
)
from epipanel.plans.expected_sql import COMBINED, ENRICHED, ONE_SHOT, STAGED
from epipanel.sources.expected_sql import (
    NEW_CASE_LINES,
    TOTAL_CASE_LINES,
    VACCINATION_LINES,
    number,
    present,
)

_LINE_TABLES = ("new_case_lines", "total_case_lines", "vaccination_lines")
_ALL_LINES = f"WITH {NEW_CASE_LINES}, {TOTAL_CASE_LINES}, {VACCINATION_LINES}"
_UNION = " UNION ALL "

REJECTED_LINES_REPORT = _ALL_LINES + expand_template(
    """
SELECT '@' AS source, line_id, file_name, line_no, reason, line
FROM @_checked WHERE reason IS NOT NULL""",
    _LINE_TABLES,
    _UNION,
)

INFER_FILE_SCHEMAS = _ALL_LINES + expand_template(
    f"""
SELECT '@' AS source, file_name, slot::INT AS position, column_name,
       CASE WHEN count({number("cell")}) < count(cell) THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                          AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(cell) AS present, count(field) - count(cell) AS missing
FROM (SELECT file_name, generate_subscripts(fields, 1) AS slot, unnest(fields) AS column_name
      FROM @_split WHERE line_no = 1)
LEFT JOIN (
    SELECT *, {present("field")} AS cell
    FROM (SELECT file_name, generate_subscripts(fields, 1) AS slot, unnest(fields) AS field
          FROM @_checked WHERE len(fields) = len(names))) USING (file_name, slot)
GROUP BY file_name, slot, column_name""",
    _LINE_TABLES,
    _UNION,
)


def _profile_sql(table: str, columns: Sequence[str]) -> str:
    template = f"""
SELECT '{table}' AS source, '@' AS column_name, count(*) AS row_count,
       count(*) - count(@) AS null_count, count(@) - count(x) AS non_finite_count,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
       count(DISTINCT x) AS distinct_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (SELECT @, if(isfinite(@), @, NULL) AS x FROM {table})"""
    return expand_template(template, columns, _UNION)


COLUMN_PROFILE = _UNION.join(
    [
        _profile_sql("vaccinations", VACCINATION_MEASURES),
        _profile_sql("indicators", INDICATOR_NUMERIC_COLUMNS),
    ]
)

IMPLAUSIBLE_VACCINATION_ROWS = f"""
WITH {REPORTS_CTE},
    checked AS (
        SELECT row_id, unnest([
                   if({expand_template("@ < 0", VACCINATION_MEASURES, " OR ")}, 'negative', NULL),
                   if(people_fully_vaccinated > people_vaccinated, 'fully_above_people', NULL),
                   if(people_vaccinated > total_vaccinations, 'people_above_doses', NULL),
                   if(people_vaccinated > population, 'people_above_population', NULL),
                   if(people_vaccinated_per_hundred > 100, 'coverage_above_100', NULL)
               ]) AS rule, location, date
        FROM dose_reports LEFT JOIN places USING (location))
SELECT * FROM checked WHERE rule IS NOT NULL"""

POPULATION_CONFLICTS = """
SELECT location, count(DISTINCT population) AS distinct_values,
       min(population) AS min_population, max(population) AS max_population,
       last(population ORDER BY row_id) AS last_in_file,
       last(population ORDER BY date NULLS FIRST, row_id) AS latest_by_date,
       last_in_file <> latest_by_date AS order_matters
FROM indicators WHERE location IS NOT NULL AND isfinite(population)
GROUP BY location HAVING distinct_values > 1"""


def _measure_values_sql(table: str, measures: Sequence[str]) -> str:
    template = f"SELECT location, '@' AS measure, date, @ AS reported FROM {table} WHERE @ NOT NULL"
    return expand_template(template, measures, _UNION)


CUMULATIVE_DECREASES = f"""
WITH {REPORTS_CTE},
    reported_values AS (
        {_measure_values_sql("dose_days", VACCINATION_MEASURES[:4])}
        UNION ALL {_measure_values_sql("case_days", ["total_cases", "total_deaths", "total_tests"])})
SELECT *, lag(reported) OVER series AS previous, lag(date) OVER series AS previous_date,
       previous - reported AS decrease
FROM reported_values WINDOW series AS (PARTITION BY location, measure ORDER BY date)
QUALIFY reported < previous"""

NEW_VS_TOTAL_CASES = f"""
WITH {REPORTS_CTE},
    totals AS (
        SELECT location, date, lag(date) OVER series AS previous_date,
               total_cases - lag(total_cases) OVER series AS total_change
        FROM case_days WHERE total_cases IS NOT NULL
        WINDOW series AS (PARTITION BY location ORDER BY date))
SELECT t.*, coalesce(sum(new_cases), 0) AS summed_new,
       (t.date - previous_date - count(new_cases))::INT AS unknown_days,
       total_change - summed_new AS discrepancy
FROM totals t
JOIN case_days c ON c.location = t.location AND c.date > previous_date AND c.date <= t.date
GROUP BY t.location, t.date, previous_date, total_change HAVING abs(discrepancy) >= 1"""

REPORTING_GAPS = f"""
WITH {REPORTS_CTE},
    calendar AS (
        SELECT location, min(date) AS first_day, max(date) AS last_day,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM dose_days GROUP BY location),
    unreported AS (
        SELECT calendar.*, row_id,
               date - (row_number() OVER (PARTITION BY location ORDER BY date))::INT AS run
        FROM calendar LEFT JOIN dose_days USING (location, date) WHERE people_vaccinated IS NULL)
SELECT location, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days,
       (count(*) - count(row_id))::INT AS absent_days,
       CASE WHEN gap_start = first_day AND gap_end = last_day THEN 'never'
            WHEN gap_start = first_day THEN 'leading'
            WHEN gap_end = last_day THEN 'trailing' ELSE 'inner' END AS kind
FROM unreported GROUP BY location, first_day, last_day, run"""

CASE_SPIKE_OUTLIERS = f"""
WITH {REPORTS_CTE}
SELECT location, date, new_cases, (count(*) OVER nearby)::INT AS neighbours,
       median(new_cases) OVER nearby AS local_median, mad(new_cases) OVER nearby AS local_mad,
       (new_cases - local_median) / greatest(local_mad, 1) AS score
FROM case_days WHERE new_cases IS NOT NULL
WINDOW nearby AS (PARTITION BY location ORDER BY date
                  RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING)
QUALIFY neighbours >= 7 AND abs(score) > 6"""

CASE_SOURCE_RECONCILIATION = f"""
WITH {REPORTS_CTE}, {NEW_CASE_LINES},
    matrix AS (
        SELECT * FROM new_case_lines_cells WHERE date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location, date ORDER BY line_id DESC, slot DESC) = 1)
SELECT location, date, cases AS matrix_cases, new_cases AS table_cases,
       CASE WHEN new_cases IS NULL THEN 'matrix_only'
            WHEN cases IS NULL THEN 'table_only' ELSE 'different' END AS finding
FROM matrix FULL JOIN case_days USING (location, date) WHERE cases IS DISTINCT FROM new_cases"""

STAGED_VS_ONE_SHOT = f"""
WITH {ENRICHED}, {COMBINED}, {STAGED}, {ONE_SHOT},
    s AS (
        SELECT location, count(*) AS size, count(*) FILTER (future_new_cases IS NULL) AS blank,
               avg(future_cases_per_100k) AS rate
        FROM staged GROUP BY location),
    o AS (
        SELECT location, count(*) AS size, count(*) FILTER (future_new_cases = 0) AS blank,
               avg(future_cases_per_100k) AS rate
        FROM one_shot GROUP BY location)
SELECT location, coalesce(s.size, 0) AS staged_rows, coalesce(o.size, 0) AS one_shot_rows,
       coalesce(s.blank, 0) AS staged_unknown_future, coalesce(o.blank, 0) AS one_shot_zero_future,
       s.rate AS staged_mean_rate, o.rate AS one_shot_mean_rate
FROM s FULL JOIN o USING (location) WHERE location IS NOT NULL"""

UNVACCINATED_DEFINITION_GAP = f"""
WITH {REPORTS_CTE}
SELECT location, date, 100 - coalesce(people_vaccinated_per_hundred, 0) AS from_percentage,
       (population - coalesce(last_value(people_vaccinated IGNORE NULLS) OVER series, 0))
           / population * 100 AS from_counts,
       from_percentage - from_counts AS gap,
       people_vaccinated_per_hundred IS NULL AS percentage_missing
FROM dose_days JOIN places USING (location) WHERE population > 0
WINDOW series AS (PARTITION BY location ORDER BY date)
QUALIFY abs(gap) > 1"""

ZERO_FILL_MISCLASSIFICATION = f"""
WITH {REPORTS_CTE},
    days AS (
        SELECT location, date, people_vaccinated_per_hundred AS own,
               last_value(own IGNORE NULLS) OVER (PARTITION BY location ORDER BY date) AS carried
        FROM dose_days)
SELECT date_trunc('month', date)::DATE AS month, {level("own")} AS zero_filled_level,
       {level("carried")} AS carried_level, count(*) AS days, count(DISTINCT location) AS locations
FROM days GROUP BY ALL"""

LOOK_AHEAD_DRIFT = """
SELECT days_ahead::INT AS days_ahead, count(*) AS row_count, count(DISTINCT location) AS locations
FROM (SELECT location, if(location IS NULL, NULL, lead(date, 14) OVER series - date) AS days_ahead
      FROM vaccinations v LEFT JOIN indicators i USING (location, date)
      WINDOW series AS (PARTITION BY location ORDER BY date NULLS LAST, v.row_id, i.row_id))
GROUP BY ALL"""

JOIN_COVERAGE_REPORT = """
WITH reports AS (
        SELECT location, date, 'v' AS side, NULL AS population FROM vaccinations
        UNION ALL SELECT location, date, 'i', population FROM indicators),
    days AS (
        SELECT *, min(side) OVER same_day || max(side) OVER same_day AS sides
        FROM reports WINDOW same_day AS (PARTITION BY location, date)),
    pairs AS (
        SELECT location, count(*) AS pairs
        FROM vaccinations JOIN indicators USING (location, date) GROUP BY location)
SELECT location, count(DISTINCT date) FILTER (sides = 'iv') AS shared_days,
       count(DISTINCT date) FILTER (sides = 'vv') AS vaccination_only_days,
       count(DISTINCT date) FILTER (sides = 'ii') AS case_only_days,
       coalesce(max(pairs), 0) AS joined_rows, count(*) - count(date) AS undated_rows,
       count(*) FILTER (isfinite(population)) > 0 AS has_population
FROM days LEFT JOIN pairs USING (location) WHERE location IS NOT NULL GROUP BY location"""

LOCATION_IDENTITY_GROUPS = """
WITH RECURSIVE
    uses AS (
        SELECT location, iso_code FROM vaccinations WHERE location IS NOT NULL
        UNION SELECT location, iso_code FROM indicators WHERE location IS NOT NULL),
    reach(location, other) AS (
        SELECT location, location FROM uses
        UNION
        SELECT reach.location, b.location
        FROM reach JOIN uses a ON a.location = other JOIN uses b ON b.iso_code = a.iso_code)
SELECT reach.location, min(other) AS group_name,
       count(DISTINCT other) AS names, count(DISTINCT iso_code) AS codes
FROM reach JOIN uses ON uses.location = other GROUP BY reach.location"""
