"""DuckDB reference SQL for the expected output of the batch jobs and exports."""

from epipanel.columns import CLEANED_MEASURES, VACCINATION_MEASURES
from epipanel.expected_sql import REPORTS_CTE, cleaned, expand_template, level
from epipanel.sources.expected_sql import (
    LENIENT_MISSING_TOKENS,
    NEW_CASE_LINES,
    TOTAL_CASE_LINES,
    VACCINATION_LINES,
    lenient_fields_ctes,
    number,
    present,
)

ENRICHED = f"""{REPORTS_CTE},
    cleaned AS ({cleaned("dose_reports", "row_id")}),
    enriched AS (
        SELECT cleaned.*, population, population - people_vaccinated AS unvaccinated,
               100 - people_vaccinated_per_hundred AS unvaccinated_per_hundred
        FROM cleaned LEFT JOIN places USING (location))"""

COMBINED = f"""{NEW_CASE_LINES}, {TOTAL_CASE_LINES},
    combined AS (
        SELECT date, location, n.cases AS new_cases, t.cases AS total_cases
        FROM new_case_lines_cells n FULL JOIN total_case_lines_cells t USING (location, date))"""

STAGED = f"""
    staged AS (
        SELECT enriched.* EXCLUDE (row_id), new_cases, total_cases,
               {level("people_vaccinated_per_hundred")} AS vaccination_level,
               lead(new_cases, 14) OVER (
                   PARTITION BY location
                   ORDER BY date, row_id, new_cases NULLS LAST, total_cases NULLS LAST
               ) AS future_new_cases,
               new_cases / nullif(population, 0) * 100000 AS new_cases_per_100k,
               future_new_cases / nullif(population, 0) * 100000 AS future_cases_per_100k
        FROM enriched JOIN combined USING (location, date))"""

ONE_SHOT = f"""
    unfilled AS (
        SELECT e.*, c.new_cases, c.total_cases,
               if(e.location IS NULL, NULL, lead(c.new_cases, 14) OVER (
                   PARTITION BY e.location ORDER BY e.date NULLS LAST, e.row_id, c.row_id
               )) AS future_new_cases
        FROM enriched e LEFT JOIN case_reports c USING (location, date)),
    one_shot AS (
        SELECT location, date, {expand_template("@", CLEANED_MEASURES)},
               {expand_template("coalesce(@, 0) AS @", ["population", "new_cases", "total_cases"])},
               coalesce(unvaccinated, 0) AS unvaccinated, unvaccinated_per_hundred,
               {level("people_vaccinated_per_hundred")} AS vaccination_level,
               coalesce(future_new_cases, 0) AS future_new_cases,
               coalesce(new_cases / nullif(population, 0) * 100000, 0) AS new_cases_per_100k,
               coalesce(future_new_cases / nullif(population, 0) * 100000, 0)
                   AS future_cases_per_100k
        FROM unfilled)"""

CLEAN_VACCINATION_SERIES = f"WITH {ENRICHED} SELECT * FROM cleaned"

ATTACH_POPULATION = f"WITH {ENRICHED} SELECT * FROM enriched"

COMBINE_CASE_MATRICES = f"WITH {COMBINED} SELECT * FROM combined"

STAGED_ANALYSIS_TABLE = f"WITH {ENRICHED}, {COMBINED}, {STAGED} SELECT * FROM staged"

ONE_SHOT_ANALYSIS_TABLE = f"WITH {ENRICHED}, {ONE_SHOT} SELECT * FROM one_shot"

_RELEASE_SUMMARY = f"""
    WITH {ENRICHED}, {ONE_SHOT}
    SELECT nullif(location, '') AS location, vaccination_level, count(*) AS row_count,
           max(date) AS last_date, {expand_template("sum(@) AS @", ["new_cases", "future_new_cases"])}
    FROM one_shot GROUP BY 1, 2"""
_BEFORE_CUTOFF_CTE = (
    "@ AS (FROM main.@ WHERE received_at < TIMESTAMPTZ '2021-10-01 00:00:00+00')"
)

REPUBLISH_ANALYSIS_TABLE = f"""
SELECT 1 AS release, * FROM (WITH {expand_template(_BEFORE_CUTOFF_CTE, ["vaccinations", "indicators"])} FROM ({_RELEASE_SUMMARY}))
UNION ALL SELECT 2, * FROM ({_RELEASE_SUMMARY})"""

LOAD_FILES_WITH_CONVENTIONS = f"""
WITH {lenient_fields_ctes("vaccination_lines", "list_position(h.fields, 'date')")},
    {lenient_fields_ctes("new_case_lines", "1")}, {lenient_fields_ctes("total_case_lines", "1")},
    cells AS (
        SELECT source, line_id, position, if(place IN {LENIENT_MISSING_TOKENS}, NULL, place) AS location,
               date, name AS measure, cell
        FROM (SELECT *, fields[list_position(names, 'location')] AS place
              FROM vaccination_lines_fields)
        WHERE name IN ({expand_template("'@'", VACCINATION_MEASURES)})
          AND position = list_position(names, name)
        UNION ALL SELECT source, line_id, position, name, date, 'new_cases', cell
        FROM new_case_lines_fields WHERE position > 1
        UNION ALL SELECT source, line_id, position, name, date, 'total_cases', cell
        FROM total_case_lines_fields WHERE position > 1)
SELECT * EXCLUDE (cell), {number("cell")} AS value,
       CASE WHEN cell IN {LENIENT_MISSING_TOKENS} THEN 'missing'
            WHEN value IS NULL THEN 'spoiled' ELSE 'number' END AS status
FROM cells"""

CORRECTED_ANALYSIS_TABLE = f"""
WITH {REPORTS_CTE},
    carried AS (
        SELECT location, date,
               last_value(people_vaccinated IGNORE NULLS) OVER series AS people,
               last_value(people_vaccinated_per_hundred IGNORE NULLS) OVER series AS coverage
        FROM dose_days WINDOW series AS (PARTITION BY location ORDER BY date))
SELECT v.location, v.date, people AS people_vaccinated, coverage AS people_vaccinated_per_hundred,
       p.population, p.population - people AS unvaccinated, today.new_cases,
       if(coverage IS NULL, NULL, {level("coverage")}) AS vaccination_level,
       later.new_cases AS future_new_cases,
       today.new_cases / nullif(p.population, 0) * 100000 AS new_cases_per_100k,
       later.new_cases / nullif(p.population, 0) * 100000 AS future_cases_per_100k
FROM carried v
LEFT JOIN places p ON p.location = v.location
LEFT JOIN case_days today ON today.location = v.location AND today.date = v.date
LEFT JOIN case_days later ON later.location = v.location AND later.date = v.date + 14"""

READ_VACCINATION_FILES = f"WITH {VACCINATION_LINES} SELECT * FROM delivered"

CLEAN_VACCINATION_FILES = f"WITH {VACCINATION_LINES} {cleaned('delivered', 'line_id')}"

REWRITE_STORED_STAGE = f"""
WITH {REPORTS_CTE}
SELECT location, date, people_vaccinated_per_hundred, new_cases, p.population,
       {level("people_vaccinated_per_hundred")} AS vaccination_level,
       new_cases / nullif(p.population, 0) * 100000 AS new_cases_per_100k
FROM dose_days JOIN case_days USING (location, date) LEFT JOIN places p USING (location)"""

CSV_ROUND_TRIP = f"""
WITH {REPORTS_CTE}
SELECT * REPLACE ({expand_template(present("@") + " AS @", ["location", "iso_code", "source_note"])})
FROM dose_reports"""

SORTED_PANEL_EXPORT = """
SELECT row_number() OVER (ORDER BY location NULLS LAST, date NULLS LAST, row_id) AS position,
       row_id, location, date
FROM vaccinations"""

CASE_MATRIX_EXPORT = f"""
WITH {REPORTS_CTE},
    sheets AS (
        SELECT location, (row_number() OVER (ORDER BY location) - 1) // 250 + 1 AS sheet
        FROM (SELECT DISTINCT location FROM case_days)),
    sheet_days AS (SELECT DISTINCT sheet, date FROM case_days JOIN sheets USING (location))
SELECT sheet, date, min(location) AS first_location, list(new_cases ORDER BY location) AS cells
FROM sheet_days JOIN sheets USING (sheet) LEFT JOIN case_days USING (location, date)
GROUP BY sheet, date"""
