"""Reference DuckDB SQL for the expected output of each single-step query."""

from epipanel.columns import FORWARD_FILLED_MEASURES, CLEANED_MEASURES
from epipanel.expected_sql import REPORTS_CTE, expand_template, level
from epipanel.sources.expected_sql import NEW_CASE_LINES, VACCINATION_LINES


def _per_row_sql(columns: str, source: str) -> str:
    return f"WITH {REPORTS_CTE} SELECT row_id, location, date, {columns} FROM {source}"


def _same_day_join_sql(how: str) -> str:
    return f"""
WITH {REPORTS_CTE}
SELECT location, date, v.row_id, people_vaccinated_per_hundred,
       c.row_id AS case_id, new_cases, total_cases
FROM dose_reports v {how} JOIN case_reports c USING (location, date)"""


_SERIES_WINDOW = "(PARTITION BY location ORDER BY date NULLS LAST, row_id)"
_WITH_POPULATION = "dose_reports LEFT JOIN places USING (location)"

PROJECT = _per_row_sql("new_cases, total_cases, population", "case_reports")

PROJECT_EXISTING = _per_row_sql(expand_template("@", CLEANED_MEASURES), "dose_reports")

DROP_MISSING = """
SELECT row_id, location, population FROM indicators
WHERE location IS NOT NULL AND isfinite(population)"""

FILL_ZERO = _per_row_sql(
    expand_template("coalesce(@, 0) AS @", CLEANED_MEASURES), "dose_reports"
)

FORWARD_FILL = _per_row_sql(
    expand_template(
        f"if(location IS NULL, @, last_value(@ IGNORE NULLS) OVER {_SERIES_WINDOW}) AS @",
        FORWARD_FILLED_MEASURES,
    ),
    "dose_reports",
)

LEAD_ROWS = _per_row_sql(
    f"""new_cases,
    if(location IS NULL, NULL, lead(new_cases, 14) OVER {_SERIES_WINDOW}) AS future_new_cases""",
    "case_reports",
)

LAST_PER_KEY = f"""
SELECT location, population FROM ({DROP_MISSING})
QUALIFY row_number() OVER (PARTITION BY location ORDER BY row_id DESC) = 1"""

PARSE_DATE = f"""
WITH {VACCINATION_LINES}
SELECT line_id, date, reason IS NOT NULL AS malformed FROM vaccination_lines_checked
WHERE coalesce(reason, 'bad_date') = 'bad_date'"""

WIDE_TO_LONG = f"""
WITH {NEW_CASE_LINES}
SELECT line_id, date, location, cases AS new_cases FROM new_case_lines_cells"""

JOIN_LOOKUP_LEFT = f"""
WITH {REPORTS_CTE} SELECT location, row_id, date, people_vaccinated, population
FROM {_WITH_POPULATION}"""

JOIN_PANEL_LEFT = _same_day_join_sql("LEFT")

JOIN_PANEL_INNER = _same_day_join_sql("INNER")

JOIN_PANEL_OUTER = _same_day_join_sql("FULL")

REMAINDER_COUNT = _per_row_sql(
    "population - people_vaccinated AS unvaccinated", _WITH_POPULATION
)

COMPLEMENT_PERCENT = _per_row_sql(
    "100 - people_vaccinated_per_hundred AS unvaccinated_per_hundred", "dose_reports"
)

REMAINDER_PERCENT = _per_row_sql(
    "(population - people_vaccinated) / nullif(population, 0) * 100 AS unvaccinated_per_hundred",
    _WITH_POPULATION,
)

RATE_PER_100K = _per_row_sql(
    "new_cases / nullif(p.population, 0) * 100000 AS new_cases_per_100k",
    "case_reports LEFT JOIN places p USING (location)",
)

THRESHOLD_BAND = _per_row_sql(
    f"people_vaccinated_per_hundred, {level('people_vaccinated_per_hundred')} AS vaccination_level",
    "dose_reports",
)
