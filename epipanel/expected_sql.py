"""Shared fragments for the reference SQL that defines the expected query results.

Each package has an ``expected_sql`` module with one DuckDB statement per query. The statements are
written for clarity, not for scale, and share only column names with the Spark jobs; the tests
compare the two. The fragments here are common table expressions over the raw tables.
"""

from collections.abc import Iterable

from epipanel.columns import (
    FORWARD_FILLED_MEASURES,
    INDICATOR_COUNTS,
    INDICATOR_RATES,
    LOCATION_ATTRIBUTES,
    SAME_DAY_MEASURES,
    VACCINATION_MEASURES,
)

INDICATOR_NUMERIC_COLUMNS = INDICATOR_COUNTS + INDICATOR_RATES + LOCATION_ATTRIBUTES


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing every ``@`` with the column name."""
    return separator.join(template.replace("@", column) for column in columns)


def level(coverage: str) -> str:
    """Build a CASE expression that buckets coverage into levels. Null maps to Low."""
    return (
        f"CASE WHEN {coverage} >= 70 THEN 'High (>=70%)' "
        f"WHEN {coverage} >= 40 THEN 'Medium (40–69%)' ELSE 'Low (<40%)' END"
    )


def standing(table: str, entity: str = "location", order: str = "row_id") -> str:
    """Build SQL that keeps the latest row per entity and date, dropping null keys."""
    return f"""
        SELECT * FROM {table} WHERE {entity} IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {entity}, date ORDER BY {order} DESC) = 1"""


def latest_attributes_sql(entity: str) -> str:
    """Build SQL that selects the latest non-null value of each attribute per entity."""
    columns = ("continent", "population", *LOCATION_ATTRIBUTES)
    return f"""
        SELECT {entity}, {expand_template("max_by(@, row_id) FILTER (@ IS NOT NULL) AS @", columns)}
        FROM case_reports WHERE {entity} IS NOT NULL GROUP BY {entity}"""


def cleaned(table: str, order_column: str) -> str:
    """Build SQL that forward-fills cumulative counts per location, then fills nulls with zero."""
    forward_fill = "coalesce(if(location IS NULL, @, last_value(@ IGNORE NULLS) OVER series), 0) AS @"
    return f"""
        SELECT {order_column}, location, date,
               {expand_template(forward_fill, FORWARD_FILLED_MEASURES)}, {expand_template("coalesce(@, 0) AS @", SAME_DAY_MEASURES)}
        FROM {table}
        WINDOW series AS (PARTITION BY location ORDER BY date NULLS LAST, {order_column})"""


def _select_finite_sql(table: str, columns: Iterable[str]) -> str:
    return f"SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @', columns)}) FROM {table}"


REPORTS_CTE = f"""
    dose_reports AS ({_select_finite_sql("vaccinations", VACCINATION_MEASURES)}),
    case_reports AS ({_select_finite_sql("indicators", INDICATOR_NUMERIC_COLUMNS)}),
    dose_days AS ({standing("dose_reports")}),
    case_days AS ({standing("case_reports")}),
    places AS ({latest_attributes_sql("location")})"""

UPDATES_CTE = f"corrections AS ({_select_finite_sql('vaccination_updates', VACCINATION_MEASURES)})"

OBSERVATIONS_CTE = f"""{REPORTS_CTE},
    observations AS (
        SELECT p.*, v.date, date_trunc('month', v.date)::DATE AS month,
               v.people_vaccinated_per_hundred AS coverage,
               {level("coverage")} AS vaccination_level,
               c.new_cases AS future_cases, c.new_cases / p.population * 100000 AS outcome
        FROM dose_days v
        JOIN case_days c ON c.location = v.location AND c.date = v.date + 14
        JOIN places p ON p.location = v.location
        WHERE coverage IS NOT NULL AND c.new_cases IS NOT NULL AND p.population > 0)"""
