"""Reference DuckDB queries that compute the expected results of the descriptive reports."""

from epipanel.expected_sql import REPORTS_CTE, level

DENSE_DAILY_PANEL = f"""
WITH {REPORTS_CTE},
    calendar AS (
        SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM dose_days GROUP BY location),
    anchors AS (
        SELECT location, date, people_vaccinated AS people FROM dose_days WHERE people NOT NULL)
SELECT c.location, c.date, coalesce(a.date = c.date, false) AS reported, a.people AS carried,
       (c.date - a.date)::INT AS days_stale,
       if(reported, a.people, a.people + (b.people - a.people) * days_stale / (b.date - a.date))
           AS interpolated
FROM calendar c
ASOF LEFT JOIN anchors a ON a.location = c.location AND c.date >= a.date
ASOF LEFT JOIN anchors b ON b.location = c.location AND c.date <= b.date"""

CASE_DAYS_WITH_LATEST_COVERAGE = f"""
WITH {REPORTS_CTE}
SELECT c.row_id, c.location, c.date, c.new_cases,
       max_by(people_vaccinated_per_hundred, v.date) AS coverage, max(v.date) AS coverage_date,
       (c.date - max(v.date))::INT AS age_days
FROM case_reports c
LEFT JOIN dose_days v
  ON v.location = c.location AND v.date <= c.date AND people_vaccinated_per_hundred IS NOT NULL
GROUP BY c.row_id, c.location, c.date, c.new_cases"""

ROLLING_INCIDENCE = f"""
WITH {REPORTS_CTE},
    sums AS (
        SELECT d.location, d.date,
               sum(e.new_cases) FILTER (d.date - e.date < 7) AS cases_7d,
               (count(e.new_cases) FILTER (d.date - e.date < 7))::INT AS days_7d,
               sum(e.new_cases) FILTER (d.date - e.date >= 7) AS earlier
        FROM case_days d
        JOIN case_days e ON e.location = d.location AND e.date BETWEEN d.date - 13 AND d.date
        GROUP BY ALL)
SELECT location, date, cases_7d, days_7d,
       if(population > 0, cases_7d / population * 100000, NULL) AS incidence_7d,
       if(earlier > 0, cases_7d / earlier, NULL) AS growth
FROM sums JOIN places USING (location)"""

SPREAD_BATCHED_CASES = f"""
WITH {REPORTS_CTE},
    days AS (SELECT location, date, new_cases FROM case_days WHERE new_cases IS NOT NULL),
    active AS (
        SELECT location, isodow(date) AS weekday, count(*) AS reports
        FROM days WHERE new_cases > 0 GROUP BY 1, 2
        QUALIFY count(*) > max(count(*)) OVER (PARTITION BY location) * 0.1::DOUBLE),
    rhythms AS (
        SELECT location, list(weekday) AS weekdays FROM active GROUP BY location
        HAVING pow(count(*) / 7, sum(reports)) < 0.001),
    batches AS (
        SELECT d.*, if(new_cases <= 0 OR weekdays IS NULL, 1, least(
                   list_min([(isodow(date) - w + 6) % 7 + 1 FOR w IN weekdays]),
                   date - min(date) OVER earlier + 1,
                   date - max(date) FILTER (new_cases <> 0) OVER (
                       earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))::INT AS size
        FROM days d LEFT JOIN rhythms USING (location)
        WINDOW earlier AS (PARTITION BY location ORDER BY date))
SELECT location, date - back::INT AS date, max(new_cases) FILTER (back = 0) AS new_cases,
       sum(new_cases / size) AS spread_cases, max(size) AS batch_days
FROM (SELECT *, unnest(range(size)) AS back FROM batches) GROUP BY 1, 2"""

COVERAGE_LEVEL_SPELLS = f"""
WITH {REPORTS_CTE},
    days AS (
        SELECT location, date, {level("people_vaccinated_per_hundred")} AS vaccination_level,
               row_number() OVER (PARTITION BY location ORDER BY date)
               - row_number() OVER (PARTITION BY location, vaccination_level ORDER BY date) AS run
        FROM dose_days WHERE people_vaccinated_per_hundred IS NOT NULL),
    spells AS (
        SELECT location, min(date) AS first_date, max(date) AS last_date, vaccination_level,
               count(*) AS reports
        FROM days GROUP BY location, vaccination_level, run)
SELECT *, lead(vaccination_level) OVER series AS next_level,
       (lead(first_date) OVER series - first_date)::INT AS days_to_next
FROM spells WINDOW series AS (PARTITION BY location ORDER BY first_date)"""

LATEST_LOCATION_SNAPSHOT = f"""
WITH {REPORTS_CTE},
    doses AS (
        SELECT DISTINCT ON (location) location, people_vaccinated_per_hundred AS coverage, date
        FROM dose_days WHERE coverage IS NOT NULL ORDER BY date DESC),
    cases AS (
        SELECT DISTINCT ON (location) location, total_cases, date
        FROM case_days WHERE total_cases IS NOT NULL ORDER BY date DESC)
SELECT location, population, coverage, doses.date AS coverage_date,
       if(coverage IS NULL, NULL, {level("coverage")}) AS vaccination_level,
       total_cases, cases.date AS cases_date,
       if(population > 0, total_cases / population * 100000, NULL) AS total_cases_per_100k
FROM (SELECT location FROM dose_days UNION SELECT location FROM case_days)
LEFT JOIN places USING (location) LEFT JOIN doses USING (location)
LEFT JOIN cases USING (location)"""

# Exact distinct counts that the HyperLogLog sketches approximate.
EXACT_REPORTING_LOCATIONS = """
WITH reports AS (
        SELECT location, date FROM vaccinations
        WHERE location IS NOT NULL AND date IS NOT NULL AND isfinite(people_vaccinated)),
    days AS (SELECT date, count(*) AS reports FROM reports GROUP BY date)
SELECT d.date, d.reports, count(DISTINCT location) FILTER (d.date - r.date < 7) AS locations_7d,
       count(DISTINCT location) AS locations_28d
FROM days d JOIN reports r ON r.date BETWEEN d.date - 27 AND d.date GROUP BY d.date, d.reports"""

CONTINENT_MONTH_ROLLUP = f"""
WITH {REPORTS_CTE}
SELECT p.continent, date_trunc('month', date)::DATE AS month,
       count(DISTINCT location) AS locations, count(*) AS location_days,
       sum(new_cases) AS cases, sum(new_deaths) AS deaths,
       sum(new_cases) / sum(p.population) * 100000 AS daily_cases_per_100k
FROM case_days JOIN places p USING (location)
WHERE new_cases IS NOT NULL AND p.continent IS NOT NULL AND p.population > 0
GROUP BY CUBE (p.continent, month) HAVING count(*) > 0"""

CONTINENT_DAILY_COVERAGE = f"""
WITH {REPORTS_CTE},
    reports AS (
        SELECT location, continent, population, date, people_vaccinated
        FROM dose_days JOIN places USING (location)
        WHERE people_vaccinated IS NOT NULL AND continent IS NOT NULL AND population > 0),
    calendar AS (
        SELECT location, unnest(generate_series(
                   min(date), (SELECT max(date) FROM reports), INTERVAL 1 DAY))::DATE AS date
        FROM reports GROUP BY location)
SELECT continent, c.date, count(*) AS locations, sum(r.population) AS population,
       sum(r.people_vaccinated) AS people_vaccinated,
       sum(r.population) - sum(r.people_vaccinated) AS unvaccinated,
       sum(r.people_vaccinated) / sum(r.population) * 100 AS coverage
FROM calendar c ASOF JOIN reports r ON r.location = c.location AND c.date >= r.date
GROUP BY continent, c.date"""

TOP_WEEKLY_INCIDENCE = f"""
WITH {REPORTS_CTE},
    weeks AS (
        SELECT p.continent, date_trunc('week', date)::DATE AS week_start, location,
               sum(new_cases) AS cases, sum(new_cases) / p.population * 100000 AS incidence
        FROM case_days JOIN places p USING (location)
        WHERE new_cases IS NOT NULL AND p.continent IS NOT NULL AND p.population > 0
        GROUP BY p.continent, week_start, location, p.population)
SELECT continent, week_start, (row_number() OVER contest)::INT AS place, location, cases, incidence
FROM weeks WINDOW contest AS (PARTITION BY continent, week_start ORDER BY incidence DESC, location)
QUALIFY place <= 10"""
