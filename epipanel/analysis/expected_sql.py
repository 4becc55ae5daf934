"""DuckDB reference SQL for the expected results of the descriptive analyses."""

from epipanel.expected_sql import (
    OBSERVATIONS_CTE,
    REPORTS_CTE,
    latest_attributes_sql,
    level,
    standing,
)
from epipanel.plans.expected_sql import ENRICHED, ONE_SHOT

FUTURE_RATE_BY_LEVEL = f"""
WITH {OBSERVATIONS_CTE}
SELECT vaccination_level, count(*) AS observations, count(DISTINCT location) AS locations,
       avg(outcome) AS mean_rate, median(outcome) AS median_rate,
       stddev_samp(outcome) AS stddev_rate,
       sum(future_cases) / sum(population) * 100000 AS pooled_rate
FROM observations GROUP BY vaccination_level"""

HORIZON_SWEEP = f"""
WITH {REPORTS_CTE},
    asked AS (
        SELECT location, date, {level("people_vaccinated_per_hundred")} AS vaccination_level,
               unnest([0, 7, 14, 21, 28, 42, 56]) AS horizon_days
        FROM dose_days WHERE people_vaccinated_per_hundred IS NOT NULL),
    means AS (
        SELECT horizon_days, vaccination_level, count(*) AS observations,
               avg(new_cases / p.population * 100000) AS mean_rate
        FROM asked a
        JOIN case_days c ON c.location = a.location AND c.date = a.date + horizon_days
        JOIN places p ON p.location = a.location
        WHERE new_cases IS NOT NULL AND p.population > 0 GROUP BY ALL)
SELECT m.*, m.mean_rate / nullif(low.mean_rate, 0) AS ratio_to_low
FROM means m
LEFT JOIN means low ON low.horizon_days = m.horizon_days AND low.vaccination_level LIKE 'Low%'"""

COVERAGE_DECILE_OUTCOMES = f"""
WITH {OBSERVATIONS_CTE},
    placed AS (
        SELECT *,
               (1 + 10 * (rank() OVER (ORDER BY coverage) - 1) // count(*) OVER ())::INT AS decile
        FROM observations)
SELECT decile, count(*) AS observations, min(coverage) AS min_coverage,
       max(coverage) AS max_coverage, avg(outcome) AS mean_rate
FROM placed GROUP BY decile"""

STRATIFIED_RATE_RATIO = f"""
WITH {OBSERVATIONS_CTE},
    cells AS (
        SELECT continent, month, vaccination_level,
               sum(future_cases) AS cases, sum(population) AS people
        FROM observations GROUP BY ALL),
    pairs AS (
        SELECT a.vaccination_level, a.cases * b.people / (a.people + b.people) AS numerator,
               b.cases * a.people / (a.people + b.people) AS divisor
        FROM cells a JOIN cells b USING (continent, month) WHERE b.vaccination_level LIKE 'Low%')
SELECT vaccination_level, count(divisor) AS strata,
       sum(numerator) / nullif(sum(divisor), 0) AS rate_ratio
FROM (SELECT unnest([{level("40")}, {level("70")}]) AS vaccination_level)
LEFT JOIN pairs USING (vaccination_level) GROUP BY vaccination_level"""


def _pooled_rate_sql(column: str) -> str:
    return f"sum({column}) / sum(p.population) FILTER ({column} IS NOT NULL) * 100000"


SEVERITY_AND_TESTING_BY_LEVEL = f"""
WITH {REPORTS_CTE}
SELECT p.continent, {level("people_vaccinated_per_hundred")} AS vaccination_level,
       count(*) AS pairs, {_pooled_rate_sql("new_deaths")} AS deaths_per_100k,
       {_pooled_rate_sql("hosp_patients")} AS hospital_per_100k, {_pooled_rate_sql("icu_patients")} AS icu_per_100k,
       {_pooled_rate_sql("new_tests")} AS tests_per_100k, avg(positive_rate) AS mean_positive_rate
FROM ({standing("dose_reports", "iso_code")}) v
JOIN ({standing("case_reports", "iso_code")}) c ON c.iso_code = v.iso_code AND c.date = v.date + 14
JOIN ({latest_attributes_sql("iso_code")}) p ON p.iso_code = v.iso_code
WHERE people_vaccinated_per_hundred IS NOT NULL AND p.continent IS NOT NULL AND p.population > 0
GROUP BY ALL"""

ANALYSIS_TABLE_LEVEL_SUMMARY = f"""
WITH {ENRICHED}, {ONE_SHOT}
SELECT vaccination_level, count(*) AS row_count, count(DISTINCT location) AS locations,
       count(*) FILTER (future_cases_per_100k = 0) AS zero_rate_rows,
       avg(new_cases_per_100k) AS mean_current_rate, avg(future_cases_per_100k) AS mean_future_rate,
       avg(nullif(future_cases_per_100k, 0)) AS mean_nonzero_future_rate
FROM one_shot GROUP BY vaccination_level"""

COVERAGE_OUTCOME_CORRELATION = f"""
WITH {OBSERVATIONS_CTE},
    scoped AS (SELECT unnest([location, NULL]) AS location, coverage, outcome FROM observations),
    ranked AS (
        SELECT *,
               rank() OVER (PARTITION BY location ORDER BY coverage)
               + (count(*) OVER (PARTITION BY location, coverage) - 1) / 2 AS coverage_rank,
               rank() OVER (PARTITION BY location ORDER BY outcome)
               + (count(*) OVER (PARTITION BY location, outcome) - 1) / 2 AS outcome_rank
        FROM scoped),
    measured AS (
        SELECT location, count(*) AS observations, corr(coverage, outcome) AS pearson,
               corr(coverage_rank, outcome_rank) AS spearman,
               count(*) > 2 AND count(DISTINCT coverage) > 1 AND count(DISTINCT outcome) > 1
                   AS sound
        FROM ranked GROUP BY location)
SELECT location, observations,
       if(sound, pearson, NULL) AS pearson, if(sound, spearman, NULL) AS spearman
FROM measured"""

THRESHOLD_EVENT_STUDY = f"""
WITH {REPORTS_CTE},
    event_days AS (
        SELECT location, threshold, min(date) AS event_day
        FROM (SELECT *, unnest([40, 70]) AS threshold FROM dose_days)
        WHERE people_vaccinated_per_hundred >= threshold GROUP BY ALL)
SELECT threshold, floor((date - event_day) / 7)::INT AS relative_week,
       count(DISTINCT location) AS locations, count(*) AS location_days,
       avg(new_cases / p.population * 100000) AS mean_rate
FROM case_days JOIN event_days USING (location) JOIN places p USING (location)
WHERE new_cases IS NOT NULL AND p.population > 0 GROUP BY ALL"""

STAGGERED_ADOPTION_EFFECT = f"""
WITH {REPORTS_CTE},
    event_weeks AS (
        SELECT location, coalesce(min(date_trunc('week', date)::DATE)
                   FILTER (people_vaccinated_per_hundred >= 70), 'infinity') AS event_week,
               max(date) AS last_report
        FROM dose_days WHERE people_vaccinated_per_hundred IS NOT NULL GROUP BY location
        HAVING arg_min(people_vaccinated_per_hundred, date) < 70),
    rates AS (
        SELECT location, date_trunc('week', date)::DATE AS week,
               avg(new_cases / p.population * 100000) AS rate
        FROM case_days JOIN places p USING (location)
        WHERE new_cases IS NOT NULL AND p.population > 0 AND p.continent IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT event_week, last_report, base.week + 7 AS cohort, other.week,
               other.rate - base.rate AS change
        FROM rates base JOIN rates other USING (location) JOIN event_weeks USING (location)
        WHERE abs(other.week - cohort) <= 56),
    controls AS (
        SELECT cohort, week, avg(change) AS expected FROM changes
        WHERE event_week > greatest(cohort, week) AND last_report >= greatest(cohort, week)
        GROUP BY ALL)
SELECT ((week - cohort) // 7)::INT AS relative_week, count(DISTINCT cohort) AS cohorts,
       count(*) AS locations, avg(change) AS treated_change, avg(expected) AS control_change,
       avg(change - expected) AS effect
FROM changes JOIN controls USING (cohort, week) WHERE event_week = cohort GROUP BY ALL"""

MATCHED_LOCATION_PAIRS = f"""
WITH {OBSERVATIONS_CTE},
    months AS (
        SELECT month, location, continent, human_development_index AS development,
               min(coverage) AS lowest, max(coverage) AS highest, avg(outcome) AS rate
        FROM observations WHERE development IS NOT NULL GROUP BY ALL)
SELECT month, high.location, low.location AS control, high.rate, low.rate AS control_rate
FROM months high JOIN months low USING (month, continent)
WHERE high.lowest >= 70 AND low.highest < 40
QUALIFY row_number() OVER (PARTITION BY month, high.location
                           ORDER BY abs(high.development - low.development), low.location) = 1"""

VACCINATED_VS_UNVACCINATED_RATES = f"""
WITH {REPORTS_CTE},
    days AS (
        SELECT p.continent, date_trunc('month', v.date)::DATE AS month, v.location,
               people_vaccinated / p.population AS s, c.new_cases / p.population * 100000 AS y
        FROM dose_days v
        JOIN case_days c ON c.location = v.location AND c.date = v.date + 14
        JOIN places p ON p.location = v.location
        WHERE p.continent IS NOT NULL AND p.population > 0 AND c.new_cases IS NOT NULL
          AND people_vaccinated BETWEEN 0 AND p.population),
    candidates AS (
        SELECT continent, month, min(s) < max(s) AS varied,
               unnest([regr_intercept(y, s) + regr_slope(y, s),
                       sum(s * y) / sum(s * s), 0, 0]) AS v,
               unnest([regr_intercept(y, s), 0, sum((1 - s) * y) / sum((1 - s) ** 2), 0]) AS u
        FROM days GROUP BY continent, month)
SELECT continent, month, count(*) AS observations, count(DISTINCT location) AS locations,
       if(varied, v, NULL) AS vaccinated_rate, if(varied, u, NULL) AS unvaccinated_rate,
       if(varied AND u > 0, v / u, NULL) AS rate_ratio
FROM days JOIN (SELECT DISTINCT * FROM candidates WHERE v >= 0 AND u >= 0) USING (continent, month)
GROUP BY continent, month, varied, v, u
QUALIFY row_number() OVER (PARTITION BY continent, month
                           ORDER BY sum((y - v * s - u * (1 - s)) ** 2)) = 1"""
