"""Shared column names and types for the report tables."""

DAY_KEY = ("location", "date")
CODE_DAY_KEY = ("iso_code", "date")

COVERAGE_COLUMN = "people_vaccinated_per_hundred"

# All vaccination report measures, in source order.
VACCINATION_COUNTS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations",
)
VACCINATION_SHARES = (
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred",
)
VACCINATION_MEASURES = VACCINATION_COUNTS + VACCINATION_SHARES

# Measures in the cleaned series: the first group is forward-filled, the second only zero-filled.
FORWARD_FILLED_MEASURES = (
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_vaccinations",
)
SAME_DAY_MEASURES = (
    "daily_vaccinations",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "total_vaccinations_per_hundred",
)
CLEANED_MEASURES = FORWARD_FILLED_MEASURES + SAME_DAY_MEASURES

# Demographic and health attributes of a location.
LOCATION_ATTRIBUTES = (
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
)

# Case report measures.
INDICATOR_COUNTS = (
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "icu_patients",
    "hosp_patients",
    "weekly_icu_admissions",
    "weekly_hosp_admissions",
    "total_tests",
    "new_tests",
    "new_vaccinations",
)
INDICATOR_RATES = (
    "reproduction_rate",
    "stringency_index",
    "positive_rate",
    "tests_per_case",
)

# Columns that the analysis tables add to the cleaned series.
UNVACCINATED_COLUMNS = ("unvaccinated", "unvaccinated_per_hundred")
CASE_COLUMNS = ("new_cases", "total_cases")
OUTCOME_MEASURES = ("future_new_cases", "new_cases_per_100k", "future_cases_per_100k")

# Target types for known columns when parsing text input. Other columns remain strings.
COLUMN_TYPES = {
    "row_id": "bigint",
    "line_id": "bigint",
    "update_id": "bigint",
    "date": "date",
    "received_at": "timestamp",
    "issued_at": "timestamp",
    "withdrawn": "boolean",
    **dict.fromkeys(
        VACCINATION_MEASURES
        + INDICATOR_COUNTS
        + INDICATOR_RATES
        + LOCATION_ATTRIBUTES
        + UNVACCINATED_COLUMNS
        + OUTCOME_MEASURES,
        "double",
    ),
}
