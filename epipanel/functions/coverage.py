"""Coverage levels and the two definitions of the unvaccinated share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.functions.numbers import as_column, finite_or_null

# Level labels and their inclusive lower bounds, in percent. The Medium label contains an en dash.
LOW = "Low (<40%)"
MEDIUM = "Medium (40–69%)"
HIGH = "High (>=70%)"
MEDIUM_THRESHOLD = 40
HIGH_THRESHOLD = 70
THRESHOLDS = (MEDIUM_THRESHOLD, HIGH_THRESHOLD)


def vaccination_level(coverage: Column | str) -> Column:
    """Bucket a coverage percentage into a level. Null or non-finite coverage maps to Low."""
    coverage = finite_or_null(coverage)
    return (
        F.when(coverage >= HIGH_THRESHOLD, HIGH)
        .when(coverage >= MEDIUM_THRESHOLD, MEDIUM)
        .otherwise(LOW)
    )


def known_level(coverage: Column | str) -> Column:
    """Bucket a coverage percentage into a level. Null or non-finite coverage maps to null."""
    return F.when(finite_or_null(coverage).isNotNull(), vaccination_level(coverage))


def unvaccinated_count(
    population: Column | str = "population",
    vaccinated: Column | str = "people_vaccinated",
) -> Column:
    """Return the unvaccinated count: negative above 100% coverage, null on integer overflow."""
    return F.try_subtract(population, vaccinated)


def unvaccinated_share_from_coverage(coverage: Column | str) -> Column:
    """Return the unvaccinated percentage as 100 minus coverage (analysis table definition)."""
    return 100.0 - as_column(coverage)


def unvaccinated_share_from_counts(
    population: Column | str = "population",
    vaccinated: Column | str = "people_vaccinated",
) -> Column:
    """Return the unvaccinated count as a percentage of the population (warehouse definition)."""
    return F.try_divide(unvaccinated_count(population, vaccinated), population) * 100
