"""Continent-level reports. Aggregate locations have no continent, which avoids double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.coverage import unvaccinated_count
from epipanel.functions.dates import month_start
from epipanel.functions.numbers import per_100k
from epipanel.panel import (
    date_ordered_window,
    get_latest_daily_reports,
    get_latest_daily_values,
    get_locations_with_population,
    aggregate_weekly_cases,
)
from epipanel.session import materialize


def continent_month_rollup(indicators: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and the daily case rate by continent and month, with all subtotals.

    A null continent or month marks a subtotal. The rate weights each location-day by population.
    """
    daily_df = get_latest_daily_reports(indicators, ["new_cases", "new_deaths"]).dropna(
        subset="new_cases"
    )
    monthly_df = (
        daily_df.repartition("location")
        .groupBy("location", month_start().alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
        )
    )
    enriched_df = monthly_df.join(
        get_locations_with_population(indicators, ["continent"]), "location"
    )
    person_days = F.sum(F.col("population") * F.col("days"))
    totals_df = enriched_df.cube("continent", "month").agg(
        F.count_distinct("location").alias("locations"),
        F.sum("days").alias("location_days"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        per_100k(F.sum("cases"), person_days).alias("daily_cases_per_100k"),
    )
    return totals_df.filter(F.col("locations") > 0)


def continent_daily_coverage(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Count vaccinated and unvaccinated people per continent and day.

    Each location is forward-filled from its first report onward, even after it stops reporting.
    """
    intervals_df = materialize(
        get_latest_daily_values(vaccinations, "people_vaccinated")
        .withColumn(
            "stands_until", F.date_sub(F.lead("date").over(date_ordered_window()), 1)
        )
        .join(get_locations_with_population(indicators, ["continent"]), "location")
        .groupBy("continent", "date", "stands_until")
        .agg(
            F.count("*").alias("locations"),
            F.sum("population").alias("population"),
            F.sum("people_vaccinated").alias("people_vaccinated"),
        )
    )
    # Reports with the same validity interval are pre-aggregated above, so the exploded row count
    # is bounded by the date range rather than the number of locations.
    max_report_date = intervals_df.agg(F.max("date")).scalar()
    closed_intervals_df = intervals_df.withColumn(
        "stands_until", F.coalesce("stands_until", max_report_date)
    )
    daily_df = closed_intervals_df.withColumn(
        "date", F.explode(F.sequence("date", "stands_until"))
    )
    totals_df = daily_df.groupBy("continent", "date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("locations", "population", "people_vaccinated")
        )
    )
    coverage = F.col("people_vaccinated") / F.col("population") * 100
    return totals_df.withColumns(
        {"unvaccinated": unvaccinated_count(), "coverage": coverage}
    )


def top_weekly_incidence(indicators: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` locations by case rate for each continent and Monday-to-Sunday week."""
    weekly_df = (
        aggregate_weekly_cases(indicators)
        .join(get_locations_with_population(indicators, ["continent"]), "location")
        .withColumn("incidence", per_100k("cases"))
    )
    # Spark optimizes the row_number filter into a per-task top-k before the shuffle.
    rank_window = Window.partitionBy("continent", "week_start").orderBy(
        F.desc("incidence"), "location"
    )
    ranked_df = weekly_df.withColumn("place", F.row_number().over(rank_window))
    top_df = ranked_df.filter(F.col("place") <= top_n)
    return top_df.select(
        "continent", "week_start", "place", "location", "cases", "incidence"
    )
