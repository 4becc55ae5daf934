"""Base views of the raw reports, shared by most jobs.

Raw tables can contain frequent revisions of the same day, so they may be heavily skewed towards
one location. :func:`get_latest_daily_reports` deduplicates them by aggregation to one row per
location and day. After that, a location's row count is bounded by the number of calendar days, so
ordinary windows and joins by location are balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epipanel.columns import COVERAGE_COLUMN, DAY_KEY
from epipanel.functions.coverage import vaccination_level
from epipanel.functions.dates import week_number, week_start
from epipanel.functions.numbers import per_100k
from epipanel.operators.division import PartitionPlan
from epipanel.operators.latest import (
    last_known,
    get_latest_rows_high_cardinality,
    get_latest_rows,
)
from epipanel.operators.projection import all_not_null, select_finite

# Days between a coverage report and its outcome.
HORIZON = 14


def select_keyed_reports(
    reports: DataFrame,
    columns: Sequence[str],
    entity: str = "location",
    order: str = "row_id",
) -> DataFrame:
    """Select reports with a non-null entity and date, replacing non-finite numbers with null."""
    key = (entity, "date")
    return select_finite(reports.filter(all_not_null(key)), [*key, order, *columns])


def get_latest_daily_reports(
    reports: DataFrame,
    columns: Sequence[str],
    entity: str = "location",
    days_ahead: int = 0,
) -> DataFrame:
    """Return ``columns`` of the last report in file order for each entity and date.

    With ``days_ahead``, each row holds the report from that many days after its date. Dates are
    shifted before the shuffle, so joining to other deduplicated reports needs no extra shuffle.
    """
    keyed_reports = select_keyed_reports(reports, columns, entity)
    if days_ahead:
        keyed_reports = keyed_reports.withColumn("date", F.date_sub("date", days_ahead))
    return get_latest_rows(keyed_reports, (entity, "date"), "row_id").drop("row_id")


def get_latest_daily_values(
    reports: DataFrame, column: str, alias: str | None = None, days_ahead: int = 0
) -> DataFrame:
    """Return the latest daily reports with a non-null ``column``, optionally renamed ``alias``."""
    daily_df = get_latest_daily_reports(reports, [column], days_ahead=days_ahead)
    return daily_df.filter(F.col(column).isNotNull()).withColumnRenamed(
        column, alias or column
    )


def build_daily_series(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest daily reports, partitioned by location into fixed-size tasks.

    Windows and aggregations by location need no extra shuffle, nor more memory as the table grows.
    """
    keyed_reports = select_keyed_reports(reports, columns)
    plan = PartitionPlan.of(keyed_reports, DAY_KEY)
    daily_df = get_latest_rows_high_cardinality(keyed_reports, plan, "row_id").drop(
        "row_id"
    )
    return daily_df.repartition(plan.tasks, "location")


def aggregate_weekly_cases(indicators: DataFrame) -> DataFrame:
    """Sum non-null new cases and count their ``days`` per location and Monday-to-Sunday week.

    A week is identified by both ``week_start`` and its sequential number ``week``. The result is
    partitioned by location, so joins and windows by location need no extra shuffle.
    """
    daily_df = get_latest_daily_values(indicators, "new_cases").repartition("location")
    weekly_df = daily_df.groupBy("location", week_start().alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), F.count("*").alias("days")
    )
    return weekly_df.withColumn("week", week_number("week_start"))


def find_threshold_dates(
    vaccinations: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Find the first ``event_date`` on which each location's coverage reached each ``threshold``.

    The date is null if the threshold was never reached. Later decreases are ignored, and locations
    without coverage are omitted. ``first_report`` and ``last_report`` are the location's first and
    last dates with known coverage.
    """
    events = (
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.min(F.when(F.col(COVERAGE_COLUMN) >= threshold, F.col("date"))).alias(
                "event_date"
            ),
        )
        for threshold in thresholds
    )
    locations = (
        get_latest_daily_values(vaccinations, COVERAGE_COLUMN)
        .groupBy("location")
        .agg(
            F.min("date").alias("first_report"),
            F.max("date").alias("last_report"),
            F.array(*events).alias("events"),
        )
    )
    return locations.select("*", F.inline("events")).drop("events")


def get_location_attributes(
    indicators: DataFrame,
    columns: Sequence[str] = ("population",),
    entity: str = "location",
) -> DataFrame:
    """Return each column's last non-null value per entity, in file order, not date order."""
    keyed_df = indicators.filter(F.col(entity).isNotNull())
    return last_known(
        select_finite(keyed_df, [entity, "row_id", *columns]), [entity], "row_id"
    )


def get_locations_with_population(
    indicators: DataFrame, required: Sequence[str] = (), entity: str = "location"
) -> DataFrame:
    """Return the entities with a positive ``population`` and no null ``required`` attributes."""
    attributes = get_location_attributes(indicators, ["population", *required], entity)
    return attributes.filter((F.col("population") > 0) & all_not_null(required))


def observations(
    vaccinations: DataFrame,
    indicators: DataFrame,
    required: Sequence[str] = (),
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the location-days with known coverage and known cases ``horizon`` days later.

    Each row has ``coverage``, its ``vaccination_level``, ``future_cases``, ``population``, the
    ``required`` location attributes, and ``outcome``: the future cases per 100,000 inhabitants.
    """
    return with_outcome(
        join_coverage_to_future_cases(vaccinations, indicators, horizon),
        indicators,
        required,
    )


def join_coverage_to_future_cases(
    vaccinations: DataFrame, indicators: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Join each day's latest ``coverage`` to the ``future_cases`` from ``horizon`` days later."""
    future_cases = get_latest_daily_values(
        indicators, "new_cases", "future_cases", days_ahead=horizon
    )
    return get_latest_daily_values(vaccinations, COVERAGE_COLUMN, "coverage").join(
        future_cases, list(DAY_KEY)
    )


def with_outcome(
    df: DataFrame, indicators: DataFrame, required: Sequence[str] = ()
) -> DataFrame:
    """Add location attributes, ``vaccination_level`` and ``outcome``.

    ``df`` comes from :func:`join_coverage_to_future_cases`. Locations that lack a positive
    population or a ``required`` attribute are dropped.
    """
    return df.join(
        get_locations_with_population(indicators, required), "location"
    ).withColumns(
        {
            "vaccination_level": vaccination_level("coverage"),
            "outcome": per_100k("future_cases"),
        }
    )


def date_ordered_window(entity: str = "location") -> WindowSpec:
    """Return a per-entity window ordered by date. Use only on deduplicated daily reports."""
    return Window.partitionBy(entity).orderBy("date")


def calendar_range_window(start: int, end: int) -> WindowSpec:
    """Return a window over a location's daily rows from ``start`` to ``end`` days after the row."""
    return (
        Window.partitionBy("location")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )


def forward_fill_value(
    value: Column | str, entity: str = "location", before: bool = False
) -> Column:
    """Forward-fill ``value`` over deduplicated daily rows. ``before`` excludes the current row."""
    window = date_ordered_window(entity).rowsBetween(
        Window.unboundedPreceding, -1 if before else 0
    )
    return F.last(value, ignorenulls=True).over(window)


def date_if_not_null(column: str) -> Column:
    """Return the row's date if ``column`` is non-null, otherwise null."""
    return F.when(F.col(column).isNotNull(), F.col("date"))
