"""DataFrame transformations that build the analysis table from raw reports.

    vaccinations --> clean_series --> attach_population --+
    indicators -----------------------------^             +--> staged_table
    wide case files --> combine_cases --------------------+

:func:`build_one_shot_table` produces the same columns from the two raw tables alone, with
different values: it keeps days without case reports and fills numeric nulls with 0. Both tables
preserve quirks that their users rely on, such as zero-filled percentages and a row-based
look-ahead. :func:`corrected_table` is the version without these quirks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import (
    FORWARD_FILLED_MEASURES,
    CASE_COLUMNS,
    CLEANED_MEASURES,
    COVERAGE_COLUMN,
    DAY_KEY,
    OUTCOME_MEASURES,
    UNVACCINATED_COLUMNS,
)
from epipanel.functions.coverage import (
    known_level,
    unvaccinated_count,
    unvaccinated_share_from_coverage,
    vaccination_level,
)
from epipanel.functions.numbers import finite_or_null, per_100k
from epipanel.operators.division import PartitionPlan
from epipanel.operators.joins import (
    TASK,
    plan_join_partitions,
    join_non_hot_keys,
    lookup_join,
    salted_join,
)
from epipanel.operators.projection import (
    existing_columns,
    require_columns,
    select_finite,
)
from epipanel.operators.series import Series
from epipanel.panel import (
    HORIZON,
    get_latest_daily_reports,
    get_latest_daily_values,
    forward_fill_value,
    get_location_attributes,
)
from epipanel.session import materialize

_OUTCOME_COLUMNS = ("vaccination_level", *OUTCOME_MEASURES)


def clean_series(
    reports: DataFrame, position_column: str = "row_id", sort: bool = False
) -> DataFrame:
    """Forward-fill the cumulative counts per location, then fill remaining null measures with 0.

    Rows are processed by date, then ``position_column`` (file order); duplicate dates are kept.
    Measures absent from the input are omitted. ``sort`` orders the result by location and date.
    """
    measures = _select_measures(reports, position_column)
    return _fill_missing_measures(
        Series.of(measures, ["location"], ["date", position_column], sort=sort)
    )


def attach_population(
    cleaned: DataFrame,
    indicators: DataFrame,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Add each location's population and its unvaccinated count and percentage.

    Unmatched locations are kept with a null population. Values are not clamped. Passing an
    existing ``partition_plan`` keyed by location can save a pass over the data.
    """
    require_columns(
        cleaned,
        ["row_id", "location", "people_vaccinated", COVERAGE_COLUMN],
        "cleaned vaccinations",
    )
    require_columns(indicators, ["row_id", "location", "population"], "indicators")
    joined = lookup_join(
        cleaned,
        get_location_attributes(indicators),
        ["location"],
        "row_id",
        partition_plan,
    )
    return joined.select(
        *cleaned.columns,
        "population",
        unvaccinated_count().alias("unvaccinated"),
        unvaccinated_share_from_coverage(COVERAGE_COLUMN).alias(
            "unvaccinated_per_hundred"
        ),
    )


def combine_cases(new_entries: DataFrame, total_entries: DataFrame) -> DataFrame:
    """Full outer join the entries of the two case matrices on location and date.

    Duplicate keys fan out, and unmatched entries are kept with the other measure null.
    Entries stay clustered by location, which greatly reduces storage and shuffle size.
    """
    new_cases = new_entries.select(
        *DAY_KEY, "new_cases", F.col("line_id").alias("new_line")
    )
    total_cases = total_entries.select(
        *DAY_KEY, "total_cases", F.col("line_id").alias("total_line")
    )
    partition_plan = plan_join_partitions(
        new_entries, total_entries, DAY_KEY, "location", record="line_id"
    )
    joined = join_non_hot_keys(
        new_cases, total_cases, DAY_KEY, "full", partition_plan
    ).drop(TASK)
    if partition_plan.is_hot is not None:
        hot_sides = (
            side.filter(partition_plan.is_hot) for side in (new_cases, total_cases)
        )
        salted = salted_join(
            *hot_sides, DAY_KEY, "full", left_id="new_line", right_id="total_line"
        )
        joined = joined.unionByName(salted)
    return joined.select("date", "location", *CASE_COLUMNS)


def staged_table(
    enriched: DataFrame, cases: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build the analysis table by inner joining vaccinations and cases on location and date.

    The look-ahead is a row offset applied after the join. Missing values stay null. ``cases`` is
    scanned up to three times, so materialize the result of :func:`combine_cases` first.
    """
    require_columns(
        enriched,
        ["row_id", *DAY_KEY, COVERAGE_COLUMN, "population"],
        "enriched vaccinations",
    )
    require_columns(cases, [*DAY_KEY, *CASE_COLUMNS], "combined cases")
    entries = select_finite(cases, [*DAY_KEY, *CASE_COLUMNS])
    parts, _ = _build_joined_series(
        enriched, entries, "inner", ["date", "row_id", *CASE_COLUMNS]
    )
    with_lead = (
        series.lead("new_cases", horizon, "future_new_cases").rows() for series in parts
    )
    table = _with_outcomes(_union_parts(*with_lead))
    columns = [
        *DAY_KEY,
        *CLEANED_MEASURES,
        "population",
        *UNVACCINATED_COLUMNS,
        *CASE_COLUMNS,
    ]
    return table.select(*existing_columns(table, columns), *_OUTCOME_COLUMNS)


def build_one_shot_table(
    vaccinations: DataFrame, indicators: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build the analysis table from all vaccination reports, filling numeric nulls with 0.

    Nulls are filled after all arithmetic, so a missing population gives 0 unvaccinated people.
    """
    require_columns(
        indicators, ["row_id", *DAY_KEY, "population", *CASE_COLUMNS], "indicators"
    )
    require_columns(
        vaccinations, ["people_vaccinated", COVERAGE_COLUMN], "vaccination reports"
    )
    reports = _select_measures(vaccinations, "row_id")
    cases = _select_case_reports(indicators)
    parts, partition_plan = _build_joined_series(
        reports, cases, "left", ["date", "row_id", "case_id"]
    )
    # A left join can duplicate reports but never drops them, so filling after the join gives the
    # same values as filling before it, and shares a shuffle with the look-ahead.
    cleaned = (
        _fill_missing_measures(series.lead("new_cases", horizon, "future_new_cases"))
        for series in parts
    )
    table = _with_outcomes(
        attach_population(_union_parts(*cleaned), indicators, partition_plan)
    )
    columns = [
        *DAY_KEY,
        *CLEANED_MEASURES,
        "population",
        *CASE_COLUMNS,
        *UNVACCINATED_COLUMNS,
    ]
    return table.select(*existing_columns(table, columns), *_OUTCOME_COLUMNS).fillna(
        0.0
    )


def join_same_day_cases(
    reports: DataFrame, indicators: DataFrame, how: str
) -> DataFrame:
    """Join vaccination reports to case reports (identified by ``case_id``) on location and date."""
    cases = _select_case_reports(indicators)
    return salted_join(
        reports, cases, DAY_KEY, how, left_id="row_id", right_id="case_id"
    )


def corrected_table(
    vaccinations: DataFrame, indicators: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build the analysis table without duplicates, zero-filling or a row-based look-ahead.

    It has one row per location and date, forward-fills both coverage and people vaccinated,
    looks ``horizon`` calendar days ahead, and leaves missing values null.
    """
    fill_columns = ("people_vaccinated", COVERAGE_COLUMN)
    current_cases = get_latest_daily_values(indicators, "new_cases")
    future_cases = get_latest_daily_values(
        indicators, "new_cases", "future_new_cases", days_ahead=horizon
    )
    daily = (
        get_latest_daily_reports(vaccinations, fill_columns)
        .join(current_cases, list(DAY_KEY), "left")
        .join(future_cases, list(DAY_KEY), "left")
        .withColumns({name: forward_fill_value(name) for name in fill_columns})
    )
    return daily.join(get_location_attributes(indicators), "location", "left").select(
        *DAY_KEY,
        *fill_columns,
        "population",
        unvaccinated_count().alias("unvaccinated"),
        "new_cases",
        known_level(COVERAGE_COLUMN).alias("vaccination_level"),
        "future_new_cases",
        per_100k("new_cases").alias("new_cases_per_100k"),
        per_100k("future_new_cases").alias("future_cases_per_100k"),
    )


def shared_days(vaccinations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return unfilled coverage, cases and population for each location and date in both tables."""
    cases = get_latest_daily_reports(indicators, ["new_cases"])
    daily = get_latest_daily_reports(vaccinations, [COVERAGE_COLUMN]).join(
        cases, list(DAY_KEY)
    )
    return daily.join(get_location_attributes(indicators), "location", "left")


def with_level_and_rate(df: DataFrame) -> DataFrame:
    """Add the vaccination level (Low if coverage is null) and daily new cases per 100k."""
    return df.withColumns(
        {
            "vaccination_level": vaccination_level(COVERAGE_COLUMN),
            "new_cases_per_100k": per_100k("new_cases"),
        }
    )


def _select_measures(reports: DataFrame, position_column: str) -> DataFrame:
    require_columns(reports, [position_column, *DAY_KEY], "vaccination reports")
    measures = existing_columns(reports, CLEANED_MEASURES)
    finite_measures = (
        finite_or_null(F.col(name).cast("double")).alias(name) for name in measures
    )
    return reports.select(position_column, *DAY_KEY, *finite_measures)


def _fill_missing_measures(series: Series) -> DataFrame:
    filled = series.forward_fill(
        existing_columns(series.rows(), FORWARD_FILLED_MEASURES)
    ).rows()
    return filled.fillna(0.0, subset=existing_columns(filled, CLEANED_MEASURES))


def _select_case_reports(indicators: DataFrame) -> DataFrame:
    cases = select_finite(indicators, [*DAY_KEY, "row_id", *CASE_COLUMNS])
    return cases.withColumnRenamed("row_id", "case_id")


def _build_joined_series(
    reports: DataFrame, cases: DataFrame, how: str, order_by: list[str]
) -> tuple[list[Series], PartitionPlan]:
    """Join on location and date, returning a series for non-hot keys and one for any hot keys.

    Non-hot keys are shuffled once for the join and all windows. Splitting a hot series takes
    several passes, so only hot keys are materialized. The returned partition plan identifies them.
    """
    partition_plan = plan_join_partitions(reports, cases, DAY_KEY, "location")
    joined = join_non_hot_keys(reports, cases, DAY_KEY, how, partition_plan)
    non_hot_series = Series.of_short(joined, [TASK, "location"], order_by)
    if partition_plan.is_hot is None:
        return [non_hot_series], partition_plan
    reports = materialize(reports.filter(partition_plan.is_hot))
    cases = cases.filter(partition_plan.is_hot)
    if "case_id" not in cases.columns:
        # Case entries can be exact duplicates. A materialized ID still spreads them across tasks.
        cases = cases.withColumn("case_id", F.monotonically_increasing_id())
        order_by = [*order_by, "case_id"]
    cases = materialize(cases)
    joined = salted_join(
        reports, cases, DAY_KEY, how, left_id="row_id", right_id="case_id"
    )
    return [
        non_hot_series,
        Series.of(materialize(joined), ["location"], order_by),
    ], partition_plan


def _union_parts(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, (part.drop(TASK, "case_id") for part in parts))


def _with_outcomes(df: DataFrame) -> DataFrame:
    future_rate = per_100k("future_new_cases")
    return with_level_and_rate(df).withColumn("future_cases_per_100k", future_rate)
