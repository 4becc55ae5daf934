"""Location attribute history (SCD Type 2) and point-in-time case totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY
from epipanel.functions.dates import month_start, utc_midnight
from epipanel.panel import (
    date_ordered_window,
    get_latest_daily_reports,
    select_keyed_reports,
    forward_fill_value,
)

TRACKED_ATTRIBUTES = ("location", "continent", "population")

# Maps each vintage's output column to its cutoff, in days after the end of the month.
VINTAGES = {"after_1_day": 1, "after_7_days": 7, "after_28_days": 28}


def build_location_attribute_history(
    indicators: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history of each ISO code's attributes, with an exclusive ``valid_to``.

    Nulls are forward-filled, and reverting to earlier values creates a new version.
    """
    daily_reports = get_latest_daily_reports(indicators, attributes, "iso_code")
    daily_reports = daily_reports.withColumns(
        {name: forward_fill_value(name, "iso_code") for name in attributes}
    )
    window = date_ordered_window("iso_code")
    state = F.struct(*attributes)
    flagged = daily_reports.withColumn(
        "changed", ~state.eqNullSafe(F.lag(state).over(window))
    )
    return flagged.filter("changed").select(
        "iso_code",
        F.row_number().over(window).alias("version"),
        F.col("date").alias("valid_from"),
        F.lead("date").over(window).alias("valid_to"),
        *attributes,
    )


def compute_monthly_case_vintages(indicators: DataFrame) -> DataFrame:
    """Compute monthly cases per location as of each ``VINTAGES`` cutoff, plus the final total."""

    def get_cases_as_of(days_after: int) -> Column:
        cutoff = utc_midnight(F.date_add("month_end", 1 + days_after))
        return F.max_by(
            "new_cases", F.when(F.col("received_at") < cutoff, F.col("row_id"))
        )

    reports = select_keyed_reports(indicators, ["new_cases", "received_at"])
    daily_vintages = (
        reports.withColumn("month_end", F.last_day("date"))
        .groupBy(*DAY_KEY)
        .agg(
            *(
                get_cases_as_of(days_after).alias(name)
                for name, days_after in VINTAGES.items()
            ),
            F.max_by("new_cases", "row_id").alias("final_cases"),
        )
    )
    return daily_vintages.groupBy("location", month_start().alias("month")).agg(
        *(F.sum(name).alias(name) for name in (*VINTAGES, "final_cases"))
    )
