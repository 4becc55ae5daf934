"""Rules that decide which raw rows are loaded into each warehouse table and which are rejected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.columns import CODE_DAY_KEY
from epipanel.functions.coverage import (
    unvaccinated_count,
    unvaccinated_share_from_counts,
)
from epipanel.functions.numbers import fits_bigint, to_bigint
from epipanel.operators.division import PartitionPlan
from epipanel.operators.keys import mark_orphans
from epipanel.operators.latest import last_known, get_latest_rows_high_cardinality
from epipanel.operators.projection import all_not_null, existing_columns
from epipanel.session import run_concurrently, materialize
from epipanel.warehouse.schema import (
    DAILY_DOSES,
    FLAT_TABLE,
    LOCATION,
    VACCINATION_FACTS,
    TableSpec,
    conform_to_schema,
    may_violate_types,
    too_long,
)

UNKNOWN_CODE = "unknown_code"
AUDITED = (
    "source_rows",
    "bad_key_rows",
    "orphan_rows",
    "superseded_rows",
    "loaded_rows",
)


@dataclass(frozen=True)
class ClassifiedSource:
    """A validated, deduplicated source, shared by tables with the same key to avoid rescanning it.

    ``standing`` has one row per key, including invalid keys, with its row count in ``reports``.
    ``suspects`` holds the few raw rows that are rejected or may contain a type violation. Both have
    a rejection ``reason`` column. ``audit`` holds the ``AUDITED`` counts.
    """

    standing: DataFrame
    suspects: DataFrame
    audit: dict[str, int]

    def accepted(self, spec: TableSpec) -> DataFrame:
        """Return deduplicated rows with valid keys, in the ``spec`` columns that the source has."""
        return conform_to_schema(self.standing.filter(F.isnull("reason")), spec)

    def refused(self, spec: TableSpec) -> DataFrame:
        """Return the raw rows rejected from a table, with ``reason`` as the first column."""
        columns = dict.fromkeys(["reason", "row_id", "location", *spec.columns])
        return self.suspects.dropna(subset="reason").select(
            existing_columns(self.suspects, columns)
        )


def key_rejection_reason(key: Sequence[str]) -> Column:
    """Return the reason a raw row's key is invalid, or null if it is valid."""
    return F.when(~all_not_null(key), "null_key").when(
        too_long("iso_code"), "code_too_long"
    )


def classify_locations(indicators: DataFrame) -> ClassifiedSource:
    """Validate and deduplicate by ISO code, keeping the last valid value of each column."""
    reason = key_rejection_reason(LOCATION.key)
    conformed = conform_to_schema(indicators, LOCATION, "row_id")
    latest = last_known(conformed, LOCATION.key, "row_id", "reports")
    raw_df = _select_declared_columns(indicators, [LOCATION]).withColumn(
        "reason", reason
    )
    return _materialize_classified(latest.withColumn("reason", reason), raw_df)


def classify_daily_reports(
    source: DataFrame, specs: Sequence[TableSpec], locations: DataFrame | None = None
) -> ClassifiedSource:
    """Validate and deduplicate by ISO code and date, keeping the entire last row in file order.

    If ``locations`` is given, codes missing from it are also rejected.
    """
    raw_df = _select_declared_columns(source, specs)
    reason = key_rejection_reason(CODE_DAY_KEY)
    if locations is not None:
        raw_df = mark_orphans(raw_df, locations, "iso_code", "row_id")
        reason = reason.when(F.col("orphan"), UNKNOWN_CODE)
    report_count = F.count("*").alias("reports")
    partition_plan = PartitionPlan.of(source, CODE_DAY_KEY)
    latest = get_latest_rows_high_cardinality(
        raw_df.drop("location"), partition_plan, "row_id", report_count
    )
    return _materialize_classified(
        latest.withColumn("reason", reason), raw_df.withColumn("reason", reason)
    )


def build_location_dimension(indicators: DataFrame) -> DataFrame:
    """Build the location dimension for jobs that need its rows without writing the table."""
    conformed = conform_to_schema(
        indicators.filter(F.isnull(key_rejection_reason(LOCATION.key))),
        LOCATION,
        "row_id",
    )
    return complete(last_known(conformed, LOCATION.key, "row_id"), LOCATION)


def build_vaccination_facts(
    vaccinations: ClassifiedSource, indicators: ClassifiedSource
) -> DataFrame:
    """Build the vaccination facts, joining in daily ``new_vaccinations`` from the indicators."""
    facts = vaccinations.accepted(VACCINATION_FACTS).drop("new_vaccinations")
    return facts.join(
        indicators.accepted(DAILY_DOSES).dropna(), list(CODE_DAY_KEY), "left"
    )


def build_unvaccinated_facts(
    vaccination_facts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the unvaccinated count and share from the integer counts in the typed tables."""
    return vaccination_facts.join(
        locations.select("iso_code", "population"), "iso_code"
    ).select(
        *CODE_DAY_KEY,
        unvaccinated_count().alias("unvaccinated"),
        unvaccinated_share_from_counts().alias("unvaccinated_per_hundred"),
    )


def build_flat_table(analysis: DataFrame) -> DataFrame:
    """Cast an analysis table to the flat table schema, flagging invalid rows in ``refused``.

    That struct holds the rejection reason and the original row. The two unvaccinated columns are
    recomputed from the integer counts.
    """
    reason = F.when(too_long("location"), "location_too_long")
    for name in existing_columns(
        analysis.drop("unvaccinated"), FLAT_TABLE.of_type("bigint")
    ):
        reason = reason.when(~fits_bigint(name), f"{name}_out_of_range")
    operands = ["population", "people_vaccinated"]
    overflow = (
        all_not_null(operands) & unvaccinated_count(*map(to_bigint, operands)).isNull()
    )
    reason = reason.when(overflow, "unvaccinated_out_of_range")
    validated = analysis.select(reason.alias("reason"), "*")
    flagged = validated.withColumn(
        "refused", F.when(F.isnotnull("reason"), F.struct("*"))
    )

    conformed = conform_to_schema(flagged, FLAT_TABLE, "refused").withColumns(
        {
            "unvaccinated": unvaccinated_count(),
            "unvaccinated_per_hundred": unvaccinated_share_from_counts(),
        }
    )
    return complete(conformed, FLAT_TABLE, "refused")


def complete(frame: DataFrame, spec: TableSpec, *also: str) -> DataFrame:
    """Select the declared columns in order, filling missing ones with nulls, then ``also``."""
    input_columns = frame.columns
    missing_columns = {
        name: F.lit(None).cast("string" if dtype == "text" else dtype)
        for name, dtype in spec.columns.items()
        if name not in input_columns
    }
    return frame.withColumns(missing_columns).select(*spec.columns, *also)


def _select_declared_columns(
    source: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    columns = ["row_id", "location", *(name for spec in specs for name in spec.columns)]
    return source.select(existing_columns(source, dict.fromkeys(columns)))


def _materialize_classified(latest: DataFrame, raw_df: DataFrame) -> ClassifiedSource:
    flagged = raw_df.filter(
        F.isnotnull("reason") | may_violate_types(raw_df, raw_df.columns)
    )
    jobs = (partial(materialize, df) for df in (latest, flagged))
    latest, flagged = run_concurrently(raw_df.sparkSession, *jobs)
    return ClassifiedSource(latest, flagged, _count_by_status(latest))


def _count_by_status(latest: DataFrame) -> dict[str, int]:
    """Count each load status directly from the source, so that the counts cannot mask lost rows."""
    reason = F.col("reason")
    report_count = F.col("reports")
    count_exprs = (
        report_count,
        F.when(reason != UNKNOWN_CODE, report_count),
        F.when(reason == UNKNOWN_CODE, report_count),
        F.when(reason.isNull(), report_count - 1),
        F.when(reason.isNull(), 1),
    )
    counts = latest.agg(*(F.zeroifnull(F.sum(expr)) for expr in count_exprs)).first()
    return dict(zip(AUDITED, counts, strict=True))
