"""Data quality checks for the location names used as a join key between the two raw tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.columns import DAY_KEY
from epipanel.functions.numbers import is_finite
from epipanel.operators.components import connected_components
from epipanel.operators.edit_distance import find_fuzzy_matches
from epipanel.operators.joins import lookup_join
from epipanel.session import materialize


def join_coverage_report(vaccinations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Report unmatched days and fan-out per location for a join on location and date.

    Join cardinality is computed from products of daily row counts, without running the join.
    """
    reports = vaccinations.select(
        *DAY_KEY, F.lit(True).alias("is_vaccination")
    ).unionByName(
        indicators.select(*DAY_KEY, is_finite("population").alias("has_population")),
        allowMissingColumns=True,
    )
    daily_counts = (
        reports.where(F.col("location").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.count("is_vaccination").alias("left"),
            F.count_if(F.isnull("is_vaccination")).alias("right"),
            F.bool_or("has_population").alias("has_population"),
        )
    )
    has_date = F.col("date").isNotNull()
    left_count = F.col("left")
    right_count = F.col("right")
    return daily_counts.groupBy("location").agg(
        F.count_if(has_date & (left_count > 0) & (right_count > 0)).alias(
            "shared_days"
        ),
        F.count_if(has_date & (right_count == 0)).alias("vaccination_only_days"),
        F.count_if(has_date & (left_count == 0)).alias("case_only_days"),
        F.sum(F.when(has_date, left_count * right_count).otherwise(0)).alias(
            "joined_rows"
        ),
        F.sum(F.when(~has_date, left_count + right_count).otherwise(0)).alias(
            "undated_rows"
        ),
        F.coalesce(F.bool_or("has_population"), F.lit(False)).alias("has_population"),
    )


def unmatched_name_suggestions(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Suggest the closest name in ``indicators`` for each unmatched vaccination location.

    Names are NFC-normalized, trimmed and lowercased, then matched within an edit distance of 2.
    Ties are broken by highest report count, then by name in ascending order.
    """
    reports = vaccinations.select(
        "location", F.lit(True).alias("is_vaccination")
    ).union(indicators.select("location", F.lit(False)))
    counts = (
        reports.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count_if("is_vaccination").alias("vaccination_rows"),
            F.count_if(~F.col("is_vaccination")).alias("indicator_rows"),
        )
    )
    names = materialize(
        counts.withColumn("form", F.pandas_udf(_normalize_names, "string")("location"))
    )

    unmatched = names.where(F.col("indicator_rows") == 0)
    tiebreaker = F.struct(
        (-F.col("indicator_rows")).alias("rarity"), F.col("location").alias("name")
    )
    name_variants = names.where(F.col("indicator_rows") > 0).groupBy(
        F.col("form").alias("candidate")
    )
    candidates = name_variants.agg(F.min(tiebreaker).alias("merit"))
    matches = find_fuzzy_matches(
        unmatched.select("form").distinct(), candidates.select("candidate")
    )
    best_matches = (
        matches.join(candidates, "candidate")
        .groupBy(F.col("probe").alias("form"))
        .agg(F.min(F.struct("distance", "merit")).alias("best"))
    )
    return lookup_join(unmatched, best_matches, ["form"], "location").select(
        "location",
        "vaccination_rows",
        F.col("best.merit.name").alias("suggestion"),
        "best.distance",
    )


def location_identity_groups(
    vaccinations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Assign each location name to a connected component of names linked by shared ISO codes."""
    keys = ["location", "iso_code"]
    combined = vaccinations.select(keys).union(indicators.select(keys))
    location_codes = materialize(
        combined.where(F.col("location").isNotNull()).distinct()
    )
    non_null_codes = location_codes.where(F.col("iso_code").isNotNull())
    # Link each code's names to its smallest name to connect them without generating all pairs.
    representatives = non_null_codes.groupBy("iso_code").agg(
        F.min("location").alias("owner")
    )
    edges = materialize(
        lookup_join(location_codes, representatives, ["iso_code"], "location")
    )
    components = connected_components(edges.select("location", "owner")).toDF(
        "location", "root"
    )

    code_counts = edges.groupBy("location").agg(
        F.count_if(F.col("owner") == F.col("location")).alias("owned_codes")
    )
    with_roots = code_counts.join(components, "location", "left")
    members = materialize(
        with_roots.withColumn("group_name", F.coalesce("root", "location"))
    )
    group_counts = members.groupBy("group_name").agg(
        F.count("*").alias("names"), F.sum("owned_codes").alias("codes")
    )
    joined = lookup_join(members, group_counts, ["group_name"], "location")
    return joined.select("location", "group_name", "names", "codes")


def _normalize_names(names: pd.Series) -> pd.Series:
    """NFC-normalize, trim and lowercase each distinct name once; Spark has no NFC built-in."""
    return names.str.normalize("NFC").str.strip(" ").map(str.lower)
