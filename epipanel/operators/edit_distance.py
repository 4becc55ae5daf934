"""Find all string pairs within Levenshtein distance two, without a cross join.

Two edits leave at least one of a string's three segments unchanged, so candidate pairs can be found
with an equi-join that uses segments as blocking keys. Removing the shared segment preserves the
edit distance. Any block that would produce more pairs than it has strings is therefore split
recursively on the remainders, after stripping their common prefix and suffix. This works for all
string lengths and avoids comparing strings that only share a long substring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import lookup_join
from epipanel.session import materialize, repartition_across_cores

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1


def find_fuzzy_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``probe``, ``candidate``) pairs within ``MAX_EDITS``, with their ``distance``.

    Each input must be a single column of distinct strings. Edits are counted in code points.
    """
    # The large join only carries hashes. The distance filter drops false positives from collisions.
    pairs = (
        find_candidate_pairs(probes, candidates)
        .join(_with_hash_ids(probes).toDF("probe_id", "probe"), "probe_id")
        .join(
            _with_hash_ids(candidates).toDF("candidate_id", "candidate"), "candidate_id"
        )
    )
    distance = F.levenshtein("probe", "candidate", MAX_EDITS).alias("distance")
    return pairs.select("probe", "candidate", distance).filter(F.col("distance") >= 0)


def find_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the hash IDs (``probe_id``, ``candidate_id``) of pairs that share a blocking key."""
    strings = _with_hash_ids(probes).select("*", F.lit(True))
    strings = strings.union(_with_hash_ids(candidates).select("*", F.lit(False)))
    strings = strings.toDF("id", "rest", "is_probe").withColumn("key", F.lit(0))
    completed_blocks = []
    while True:
        blocks = materialize(
            _generate_blocking_keys(repartition_across_cores(strings)).distinct()
        )
        hot_keys = materialize(_find_hot_keys(blocks))
        if hot_keys.isEmpty():
            break
        joined = lookup_join(blocks, hot_keys, ["key"], "id")
        completed_blocks.append(joined.filter(F.isnull("head")).select(blocks.columns))
        stripped = F.substr(
            F.left("rest", F.length("rest") - F.col("tail")), F.col("head") + 1
        )
        strings = (
            joined.dropna(subset="head")
            .withColumn("rest", stripped)
            .select(blocks.columns)
        )

    all_blocks = reduce(DataFrame.union, completed_blocks, blocks)
    probe_keys = all_blocks.filter("is_probe").select(
        "key", F.col("id").alias("probe_id")
    )
    candidate_keys = all_blocks.filter(~F.col("is_probe")).select(
        "key", F.col("id").alias("candidate_id")
    )
    return probe_keys.join(candidate_keys.hint("merge"), "key").drop("key").distinct()


def _with_hash_ids(strings: DataFrame) -> DataFrame:
    return strings.toDF("text").select(F.xxhash64("text"), "text")


def _generate_blocking_keys(strings: DataFrame) -> DataFrame:
    """Emit a blocking ``key`` per segment of ``rest``, with that segment removed from ``rest``.

    Probes emit keys for every length a matching candidate could have, and for every segment shift
    that fits the edit budget before and after the segment.
    """
    length, segment_index, shift, length_delta = map(
        F.col, ("length", "part", "shift", "stretch")
    )
    probe_offsets = F.lit(list(range(-MAX_EDITS, MAX_EDITS + 1)))
    offsets = F.explode(F.when(F.col("is_probe"), probe_offsets).otherwise(F.lit([0])))
    variants = (
        strings.withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .withColumn("part", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .withColumn("length", F.length("rest") + length_delta)
        # At least one unchanged segment has no more edits than segments on each side of it.
        .filter(
            (F.abs(shift) <= segment_index)
            & (F.abs(shift + length_delta) <= MAX_EDITS - segment_index)
        )
    )
    start, end = (
        F.floor(length * i / _NUM_SEGMENTS).cast("int") + shift
        for i in (segment_index, segment_index + 1)
    )
    segment = F.substr("rest", start + 1, end - start)
    return variants.filter(
        (length >= 0) & (start >= 0) & (end <= F.length("rest"))
    ).select(
        "id",
        F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        "is_probe",
        F.xxhash64("key", length, segment_index, segment).alias("key"),
    )


def _find_hot_keys(blocks: DataFrame) -> DataFrame:
    """Return keys to split again, with their common prefix (``head``) and suffix (``tail``) lengths."""
    probe_count = F.count_if("is_probe")
    candidate_count = F.count_if(~F.col("is_probe"))
    key_stats = blocks.groupBy("key").agg(
        (probe_count / F.count("*") * candidate_count).alias("pairs_per_text"),
        F.min(F.length("rest")).alias("shortest"),
        F.max(F.when(~F.col("is_probe"), F.length("rest"))).alias("length"),
        F.array(F.min("rest"), F.max("rest")).alias("forwards"),
        F.array(F.min(F.reverse("rest")), F.max(F.reverse("rest"))).alias("backwards"),
    )
    # Remainders too short to segment are all near matches, so comparing them is not wasted work.
    hot_keys = key_stats.filter(
        (F.col("pairs_per_text") > 1) & (F.col("length") >= _NUM_SEGMENTS)
    )
    prefix_length = _common_prefix_length(F.col("forwards"))
    suffix_length = F.least(
        _common_prefix_length(F.col("backwards")), F.col("shortest") - prefix_length
    )
    return hot_keys.select(
        "key", prefix_length.alias("head"), suffix_length.alias("tail")
    )


def _common_prefix_length(min_max: Column) -> Column:
    """Return a group's common prefix length in code points, given its min and max strings."""
    code_points = (F.regexp_extract_all(min_max[i], F.lit("(?s)."), 0) for i in (0, 1))
    matches = F.zip_with(*code_points, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
