"""Approximate nearest neighbour search by cosine similarity.

Vectors are clustered into cells by hierarchical k-means, and each query is compared only with the
members of its nearest cells. The probe count is calibrated at each level: an exact search on a
sample provides the ground truth, and enough cells are probed to reach the target recall. The
centroids stay in a DataFrame and are neither collected nor broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from epipanel.operators.joins import fits_broadcast, lookup_join
from epipanel.session import materialize, create_small_dataframe

_LEVELS = 2
# A cell's centroids must fit in one task. With two levels, this is enough for 10**12 vectors.
_MAX_FAN_OUT = 2048
_KMEANS_PASSES = 8
_BLOCK_ROWS = 2048
_PLACED = "id string, vector array<double>, cell bigint"
_MATCHES = "id string, neighbour string, similarity double"


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    recall: float = 0.98,
    points_per_centroid: int = 64,
    recall_sample_size: int = 300,
) -> DataFrame:
    """Find the approximate nearest neighbours of each (string id, unit vector) row.

    Returns ``id``, ``place`` (the rank), ``neighbour`` and ``similarity``. Every id gets ``count``
    neighbours, or all other ids if there are fewer. ``recall`` is the target fraction of true
    nearest neighbours found. Ties are broken by the smallest neighbour id.

    Every vector is indexed and queried. Sampling only tunes the search: centroids are fitted on
    ``points_per_centroid`` vectors each, and recall is measured on ``recall_sample_size`` vectors.
    """
    points = materialize(
        vectors.toDF("id", "vector").withColumn("cell", F.lit(0).cast("bigint"))
    )
    index_df = materialize(_limit_duplicate_vectors(points, count))
    if (index_size := index_df.count()) < 2:
        return _select_top_matches(
            create_small_dataframe(vectors.sparkSession, [], _MATCHES), count
        )

    ground_truth = _find_ground_truth_pairs(points, index_df, count, recall_sample_size)
    queries = points
    fan_out = min(_MAX_FAN_OUT, math.ceil((4 * index_size) ** (0.5 / _LEVELS)))
    for _ in range(_LEVELS):
        centroids = _fit_centroids(index_df, fan_out, points_per_centroid)
        index_df = _assign_to_child_cells(
            index_df, centroids.withColumn("members", F.lit(1)), probes=1, members=1
        )
        cell_sizes = index_df.groupBy(F.col("cell").alias("child")).agg(
            F.count("*").alias("members")
        )
        centroids = centroids.join(cell_sizes, "child")
        probes = _estimate_probe_count(
            ground_truth, index_df, centroids, fan_out, recall ** (1 / _LEVELS)
        )
        queries = _assign_to_child_cells(queries, centroids, probes, count + 1)
    matches = _apply_by_cell(
        queries,
        index_df,
        lambda a, b: _find_block_neighbours(a, b, count),
        _MATCHES,
        split_right=True,
    )
    return _select_top_matches(matches, count)


def _limit_duplicate_vectors(points: DataFrame, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest ids per distinct vector, as only those can be neighbours."""
    quantized = F.transform("vector", lambda value: F.rint(value * 1e12).cast("bigint"))
    duplicate_rank = F.row_number().over(Window.partitionBy("shape").orderBy("id"))
    ranked = points.withColumn("shape", quantized).withColumn("copy", duplicate_rank)
    return ranked.where(F.col("copy") <= count + 1).select(*points.columns)


def _find_ground_truth_pairs(
    points: DataFrame, index_df: DataFrame, count: int, sample_size: int
) -> DataFrame:
    """Pair each sampled query ``vector`` with the ``id`` of each exact nearest neighbour."""
    sample = materialize(points.orderBy(F.xxhash64("id")).limit(sample_size))
    queries = sample.toArrow().to_pandas()

    def find_exact_neighbours(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (_find_block_neighbours(queries, batch, count) for batch in batches)

    matches = _select_top_matches(
        index_df.mapInPandas(find_exact_neighbours, _MATCHES), count
    ).join(sample, "id")
    return materialize(matches.select("vector", F.col("neighbour").alias("id")))


def _fit_centroids(
    index_df: DataFrame, fan_out: int, points_per_centroid: int
) -> DataFrame:
    """Fit up to ``fan_out`` centroids per ``cell``, each with a ``child`` id and a ``centre``."""
    with_cell_sizes = lookup_join(
        index_df, index_df.groupBy("cell").count(), ["cell"], "id"
    )
    sample = with_cell_sizes.where(
        F.pmod(F.xxhash64("id", "cell"), "count") < fan_out * points_per_centroid
    )

    def fit_kmeans(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(np.stack(cell_pdf["vector"]), axis=0)
        centroids = np.random.default_rng(1).permutation(points)[:fan_out]
        blocks = np.array_split(points, math.ceil(len(points) / _BLOCK_ROWS))
        for _ in range(_KMEANS_PASSES):
            sums = np.zeros_like(centroids)
            for block in blocks:
                np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
            centroids = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1e-300
            )
        cell = cell_pdf["cell"].iloc[0]
        child_ids = cell * fan_out + np.arange(len(centroids))
        return pd.DataFrame(
            {"cell": cell, "child": child_ids, "centre": list(centroids)}
        )

    schema = "cell bigint, child bigint, centre array<double>"
    return materialize(sample.groupBy("cell").applyInPandas(fit_kmeans, schema))


def _assign_to_child_cells(
    df: DataFrame, centroids: DataFrame, probes: int, members: int
) -> DataFrame:
    """Assign rows to their ``probes`` nearest child cells, or more to cover ``members`` vectors."""

    def assign_block(block: pd.DataFrame, children: pd.DataFrame) -> pd.DataFrame:
        order = _sort_children_by_similarity(block, children)
        sizes = children["members"].to_numpy()[order]
        needs_more_members = sizes.cumsum(axis=1) - sizes < members
        row, rank = np.nonzero((np.arange(len(children)) < probes) | needs_more_members)
        return block.iloc[row].assign(
            cell=children["child"].to_numpy()[order[row, rank]]
        )

    return materialize(_apply_by_cell(df, centroids, assign_block, _PLACED))


def _estimate_probe_count(
    ground_truth: DataFrame,
    index_df: DataFrame,
    centroids: DataFrame,
    fan_out: int,
    recall: float,
) -> int:
    def rank_neighbour_cells(
        pairs: pd.DataFrame, children: pd.DataFrame
    ) -> pd.DataFrame:
        ranked = children["child"].to_numpy()[
            _sort_children_by_similarity(pairs, children)
        ]
        return pd.DataFrame(
            {"rank": (ranked == pairs[["home"]].to_numpy()).argmax(axis=1) + 1}
        )

    parent_cells = index_df.selectExpr(
        "id", "cell AS home", f"cell div {fan_out} AS cell"
    )
    ranks = _apply_by_cell(
        ground_truth.join(parent_cells, "id"),
        centroids,
        rank_neighbour_cells,
        "rank bigint",
    ).collect()
    return int(np.quantile(ranks, recall, method="higher"))


def _sort_children_by_similarity(
    points: pd.DataFrame, children: pd.DataFrame
) -> np.ndarray:
    id_order = children["child"].to_numpy().argsort()
    similarity = np.stack(points["vector"]) @ np.stack(children["centre"])[id_order].T
    return id_order[np.argsort(-similarity, kind="stable")]


def _apply_by_cell(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    split_right: bool = False,
) -> DataFrame:
    """Cogroup bounded blocks of ``left`` with their cell's ``right`` rows and apply ``func``."""
    sides = left.select("cell", F.lit(True).alias("left")).union(
        right.select("cell", F.lit(False))
    )
    right_count = F.count_if(~F.col("left")) if split_right else F.lit(1)
    block_counts = sides.groupBy("cell").agg(
        F.ceil(F.count_if("left") / _BLOCK_ROWS).alias("lines"),
        F.ceil(right_count / _BLOCK_ROWS).alias("columns"),
    )
    block_counts = materialize(block_counts.where(F.col("lines") > 0))
    if fits_broadcast(block_counts):
        block_counts = F.broadcast(block_counts)

    def group_by_block(
        df: DataFrame, split_axis: str, replicate_axis: str, key: str
    ) -> GroupedData:
        block_indices = {
            split_axis: F.pmod(F.xxhash64(key), F.col(split_axis)),
            replicate_axis: F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
        }
        salted_df = df.join(block_counts, "cell").withColumns(block_indices)
        # A cogroup loses the columns that its sides inherit from one table unless they are renamed.
        return salted_df.toDF(*salted_df.columns).groupBy("cell", "lines", "columns")

    left_groups = group_by_block(left, "lines", "columns", "id")
    right_groups = group_by_block(
        right, "columns", "lines", "id" if split_right else "cell"
    )
    return left_groups.cogroup(right_groups).applyInPandas(
        lambda a, b: func(a.drop(columns=["lines", "columns"]), b), schema
    )


def _find_block_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return the ``count`` most similar candidates for each query, excluding self-matches."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("id")
    similarity = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
    self_idx = pd.Index(candidates["id"]).get_indexer(queries["id"])
    similarity[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf

    rows, top_matches = np.arange(len(queries)), []
    for _ in range(count):
        best_idx = similarity.argmax(axis=1)
        top_matches.append((rows, best_idx, similarity[rows, best_idx]))
        similarity[rows, best_idx] = -np.inf
    query_idx, candidate_idx, scores = map(
        np.concatenate, zip(*top_matches, strict=True)
    )
    matches = {
        "id": queries["id"].to_numpy()[query_idx],
        "neighbour": candidates["id"].to_numpy()[candidate_idx],
        "similarity": scores,
    }
    return pd.DataFrame(matches)[np.isfinite(scores)]


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    similarity_window = Window.partitionBy("id").orderBy(
        F.desc("similarity"), "neighbour"
    )
    rank = F.row_number().over(similarity_window).alias("place")
    ranked = matches.select("id", rank, "neighbour", "similarity")
    return ranked.where(F.col("place") <= count)
