"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors are sorted along several Hilbert curves, each with its own projection and shift. Spark
range-partitions these orderings and splits them into blocks. A query scans the blocks within a
window around its position on every curve, and the candidates are merged and ranked using the
original vectors. See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space
Filling Curves" (2001).

The window is tuned to the target recall, measured against brute-force search on a sample of the
queries. It is narrow for clustered vectors. For unstructured vectors no ordering helps, and it
approaches a fixed fraction of all rows. Block size grows with the window, up to what fits in a
task's memory, so that each query is replicated to only a few blocks per curve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.numbers import clamp, is_finite
from epipanel.llm.arrays import concat_ranges, find_run_offsets, flag_run_starts
from epipanel.llm.hilbert import HilbertCurve
from epipanel.llm.shuffles import (
    map_groups,
    checkpoint_and_free_shuffles,
    tile_by_key,
    with_positions,
)

_CANDIDATE_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_ROW_KEY_COLUMNS = ["row_key", "id", "probe"]
_BLOCKS_PER_RADIUS = 2
# Limit on block growth, as the total number of vector components in a block.
_BLOCK_VALUES = 1 << 21
_SEARCH_BATCH_SIZE = 1 << 13
_QUERY_BATCH_SIZE = 64
_RESCORE_BATCH_SIZE = 1 << 12

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HilbertIndexConfig:
    """Index build parameters. Every row is indexed; the two samples are used only for tuning."""

    curves: int = 6
    curve_dimensions: int = 16
    # Minimum number of vectors per block.
    block_rows: int = 512
    # Maximum number of vectors sampled to fit the projections.
    fitted_rows: int = 4096
    # Maximum number of queries whose exact neighbours are used to tune the search window.
    measured_queries: int = 256
    recall: float = 0.96
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: HilbertIndexConfig | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``, with ties broken
    by the smaller id. A query never matches its own id, and gets all vectors if there are too few.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension. Rows that share an id are deduplicated,
    keeping the best score.
    """
    config = config or HilbertIndexConfig()
    df = checkpoint_and_free_shuffles(
        _select_valid_vectors(vectors, probe=False).union(
            _select_valid_vectors(queries, probe=True)
        )
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    by_dimension = df.filter(~F.col("probe")).groupBy(F.size("vector").alias("size"))
    by_dimension = by_dimension.agg(
        F.count("*").alias("rows"), F.max(norm).alias("longest")
    )
    stats = by_dimension.orderBy(F.desc("rows"), "size").first()
    if stats is None:
        return _merge_and_rank_candidates(
            vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )

    df = df.filter(F.size("vector") == stats.size)
    positions = _compute_curve_positions(df, stats.longest, stats.rows, config)
    neighbour_positions = _find_exact_neighbour_positions(
        df, positions, k, config.measured_queries
    )
    target_block_rows = (
        _tune_search_radius(neighbour_positions, 1, config.recall) // _BLOCKS_PER_RADIUS
    )
    block_rows = max(
        config.block_rows, min(target_block_rows, _BLOCK_VALUES // stats.size)
    )
    radius = max(
        _tune_search_radius(neighbour_positions, block_rows, config.recall), k + 1
    )
    tiles = tile_by_key(
        _assign_blocks(df, positions, radius, stats.rows, block_rows),
        "block",
        "id",
        block_rows,
    )
    search = partial(_search_blocks, k=k)
    return _merge_and_rank_candidates(
        map_groups(tiles, search, _CANDIDATE_SCHEMA, _SEARCH_BATCH_SIZE), k
    )


def _select_valid_vectors(vectors: DataFrame, probe: bool) -> DataFrame:
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    is_valid = (
        F.isnotnull("vec_id") & all_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        F.xxhash64("embedding").alias("row_key"),
        F.col("vec_id").cast("long").alias("id"),
        F.lit(probe).alias("probe"),
        F.col("embedding").alias("vector"),
    )


def _compute_curve_positions(
    df: DataFrame, max_norm: float, num_vectors: int, config: HilbertIndexConfig
) -> DataFrame:
    """Compute each row's ``position`` per ``curve``: the number of indexed vectors before it."""
    sample = _collect_sample(df.filter(~F.col("probe")), config.fitted_rows)
    rng = np.random.default_rng(config.seed)
    points = _project_to_sphere(sample, max_norm)
    curves = [
        HilbertCurve.fit(points, config.curve_dimensions, rng)
        for _ in range(config.curves)
    ]

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _project_to_sphere(batch, max_norm)
            row_keys = batch.drop_columns("vector")
            for curve_index, curve in enumerate(curves):
                with_curve = row_keys.append_column(
                    "curve", pa.repeat(curve_index, len(batch))
                )
                yield with_curve.append_column(
                    "key", pa.array(curve.keys(points), pa.binary())
                )

    schema = "row_key long, id long, probe boolean, curve long, key binary"
    sort_keys = ["curve", "key", F.desc("probe"), "id"]
    positions = with_positions(
        checkpoint_and_free_shuffles(df.mapInArrow(add_curve_keys, schema)),
        sort_keys,
        ~F.col("probe"),
    )
    curve_position = F.col("position") - F.col("curve") * num_vectors
    return checkpoint_and_free_shuffles(
        positions.drop("key").withColumn("position", curve_position)
    )


def _project_to_sphere(batch: pa.RecordBatch, max_norm: float) -> np.ndarray:
    """Project vectors onto the unit sphere, so a larger inner product means closer to the query.

    See Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search" (2015).
    """
    vectors = _to_matrix(batch)
    scales = np.where(batch["probe"], np.linalg.norm(vectors, axis=1), max_norm)
    scaled = vectors / np.maximum(scales, np.finfo(float).tiny)[:, None]
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))])


def _find_exact_neighbour_positions(
    df: DataFrame, positions: DataFrame, k: int, sample_size: int
) -> np.ndarray:
    """Return (query, neighbour) positions per exact neighbour of a sampled query and per curve."""
    sample = _collect_sample(df.filter("probe"), sample_size)
    if sample is None:
        return np.empty(0)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for batch in filter(len, batches):
            top_hits = [
                _select_top_k_hits([*top_hits, *_search_vectors(sample, batch, k)], k)
            ]
        yield from map(_build_candidate_batch, top_hits)

    # Both broadcasts are small: at most ``k`` rows per sampled query, then that many per curve.
    ground_truth = _merge_and_rank_candidates(
        df.filter(~F.col("probe")).mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
    )
    queries = positions.filter("probe").withColumnRenamed("id", "query_id")
    query_positions = queries.join(F.broadcast(ground_truth), "query_id").groupBy(
        "query_id", "vec_id", "curve"
    )
    query_positions = query_positions.agg(F.min("position").alias("start"))
    vector_positions = positions.filter("NOT probe").selectExpr(
        "id AS vec_id", "curve", "position"
    )
    pairs = vector_positions.join(F.broadcast(query_positions), ["vec_id", "curve"])
    by_curve = pairs.groupBy("query_id", "vec_id", "curve")
    by_curve = by_curve.agg(F.min(F.array("start", "position")).alias("way"))
    by_neighbour = by_curve.groupBy("query_id", "vec_id").agg(
        F.collect_list("way").alias("ways")
    )
    return np.array([row.ways for row in by_neighbour.collect()])


def _tune_search_radius(
    neighbour_positions: np.ndarray, block_rows: int, recall: float
) -> int:
    """Return the radius needed to reach the blocks of a ``recall`` fraction of exact neighbours."""
    if not len(neighbour_positions):
        return 0
    query_positions = neighbour_positions[..., 0]
    block_starts = neighbour_positions[..., 1] // block_rows * block_rows
    distances = np.maximum(
        block_starts - query_positions,
        query_positions - (block_starts + block_rows - 1),
    ).clip(min=0)
    return int(np.quantile(distances.min(axis=1), recall, method="higher"))


def _assign_blocks(
    df: DataFrame, positions: DataFrame, radius: int, num_vectors: int, block_rows: int
) -> DataFrame:
    """Assign each vector to one ``block`` per curve, and each query to all within ``radius``."""
    positions_by_row = positions.groupBy(_ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("curve", "position")).alias("places")
    )
    joined = checkpoint_and_free_shuffles(
        df.dropDuplicates(_ROW_KEY_COLUMNS).join(positions_by_row, _ROW_KEY_COLUMNS)
    ).select("*", F.inline("places"))
    row_radius = F.when(F.col("probe"), radius).otherwise(0)
    bounds = (
        clamp(F.col("position") + sign * row_radius, 0, num_vectors - 1)
        for sign in (-1, 1)
    )
    blocks = joined.withColumn(
        "block",
        F.explode(F.sequence(*(F.floor(bound / block_rows) for bound in bounds))),
    )
    return blocks.select(
        F.xxhash64("curve", "block").alias("block"), "id", "probe", "vector"
    )


def _collect_sample(df: DataFrame, sample_size: int) -> pa.RecordBatch | None:
    sample = df.orderBy(F.xxhash64("id", "row_key")).limit(sample_size).toArrow()
    return pa.concat_batches(sample.to_batches()) if len(sample) else None


def _search_blocks(blocks: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    hits = []
    for start, end in pairwise(find_run_offsets(blocks["group"].to_numpy()).tolist()):
        block = blocks[start:end]
        hits += _search_vectors(
            block.filter(block["probe"]), block.filter(pc.invert(block["probe"])), k
        )
    if hits:
        yield _build_candidate_batch(_select_top_k_hits(hits, k))


def _search_vectors(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int
) -> Iterator[Hits]:
    """Yield (query ids, vector ids, scores) covering each query's top ``k`` vectors."""
    if not len(queries) or not len(vectors):
        return
    vector_matrix, ids = _prune_duplicate_vectors(
        _to_matrix(vectors), vectors["id"].to_numpy(), k
    )
    num_candidates = min(k + len(ids) - len(np.unique(ids)) + 1, len(ids))
    # Matrix product rounding depends on row position. Candidate selection allows for that and for
    # self-matches. Candidates are rescored in a fixed order so that identical vectors tie exactly.
    tolerance = 1e-12 * np.abs(vector_matrix).max()
    for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[query_start : query_start + _QUERY_BATCH_SIZE]
        query_matrix = _to_matrix(query_batch)
        query_ids = query_batch["id"].to_numpy()
        approx_scores = query_matrix @ vector_matrix.T
        thresholds = np.partition(approx_scores, -num_candidates)[
            :, -num_candidates
        ] - tolerance * np.abs(query_matrix).sum(axis=1)
        pairs = np.flatnonzero(approx_scores >= thresholds[:, None])
        hits = []
        for pair_start in range(0, len(pairs), _RESCORE_BATCH_SIZE):
            row, column = np.divmod(
                pairs[pair_start : pair_start + _RESCORE_BATCH_SIZE], len(ids)
            )
            rescored = (
                query_ids[row],
                ids[column],
                (query_matrix[row] * vector_matrix[column]).sum(axis=1),
            )
            hits.append(
                tuple(values[rescored[0] != rescored[1]] for values in rescored)
            )
        yield _select_top_k_hits(hits, k)


def _prune_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k + 1`` smallest ids per distinct vector; no others can rank in the top ``k``."""
    vector_bytes = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(vectors[0].nbytes), len(vectors), [None, pa.py_buffer(vectors)]
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, group_ids))
    order = order[flag_run_starts(group_ids[order], ids[order])]
    offsets = find_run_offsets(group_ids[order])
    keep_indices = order[concat_ranges(offsets[:-1], np.diff(offsets).clip(max=k + 1))]
    return vectors[keep_indices], ids[keep_indices]


def _select_top_k_hits(hits: Sequence[Hits], k: int) -> Hits:
    """Return the top ``k`` distinct vectors for each query, sorted by query and rank."""
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, ids, scores = map(np.concatenate, zip(empty, *hits, strict=True))
    order = np.lexsort((ids, query_ids))
    pair_starts = np.flatnonzero(flag_run_starts(query_ids[order], ids[order]))
    scores = np.maximum.reduceat(scores[order], pair_starts)
    query_ids = query_ids[order[pair_starts]]
    ids = ids[order[pair_starts]]
    offsets = find_run_offsets(query_ids)
    top_indices = np.lexsort((-scores, query_ids))[
        concat_ranges(offsets[:-1], np.diff(offsets).clip(max=k))
    ]
    return query_ids[top_indices], ids[top_indices], scores[top_indices]


def _build_candidate_batch(hits: Hits) -> pa.RecordBatch:
    query_ids, ids, scores = hits
    offsets = find_run_offsets(query_ids).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
    )
    return pa.record_batch(
        [query_ids[offsets[:-1]], *list_arrays], ["query_id", "ids", "scores"]
    )


def _merge_and_rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists in a streaming pass and return one row per neighbour."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            hits = [
                (
                    np.repeat(part["query_id"], part["ids"].value_lengths()),
                    part["ids"].flatten().to_numpy(),
                    part["scores"].flatten().to_numpy(),
                )
                for part in (*pending, batch)
            ]
            merged = _build_candidate_batch(_select_top_k_hits(hits, k))
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    sorted_candidates = candidates.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    top_candidates = sorted_candidates.mapInArrow(merge_partition, _CANDIDATE_SCHEMA)
    hits = top_candidates.select(
        "query_id", "scores", F.posexplode("ids").alias("place", "vec_id")
    )
    rank = F.col("place") + 1
    score = F.col("scores")[F.col("place")]
    return hits.select("query_id", rank.alias("rank"), "vec_id", score.alias("score"))


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
