"""Tests for Hilbert curve keys and approximate nearest-neighbour recall against brute force."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epipanel.llm import queries
from epipanel.llm.hilbert import hilbert_keys
from epipanel.llm.vector_search import HilbertIndexConfig, find_nearest_neighbours
from epipanel.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def embeddings(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).coalesce(3)


def compute_recall(result, vectors, k):
    """Return recall@k, assuming IDs are row indices and every 20th vector is a query."""
    neighbours_by_query = defaultdict(list)
    vectors = vectors.astype(float)
    for row in sorted(result.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(queries.nearest_embeddings(spark, large_dir), vectors, 20) >= 0.9
    )


@pytest.mark.parametrize("kind", ["clusters", "unequal norms", "a third are copies"])
def test_recall_with_narrow_windows(spark, as_if_huge, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    vectors += rng.normal(0, 0.2, vectors.shape)
    if kind == "unequal norms":
        vectors *= rng.lognormal(size=(3000, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0] * 2
    vectors = vectors.astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = HilbertIndexConfig(block_rows=8, fitted_rows=500, measured_queries=100)
    result = find_nearest_neighbours(
        df, df.filter(F.col("vec_id") % 20 == 0), 10, config
    )
    assert compute_recall(result, vectors, 10) >= 0.9


def test_recall_when_block_size_scales_with_window(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 48)).astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = HilbertIndexConfig(block_rows=1, measured_queries=50)
    result = find_nearest_neighbours(
        df, df.filter(F.col("vec_id") % 20 == 0), 10, config
    )
    assert compute_recall(result, vectors, 10) >= 0.9


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    df = embeddings(spark, [(vec_id, [1, 2]) for vec_id in [*range(300), 0, 1, 1]])
    result = find_nearest_neighbours(df, df.filter(F.col("vec_id").isin(1, 200)), 3)
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (200, 1, 0), (200, 2, 1), (200, 3, 2)]
    assert_rows(result, expected, "query_id", "rank", "vec_id")


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (3, [0, 1]),
        (-7, [-1, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
        )
    )
    result = find_nearest_neighbours(df, df.filter(~F.col("vec_id").isin(3, 5, -7)), 20)
    assert_rows(result, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, -7, -1.0)])


@pytest.mark.parametrize(("vectors", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, vectors, asked):
    input_dfs = (embeddings(spark, [(1, [1.0])] * count) for count in (vectors, asked))
    result = find_nearest_neighbours(*input_dfs, 5)
    assert result.collect() == []
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
