"""Tests that grouping, tiling and row numbering preserve all rows regardless of partitioning."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.llm.arrays import compute_spanning_edges
from epipanel.llm.shuffles import (
    map_groups,
    checkpoint_and_free_shuffles,
    tile_by_key,
    with_positions,
)
from tests import support
from tests.llm.corpus import reference_connected_components

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(-8, 8), st.integers(-8, 8))))
def test_spanning_edges_point_to_min_node_in_component(edges):
    nodes, roots = compute_spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    root_by_node = dict(zip(nodes, roots, strict=True))
    ids = range(-8, 9)
    expected = reference_connected_components(
        ids, ids, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert [root_by_node.get(node, node) for node in ids] == expected


def test_groups_are_not_split_across_batches(spark):
    def count_by_group(batch):
        groups, sizes = np.unique(batch["group"], return_counts=True)
        yield pa.record_batch({"group": groups, "size": sizes})

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("group"))
    with support.settings(spark, SMALL_BATCHES):
        counts_df = map_groups(
            df, count_by_group, "group long, size long", block_rows=5
        )
        support.assert_rows(counts_df, [(group, 2 * group + 1) for group in range(20)])


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    key = (F.col("id") < 290).cast("long")
    is_probe = F.col("id") % 3 == 0
    df = spark.range(300).select("id", key.alias("key"), is_probe.alias("probe"))
    tiles = defaultdict(lambda: ([], []))
    for row in tile_by_key(df, "key", "id", tile_rows=20).collect():
        tiles[row.group][row.probe].append(row.id)
    assert max(len(side) for tile in tiles.values() for side in tile) < 40
    actual_pairs = sorted(pair for tile in tiles.values() for pair in product(*tile))
    all_pairs = product(range(300), range(0, 300, 3))
    assert actual_pairs == [
        (a, b) for a, b in all_pairs if a % 3 and (a < 290) == (b < 290)
    ]


def test_positions_count_preceding_matching_rows(spark):
    no_coalesce_conf = SMALL_BATCHES | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with support.settings(spark, no_coalesce_conf):
        numbered_df = with_positions(
            spark.range(200), [F.desc("id")], F.col("id") % 2 == 1
        )
        support.assert_rows(
            numbered_df, [(row_id, (200 - row_id) // 2) for row_id in range(200)]
        )


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    checkpointed_df = checkpoint_and_free_shuffles(
        spark.range(100).groupBy((F.col("id") % 5).alias("key")).count()
    )
    for _ in range(2):
        support.assert_rows(checkpointed_df, [(key, 20) for key in range(5)])
