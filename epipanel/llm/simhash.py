"""SimHash near-duplicate detection using the anchor points of a covering code.

The anchors are Hamming codewords, so every 32-bit word is within one bit of an anchor. Each
fingerprint is assigned to its nearest anchor (the *build* side) and replicated to every anchor
within the covering radius plus the threshold (the *probe* side). The two sides are compared at each
anchor, and the triangle inequality guarantees that no close pair is missed. See Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).

The code is applied to each half of a fingerprint, since two fingerprints that differ in ``d`` bits
differ in at most ``d // 2`` bits of one half. A three-bit threshold needs 33 replicas, compared
with 10,000 when covering all 64 bits.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import (
    as_bytes,
    slice_by_size,
    concat_ranges,
    split_batches,
    compute_spanning_edges,
)
from epipanel.llm.documents import ROW_KEY, with_row_key
from epipanel.llm.shingles import shingle_hashes
from epipanel.llm.shuffles import map_groups, checkpoint_and_free_shuffles, tile_by_key
from epipanel.operators.components import connected_components

HALF_BITS = 32
COVERING_RADIUS = 1
_PAIR_BATCH_SIZE = 1 << 20


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a long) and ``component_id``,
    the smallest non-null id in its connected component. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Other columns are ignored.

    ``tile_rows`` controls how skewed anchors are split and does not affect the result.
    """
    fingerprinted = _fingerprint_rows(docs, shingle_words)
    clustered = fingerprinted.join(
        _select_cluster_representatives(fingerprinted, max_distance, tile_rows),
        "fingerprint",
    )
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from :func:`near_duplicate_groups`.

    A null id is kept only if its cluster has no non-null id. Identical rows are deduplicated.
    """
    representatives = _select_cluster_representatives(
        _fingerprint_rows(docs, shingle_words), max_distance, tile_rows
    )
    representative_keys = representatives.select("leader.*").select(ROW_KEY).distinct()
    representative_docs = with_row_key(docs, "text").join(
        representative_keys, ROW_KEY, "left_semi"
    )
    return representative_docs.dropDuplicates(ROW_KEY).select("row.*")


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 1 << 22):
            values = [simhash(text, shingle_words) for text in as_bytes(batch["text"])]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = with_row_key(docs, "text").select(*ROW_KEY, "row.doc_id", "row.text")
    return checkpoint_and_free_shuffles(
        texts.mapInArrow(
            compute_fingerprints, texts.schema[:-1].add("fingerprint", "long")
        )
    )


def _select_cluster_representatives(
    df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Map each distinct fingerprint to ``leader``, its cluster representative's id and row key."""
    candidate = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY)
    fingerprints = checkpoint_and_free_shuffles(
        df.groupBy("fingerprint").agg(F.min(candidate).alias("leader"))
    )
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, tile_rows
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    clustered = fingerprints.join(components, "fingerprint", "left")
    clustered = checkpoint_and_free_shuffles(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    # Checkpointing both sides lets adaptive query execution split the join on a very large cluster.
    representatives = checkpoint_and_free_shuffles(
        clustered.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return clustered.drop("leader").join(representatives, "root").drop("root")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges spanning each near-duplicate cluster of the distinct ``fingerprint`` values."""
    halves = F.array(
        F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1),
        F.shiftrightunsigned("fingerprint", HALF_BITS) + (1 << HALF_BITS),
    )
    words = fingerprints.withColumn("word", F.explode(halves))

    def assign_anchors(radius: int, probe: bool) -> DataFrame:
        masks = _build_anchor_masks(radius)[_syndrome(F.col("word"))]
        with_masks = words.withColumn("flips", F.explode(masks) if probe else masks[0])
        anchor = F.col("word").bitwiseXOR(F.col("flips"))
        return with_masks.select(
            anchor.alias("anchor"), "fingerprint", F.lit(probe).alias("probe")
        )

    build_df = assign_anchors(COVERING_RADIUS, probe=False)
    probe_df = assign_anchors(COVERING_RADIUS + max_distance // 2, probe=True)
    tiles = tile_by_key(build_df.union(probe_df), "anchor", "fingerprint", tile_rows)
    compare = partial(_compare_at_anchors, max_distance=max_distance)
    return map_groups(tiles, compare, "node long, root long", 1 << 16)


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome, the XOR of a word's set bit positions. Anchors have syndrome 0."""
    parity_bits = (1 << bit for bit in range(HALF_BITS.bit_length() - 1))
    masks = {
        parity_bit: sum(1 << pos for pos in range(HALF_BITS) if pos & parity_bit)
        for parity_bit in parity_bits
    }
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * parity_bit
        for parity_bit, mask in masks.items()
    )


def _build_anchor_masks(radius: int) -> Column:
    """Map each syndrome to the XOR masks reaching an anchor within ``radius``, nearest first."""
    masks = [[] for _ in range(HALF_BITS)]
    for distance in range(radius + 1):
        for positions in combinations(range(HALF_BITS), distance):
            masks[reduce(operator.xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return F.from_json(F.lit(str(masks)), "array<array<long>>")


def _compare_at_anchors(
    block: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    groups = block["group"].to_numpy()
    fingerprints = block["fingerprint"].to_numpy()
    is_probe = block["probe"].to_numpy(zero_copy_only=False)
    probe_side = fingerprints[is_probe]
    build_side = fingerprints[~is_probe]
    starts = np.searchsorted(groups[~is_probe], groups[is_probe])
    counts = np.searchsorted(groups[~is_probe], groups[is_probe], "right") - starts
    nodes = roots = np.empty(0, np.int64)
    for probe_slice in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probe_side[probe_slice], counts[probe_slice])
        right = build_side[concat_ranges(starts[probe_slice], counts[probe_slice])]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        # Both fingerprints in a matching pair probe each other's anchor, so keep one direction.
        is_match = (distances <= max_distance) & (left > right)
        nodes, roots = compute_spanning_edges(
            np.append(nodes, left[is_match]), np.append(roots, right[is_match])
        )
    yield pa.record_batch({"node": nodes, "root": roots})
