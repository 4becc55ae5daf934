"""MinHash signatures of word shingles, and near-duplicate detection with LSH banding.

A signature holds the minimum hash of a text's shingles under each of several universal hash
functions. The fraction of matching values in two signatures estimates the Jaccard similarity of the
shingle sets. See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from epipanel.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_batches,
    compute_spanning_edges,
)
from epipanel.llm.documents import ROW_KEY, with_row_key
from epipanel.llm.shingles import shingle_hashes
from epipanel.llm.shuffles import map_groups, checkpoint_and_free_shuffles, tile_by_key
from epipanel.operators.components import connected_components

_VALUE_TYPE = np.dtype(">u4")
_BATCH_BYTES = 1 << 21
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures, which are comparable only if the hasher settings match.

    With the defaults, a pair with similarity 0.8 has a 1 in 14,000 chance of sharing no band.
    """

    shingle_words: int = 5
    bands: int = 24
    band_values: int = 5
    seed: int = 0

    @property
    def values(self) -> int:
        """The number of hash functions, each contributing one 32-bit value to a signature."""
        return self.bands * self.band_values

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a text, or ``{0}`` if it has no words."""
        hashes = list(shingle_hashes(text, self.shingle_words)) or [
            np.zeros(1, np.uint64)
        ]
        sorted_hashes = np.sort(np.concatenate(hashes))
        return sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> pa.Array:
        """Compute the MinHash signature of each shingle set.

        The hash functions apply ``(a * x + b) mod 2**64 div 2**32`` to 32 bits of a shingle's hash.
        They are strongly universal for random ``a`` and ``b`` (Dietzfelbinger 1996).
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            1 << 64, size=(2, self.values), dtype=np.uint64
        )
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        set_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(s) for s in shingle_sets]
        )
        min_hashes = np.full((self.values, len(shingle_sets)), np.iinfo(np.uint64).max)
        for batch_start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
            starts = find_run_offsets(set_ids[batch])[:-1]
            permuted = (
                keys[batch] * a + b for a, b in zip(multipliers, addends, strict=True)
            )
            batch_mins = [np.minimum.reduceat(hashes, starts) for hashes in permuted]
            batch_set_ids = set_ids[batch][starts]
            min_hashes[:, batch_set_ids] = np.minimum(
                min_hashes[:, batch_set_ids], batch_mins
            )
        values = (min_hashes.T >> np.uint64(32)).astype(_VALUE_TYPE)
        return pa.array([signature.tobytes() for signature in values], pa.binary())

    def fingerprint(self, df: DataFrame, *text_cols: str) -> DataFrame:
        """Replace each column in ``text_cols`` with its binary MinHash signature.

        Signatures ignore differences in whitespace and ASCII case. Null text is treated as empty.
        Rows are processed independently, and other columns are preserved.
        """
        columns = df.columns

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            renamed = (batch.rename_columns(columns) for batch in batches)
            for batch in split_batches(renamed, text_cols[0], _BATCH_BYTES):
                texts = pa.concat_arrays([batch[name] for name in text_cols]).fill_null(
                    ""
                )
                texts = texts.dictionary_encode()
                shingle_sets = [
                    self.shingle_set(text) for text in as_bytes(texts.dictionary)
                ]
                signatures = self.signatures(shingle_sets).take(texts.indices)
                for i, name in enumerate(text_cols):
                    column = signatures.slice(i * len(batch), len(batch))
                    batch = batch.set_column(
                        batch.schema.get_field_index(name), name, column
                    )
                yield batch

        template = df.withColumns(
            {name: F.lit(None).cast("binary") for name in text_cols}
        )
        # Use positional names: Spark cannot pass a column to Python if its name contains a dot.
        return df.toDF(*map(str, range(len(columns)))).mapInArrow(
            hash_batches, template.schema
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
        size = F.lit(_VALUE_TYPE.itemsize)
        starts = F.sequence(F.lit(1), size * self.values, size)
        matches = F.filter(
            starts, lambda i: F.substr(left, i, size) == F.substr(right, i, size)
        )
        return F.size(matches) / self.values

    def buckets(self, signature: Column | str) -> Column:
        """Hash each signature band to an LSH bucket. Similar texts are likely to share a bucket."""
        size = F.lit(_VALUE_TYPE.itemsize * self.band_values)
        starts = F.sequence(F.lit(1), size * self.bands, size)
        return F.transform(
            starts, lambda i: F.xxhash64(i, F.substr(signature, i, size))
        )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Texts that share an LSH bucket are candidates, and every edge is verified on their shingle sets.
    Bucket members are first compared with a single pivot, which connects a group of duplicates in
    linear time. Only members left outside the bucket's largest cluster are compared with all the
    others, in tiles of ``tile_rows``, so no candidate edge between two clusters is missed.

    Returns one row per input row, with ``doc_id`` and ``class_id`` (the smallest non-null ID in its
    cluster). Null texts and texts without words form a single cluster. Other columns are ignored.
    """
    hasher = hasher or MinHasher()
    keyed = with_row_key(docs, "text").select(
        *ROW_KEY, F.col("row.doc_id").cast("long"), "row.text"
    )
    hashed = checkpoint_and_free_shuffles(
        _compute_lsh_buckets(keyed.toDF(*ROW_KEY, "doc_id", "text"), hasher)
    )
    representative = F.min(F.struct(*ROW_KEY, "buckets")).alias("example")
    nodes = checkpoint_and_free_shuffles(
        hashed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), representative)
    )

    members = nodes.select("node", F.explode("example.buckets").alias("bucket"))
    pivot = F.min_by("node", F.xxhash64("bucket", "node")).alias("other")
    bucket_stats = members.groupBy("bucket").agg(pivot, F.count("*").alias("members"))
    # Checkpoint both sides so adaptive query execution can split joins on skewed buckets.
    pivots = checkpoint_and_free_shuffles(
        bucket_stats.filter(F.col("members") > 1).drop("members")
    )
    members = checkpoint_and_free_shuffles(members.join(pivots, "bucket"))
    # Shingle sets are larger than their texts, so only store them for texts that share a bucket.
    candidates = nodes.join(members, "node", "left_semi").select("node", "example.*")
    shingle_sets = checkpoint_and_free_shuffles(
        _compute_shingle_sets(
            keyed.join(candidates, ROW_KEY).dropDuplicates(ROW_KEY), hasher
        )
    )
    pairs = (
        members.select("node", "other")
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
    pairs = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_similar = (
        overlap / (F.size("shingles") + F.size("other_shingles") - overlap) >= threshold
    )
    roots = connected_components(pairs.filter(is_similar).select("node", "other"))

    tiles = tile_by_key(
        _select_pending_candidates(members, roots), "bucket", "node", tile_rows
    ).join(shingle_sets, "node")
    verify = partial(_verify_tiles, threshold=threshold)
    roots = connected_components(
        roots.union(map_groups(tiles, verify, roots.schema, tile_rows))
    )
    labeled = checkpoint_and_free_shuffles(
        _with_roots(nodes.select("node", "doc_id"), roots)
    )
    cluster_ids = checkpoint_and_free_shuffles(
        labeled.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    )
    clusters = labeled.drop("doc_id").join(cluster_ids, "root")
    return hashed.join(clusters, "node").select("doc_id", "class_id")


def _compute_lsh_buckets(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Replace each text with its LSH ``buckets`` and ``node``, a digest of its shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            shingle_sets = [
                hasher.shingle_set(text) for text in as_bytes(batch["text"])
            ]
            hashed = batch.drop_columns("text").append_column(
                "signature", hasher.signatures(shingle_sets)
            )
            yield hashed.append_column(
                "node", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
            )

    schema = "doc long, variant long, doc_id long, signature binary, node binary"
    hashed = docs.mapInArrow(hash_batches, schema)
    return hashed.withColumn("buckets", hasher.buckets("signature")).drop("signature")


def _compute_shingle_sets(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            shingle_sets = [
                hasher.shingle_set(text).view(np.int64)
                for text in as_bytes(batch["text"])
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    return docs.select("node", "text").mapInArrow(
        shingle_batches, "node binary, shingles array<long>"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _select_pending_candidates(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Select the members of buckets that span multiple clusters.

    Members outside their bucket's largest cluster are emitted a second time as probes.
    """
    labeled = _with_roots(members.drop("other"), roots)
    by_bucket = labeled.groupBy("bucket", "root").count().groupBy("bucket")
    largest = F.max_by("root", F.struct("count", "root")).alias("largest")
    mixed_buckets = by_bucket.agg(largest, F.count("*").alias("classes")).filter(
        F.col("classes") > 1
    )
    is_probe = F.col("root") != F.col("largest")
    probe_flags = F.when(is_probe, F.lit([False, True])).otherwise(F.lit([False]))
    pending = labeled.join(checkpoint_and_free_shuffles(mixed_buckets), "bucket")
    return checkpoint_and_free_shuffles(
        pending.select("bucket", "node", "root", F.explode(probe_flags).alias("probe"))
    )


def _verify_tiles(tiles: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield edges between clusters with similar texts, skipping pairs already in one cluster."""
    encoded_roots = tiles["root"].dictionary_encode()
    labels = encoded_roots.indices.to_numpy().copy()
    is_probe = tiles["probe"].to_numpy(zero_copy_only=False)
    sizes = tiles["shingles"].value_lengths().to_numpy()
    shingles = tiles["shingles"].flatten().dictionary_encode()
    codes = shingles.indices.to_numpy()
    offsets = sizes_to_offsets(sizes)
    in_probe = np.zeros(len(shingles.dictionary), np.uint8)
    for start, end in pairwise(find_run_offsets(tiles["group"].to_numpy())):
        members = start + np.flatnonzero(~is_probe[start:end])
        for probe in start + np.flatnonzero(is_probe[start:end]):
            others = members[labels[members] != labels[probe]]
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = 1
            hits = in_probe[codes[concat_ranges(offsets[others], sizes[others])]]
            in_probe[probe_codes] = 0
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            matches = others[
                overlap / (sizes[probe] + sizes[others] - overlap) >= threshold
            ]
            if len(matches):
                labels[np.isin(labels, labels[matches])] = labels[probe]
    edges = compute_spanning_edges(encoded_roots.indices.to_numpy(), labels)
    yield pa.record_batch(
        [encoded_roots.dictionary.take(ids) for ids in edges], ["node", "root"]
    )
