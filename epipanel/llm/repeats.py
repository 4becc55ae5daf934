"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one text, and its *anchor* (minimizer) is the
minimum hash of its substrings of a fixed, shorter length. Equal windows have equal anchors, so the
corpus can be sharded by anchor without losing a match. Adjacent windows usually share an anchor and
are shuffled as one *segment*. Each task builds a suffix array for a block of segments and finds
duplicate windows from its LCP array. Hashes are only used for partitioning; matches are byte-exact.

Anchors that occur only once are skipped. Skewed anchors are salted across several shards. Each
shard emits one copy of every distinct window for another pass with longer, more selective anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import (
    as_bytes,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    split_batches,
)
from epipanel.llm.documents import ROW_KEY, with_row_key, text_bytes
from epipanel.llm.shuffles import map_groups, checkpoint_and_free_shuffles
from epipanel.llm.suffix_array import lcp_array, suffix_array

_WINDOWS_PER_CHUNK = 1 << 18
_WINDOWS_PER_SEGMENT = 512
# Use more salts than a skewed anchor strictly needs, so that hashing distributes its rows evenly.
_SALTS_PER_SHARD = 4
_HASH_BATCH_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15

_ANCHOR_SCHEMA = (
    "doc long, piece long, skip long, windows long, anchor long, occurrences long"
)
_MATCH_SCHEMA = "doc long, variant long, start long, end long, undecided binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_segments: int = 512
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries. Returns one row per input row
    with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, end-exclusive) and ``kept``
    (the remaining bytes, which may be cut mid-character). Null texts are treated as empty, null ids
    are preserved, and duplicate rows match each other. Other columns are ignored.

    ``shard_segments`` controls the size of the suffix arrays and does not affect the result.
    """
    if not 0 < min_bytes <= _WINDOWS_PER_CHUNK or shard_segments < 2 * _SALTS_PER_SHARD:
        raise ValueError(
            f"min_bytes is from 1 to {_WINDOWS_PER_CHUNK}, shard_segments at least 8"
        )
    texts = with_row_key(docs, "text").select(
        *ROW_KEY, "row.doc_id", text_bytes("row.text").alias("data")
    )
    chunks = _pieces(texts, min_bytes)
    slack = min_bytes * 3 // 4
    pass_results = []
    while not pass_results or not chunks.isEmpty():
        segments = _find_candidate_segments(chunks, min_bytes, slack, shard_segments)
        search = partial(_search_block, min_bytes=min_bytes)
        matches = checkpoint_and_free_shuffles(
            map_groups(segments, search, _MATCH_SCHEMA, shard_segments)
        )
        pass_results.append(matches.filter(F.isnull("undecided")))
        chunks = matches.select(
            *ROW_KEY, "start", F.col("undecided").alias("data")
        ).dropna()
        slack //= 8

    matches_by_doc = reduce(DataFrame.union, pass_results).groupBy(ROW_KEY)
    spans = matches_by_doc.agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(spans, ROW_KEY, "left")
    return texts_with_spans.select(
        F.col("doc_id").cast("long"), "data", "spans"
    ).mapInArrow(_remove_spans_from_batches, _RESULT_SCHEMA)


def _pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded length, with each window in exactly one."""
    last_window_start = F.length("data").cast("long") - min_bytes
    start = F.explode(
        F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_CHUNK))
    )
    data = F.substring(
        "data", F.col("start") + 1, F.lit(_WINDOWS_PER_CHUNK + min_bytes - 1)
    )
    exploded = texts.filter(last_window_start >= 0).withColumn("start", start)
    return exploded.select(*ROW_KEY, "start", data.alias("data"))


def _find_candidate_segments(
    chunks: DataFrame, min_bytes: int, slack: int, shard_segments: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their ``group`` partition key."""
    chunks = chunks.withColumn(
        "piece", F.xxhash64("variant", "start", F.length("data"))
    )
    locate = partial(_locate_segments, min_bytes=min_bytes, slack=slack)
    locations = checkpoint_and_free_shuffles(
        chunks.select("doc", "piece", "data").mapInArrow(locate, _ANCHOR_SCHEMA)
    )
    n_shards = F.when(
        F.count("*") > shard_segments,
        F.ceil(F.count("*") / shard_segments * _SALTS_PER_SHARD),
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), n_shards.otherwise(1).alias("shards")
    )
    # Checkpointing both sides lets adaptive query execution split the join on a skewed anchor.
    repeated_anchors = checkpoint_and_free_shuffles(
        anchor_counts.filter(F.col("occurrences") > 1).drop("occurrences")
    )
    salt = F.pmod(F.xxhash64("doc", "piece", "skip"), "shards")
    location = F.struct(
        "skip",
        "windows",
        F.xxhash64("anchor", salt).alias("group"),
        (F.col("shards") > 1).alias("salted"),
    )
    candidates_by_chunk = locations.join(repeated_anchors, "anchor").groupBy(
        "doc", "piece"
    )
    candidate_chunks = chunks.join(
        candidates_by_chunk.agg(F.collect_set(location).alias("places")),
        ["doc", "piece"],
    )
    return candidate_chunks.select(
        *ROW_KEY, "start", "data", F.inline("places")
    ).select(
        *ROW_KEY,
        "group",
        "salted",
        (F.col("start") + F.col("skip")).alias("start"),
        F.substring("data", F.col("skip") + 1, F.col("windows") + min_bytes - 1).alias(
            "data"
        ),
    )


def _locate_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sub_batches = split_batches([batch], "data", _HASH_BATCH_BYTES)
        yield pa.concat_batches(
            [
                _split_into_segments(sub_batch, min_bytes, slack)
                for sub_batch in sub_batches
            ]
        )


def _split_into_segments(
    chunks: pa.RecordBatch, min_bytes: int, slack: int
) -> pa.RecordBatch:
    """Group each chunk's windows into segments, using anchors of ``min_bytes - slack`` bytes."""
    data, offsets = flatten_bytes(chunks["data"])
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
    for step in _doubling_steps(min_bytes - slack):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(slack + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_ends = offsets[1:] - min_bytes + 1
    split_points = np.unique(
        np.concatenate([find_run_offsets(minimizers), offsets[:-1], window_ends])
    )
    rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    relative_starts = starts - offsets[rows]

    # In periodic text the same anchor recurs every few bytes, so merge these into one segment.
    run_offsets = find_run_offsets(
        rows, anchors, relative_starts // _WINDOWS_PER_SEGMENT
    )
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return pa.record_batch(
        {
            "doc": chunks["doc"].take(rows[first]),
            "piece": chunks["piece"].take(rows[first]),
            "skip": relative_starts[first],
            "windows": ends[last] - starts[first],
            "anchor": anchors[first],
            "occurrences": np.diff(run_offsets),
        }
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a rolling aggregate over ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _search_block(segments: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a block of segments, then any bytes that need another pass."""
    encoded = segments["data"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    n_windows = np.diff(offsets) - min_bytes + 1
    # Sort identical segments once, weighted by count. Windows that overrun a segment get weight 0.
    weights = np.zeros(len(data), np.int32)
    weights[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        np.bincount(segment_ids), n_windows
    )

    suffixes = suffix_array(data)
    window_ids = np.cumsum(lcp_array(data, suffixes) < min_bytes)
    is_full_window = weights[suffixes] > 0
    suffixes = suffixes[is_full_window]
    run_offsets = find_run_offsets(window_ids[is_full_window])
    is_duplicate = np.repeat(
        np.add.reduceat(weights[suffixes], run_offsets[:-1]) > 1, np.diff(run_offsets)
    )

    def build_match_batch(
        window_starts: np.ndarray, rows: np.ndarray, with_bytes: bool
    ) -> pa.RecordBatch:
        starts, ends = _windows_to_spans(np.sort(window_starts), offsets, min_bytes)
        span_offsets = np.searchsorted(starts, offsets)
        span_counts = np.diff(span_offsets)[segment_ids[rows]]
        span_indices, rows = concat_ranges(
            span_offsets[segment_ids[rows]], span_counts
        ), np.repeat(rows, span_counts)
        starts, ends = starts[span_indices], ends[span_indices]
        shift = segments["start"].to_numpy()[rows] - offsets[segment_ids[rows]]
        content = pa.nulls(len(rows), pa.binary())
        if with_bytes:
            span_bytes = [
                data[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ]
            content = pa.array(span_bytes, pa.binary())
        keys = {name: segments[name].take(rows) for name in ROW_KEY}
        spans = {"start": starts + shift, "end": ends + shift, "undecided": content}
        return pa.record_batch(keys | spans)

    yield build_match_batch(
        suffixes[is_duplicate], np.arange(len(segments)), with_bytes=False
    )
    if len(salted_rows := np.flatnonzero(segments["salted"])):
        distinct_rows = salted_rows[
            np.unique(segment_ids[salted_rows], return_index=True)[1]
        ]
        yield build_match_batch(
            suffixes[run_offsets[:-1]], distinct_rows, with_bytes=True
        )


def _windows_to_spans(
    starts: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of consecutive windows within a segment."""
    runs = find_run_offsets(
        starts - np.arange(len(starts)), np.searchsorted(offsets, starts, "right")
    )
    return starts[runs[:-1]], starts[runs[1:] - 1] + min_bytes


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", 1 << 22):
        texts = as_bytes(batch["data"])
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPAN_LIST_TYPE),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
