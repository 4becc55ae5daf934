"""Pack tokenized documents into as few fixed-capacity training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import concat_ranges, split_batches
from epipanel.llm.packing_plan import Placement, plan_sequences
from epipanel.llm.shuffles import checkpoint_and_free_shuffles, with_positions
from epipanel.llm.tokenizing import WordEncoder, ids_to_binary
from epipanel.session import create_small_dataframe

_BATCH_BYTES = 1 << 21
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = ", ".join(f"{name} long" for name in Placement._fields)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per chunk, with ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32 token IDs). Null text is treated as
    empty and yields a single one-token chunk. Each row is a separate document, regardless of its
    ID. Other columns are ignored.
    """
    encoder = WordEncoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"]).text_ids()
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            chunk_idx = concat_ranges(0, counts)
            chunk_offsets = np.append(offsets[row_idx] + chunk_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": ids_to_binary(ids, chunk_offsets).cast(pa.binary()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    num_groups: int = 256,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Lengths above ``small_fraction`` of ``capacity`` are rounded up within ``num_groups`` groups;
    more groups waste less space but take longer to plan. Only the length histogram is collected,
    and only the resulting plan is broadcast. Chunks of equal length are placed in ``doc_id`` and
    ``piece`` order, and duplicate rows are placed separately. All other columns are passed through,
    so drop ``ids`` first if it is not needed.
    """
    row_struct = F.struct(chunks.drop("sequence_id", "offset")["*"]).alias("row")
    checkpointed = checkpoint_and_free_shuffles(
        chunks.select("length", "doc_id", "piece", row_struct)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = plan_sequences(histogram, capacity, num_groups, small_fraction)
    plan = F.broadcast(
        create_small_dataframe(chunks.sparkSession, placements, _PLACEMENT_SCHEMA)
    )

    numbered = with_positions(checkpointed, [F.desc("length"), "doc_id", "piece"])
    run_index = F.col("position") - F.col("first_position")
    placed = numbered.join(plan, "length").filter(
        (run_index >= 0) & (run_index < F.col("pieces"))
    )
    sequence_id = F.col("first_sequence") + F.floor(run_index / F.col("per_sequence"))
    offset = F.col("first_offset") + run_index % F.col("per_sequence") * F.col("length")
    return placed.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048
) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's ``ids`` with checksum ``ids_crc32``."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
