"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epipanel.llm import queries
from epipanel.llm.configurations import solve_configuration_lp
from epipanel.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_manifest,
)
from epipanel.llm.packing_plan import plan_sequences
from epipanel.llm.recipe import VOCABULARY_FILE
from epipanel.llm.tokenizing import resolve_tokenizer_path
from epipanel.session import create_small_dataframe
from epipanel.sources.inputs import read_table
from tests.llm.corpus import (
    assert_contiguous_packing,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_planned_sequences(histogram, capacity, n_groups, small_share=0.25):
    chunks = {
        run.first_position
        + i: SimpleNamespace(
            length=run.length,
            sequence_id=run.first_sequence + i // run.per_sequence,
            offset=run.first_offset + i % run.per_sequence * run.length,
        )
        for run in plan_sequences(histogram, capacity, n_groups, small_share)
        for i in range(run.pieces)
    }
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    assert [chunks[position].length for position in range(len(chunks))] == lengths
    return assert_contiguous_packing(chunks.values(), capacity)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def test_configuration_lp_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    configurations, bin_counts = solve_configuration_lp(sizes, demands, 100)
    assert bin_counts.sum() == pytest.approx(452.25)
    assert (configurations @ sizes <= 100).all() and np.allclose(
        bin_counts @ configurations, demands
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 40)),
    st.integers(1, 20),
    st.floats(0, 1),
)
def test_plan_places_each_chunk_exactly_once(histogram, n_groups, small_share):
    count_planned_sequences(histogram, 64, n_groups, small_share)


def test_configuration_lp_outperforms_best_fit_decreasing():
    # These chunks fill exactly 900 sequences, while best-fit decreasing needs 1,100.
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_planned_sequences(histogram, 1000, 5, small_share=0.2) == 900
    assert count_planned_sequences(histogram, 1000, 5, small_share=1) == 1100


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(10**7, 10**8, 512)
    histogram = dict(enumerate(counts.tolist(), 1))
    plan, ungrouped_plan = (
        plan_sequences(histogram, 512, 128, share) for share in (0.25, 1)
    )
    assert len(plan) < 3000 and sum(run.pieces for run in plan) == counts.sum()

    def count_sequences(runs):
        return max(run.first_sequence + run.pieces // run.per_sequence for run in runs)

    # Rounding adds at most one sequence per chunk in a single group.
    assert (
        count_sequences(plan)
        <= count_sequences(ungrouped_plan) + counts[128:].sum() / 128
    )


def test_sequences_preserve_token_ids_for_edge_case_rows(spark, as_if_huge):
    rows = (
        [(n, "a " * n) for n in range(70)]
        + [(100, generate_text(0, 40_000))]
        + make_edge_case_rows("some text")
    )
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, resolve_tokenizer_path(VOCABULARY_FILE), 32), 32
    )
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 32)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = (
        (
            *chunk[:4],
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in chunks
    )
    assert Counter(actual) == Counter(expected_pieces(rows, 32))


def test_sample_packing_is_near_optimal(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert (
        assert_contiguous_packing(chunks, 2048)
        < 1.01 * sum(chunk.length for chunk in chunks) / 2048
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks = create_small_dataframe(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks, capacity=8)


def test_empty_input(spark):
    assert (
        build_packing_manifest(
            documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE)
        ).collect()
        == []
    )
