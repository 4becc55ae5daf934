"""Tests for SimHash near-duplicate grouping against all-pairs fingerprint comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.shingles import shingle_hashes
from epipanel.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_simhash,
    generate_text,
    replace_random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows

ORIGINAL_TEXT = generate_text("original", 300)
ROWS = [
    *((n, replace_random_words(ORIGINAL_TEXT, n, 1 + n % 5)) for n in range(60)),
    *((100 + n, generate_text("copied", 50)) for n in range(60)),
    *((200 + n, generate_text(n, 80)) for n in range(40)),
    *make_edge_case_rows(ORIGINAL_TEXT),
]
TEXTS = st.text("aAbÉé \t\n\x0b\x1c\x85 ", max_size=40)


def within(max_hamming_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_hamming_distance


@settings(max_examples=200)
@given(TEXTS)
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 9))
def test_shingle_hashes_are_independent_of_chunk_size(text, chunk_size):
    unchunked, chunked = (
        list(shingle_hashes(text.encode(), 3, size)) for size in (1000, chunk_size)
    )
    assert [h for chunk in chunked for h in chunk] == [
        h for chunk in unchunked for h in chunk
    ]


@pytest.mark.parametrize(
    ("bits", "tile_rows"), [(3, 2048), (3, 4), (1, 2048), (4, 2048)]
)
def test_anchor_blocking_preserves_connected_components(spark, bits, tile_rows):
    rng, fingerprints = random.Random(bits), set()
    for _ in range(120):
        # Half of these random walks start with the same low 32 bits, which skews the anchor keys.
        value = rng.getrandbits(32) << 32 | rng.choice([7, rng.getrandbits(32)])
        for _ in range(4):
            fingerprints.add(int(np.uint64(value).view(np.int64)))
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([bits, bits + 1]))
            )
    fingerprints = sorted(fingerprints)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = {
        frozenset(edge)
        for edge in find_near_duplicate_edges(df, bits, tile_rows).collect()
    }
    actual = reference_connected_components(
        fingerprints, fingerprints, lambda a, b: frozenset([a, b]) in edges
    )
    assert actual == reference_connected_components(
        fingerprints, fingerprints, within(bits)
    )


def test_groups_match_brute_force(spark, as_if_huge):
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    group_ids = reference_connected_components(ids, fingerprints, within(3))
    assert 1 < len(set(group_ids[:60])) < 50
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    result = near_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS)), tile_rows=4
    )
    assert_rows(result, zip(ids, signed_fingerprints, group_ids, strict=True))


def test_deduplication_keeps_one_full_row_per_group(spark):
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    group_ids = reference_connected_components(ids, fingerprints, within(3))
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = {
        row for row, group_id in zip(ROWS, group_ids, strict=True) if row[0] == group_id
    }
    assert_rows(
        deduplicated_df,
        [(*row, "extra row") for row in representatives],
        "doc_id",
        "text",
        "row",
    )


def test_long_text_is_not_truncated_before_hashing():
    prefix = generate_text("start", 60_000)
    assert simhash(f"{prefix} {'the end is near ' * 60_000}".encode()) != simhash(
        prefix.encode()
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
