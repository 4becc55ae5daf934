"""Tests for suffix arrays and exact substring deduplication against brute force."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.repeats import remove_duplicate_substrings
from epipanel.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import inject_transient_failure

PERIODS = st.sampled_from([b"\0", b"a", b"ab", b"cba", b"\xff"])
RUNS = st.lists(st.tuples(PERIODS, st.integers(1, 20)))
BLOCKS = st.binary() | RUNS.map(
    lambda runs: b"".join(pattern * count for pattern, count in runs)
)


@settings(max_examples=500)
@given(BLOCKS.filter(len), st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_brute_force(block, n_copies):
    text = block * n_copies
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_order)
    ]
    assert lcp_array(data, suffix_order).tolist() == [0, *expected_lcp]


def reference_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if substring_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_reference(docs, rows, min_bytes, **options):
    result = remove_duplicate_substrings(docs, min_bytes, **options).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )
    assert Counter(actual) == Counter(reference_remove_repeats(rows, min_bytes))


def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark):
    passage = generate_text(0, 120, "east")
    threshold_text = generate_text(1, 120)[:400]
    split_text = generate_text(2, 120)[:600]
    texts = [
        f"{generate_text(3, 90)} {passage} {generate_text(4, 90)}",
        f"{passage}|{generate_text(5, 90)}|{passage}",
        *(f"{delimiter}{threshold_text}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{generate_text(6, 120)[:399]}{delimiter}" for delimiter in "12"),
        # The two halves are in adjacent rows, but a match must not span document boundaries.
        *(split_text[:300], split_text[300:], split_text),
        *("a" * 400, "b" * 401, "cd" * 3000, "é" * 201),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(passage)]
    assert_matches_reference(
        inject_transient_failure(
            with_conflicting_columns(documents(spark, rows)).drop("a.b")
        ),
        rows,
        400,
    )


def test_skewed_anchors_are_sharded_without_losing_matches(spark, as_if_huge):
    # Each context occurs twice, so its duplicate is found only if the two shards are reconciled.
    shared_text = generate_text("common", 40)
    texts = [
        f"{generate_text(n // 2, 70)} {shared_text} {generate_text(-(n % 45), 70)}"
        for n in range(90)
    ]
    rows = list(enumerate(texts + [generate_text("copied", 100)] * 45))
    assert_matches_reference(documents(spark, rows), rows, 400, shard_segments=8)


@pytest.mark.parametrize("size", [1, 12])
def test_short_strings_over_binary_alphabet_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)] + [
        (60, "c")
    ]
    assert_matches_reference(documents(spark, rows), rows, size, shard_segments=64)


def test_finds_duplicates_across_chunk_boundaries_in_long_text(spark):
    text = generate_text("long", 50_000)
    rows = [(1, text), (2, text[(1 << 18) - 30 : (1 << 18) + 30]), (3, text[-50:])]
    assert_matches_reference(with_conflicting_columns(documents(spark, rows)), rows, 50)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
