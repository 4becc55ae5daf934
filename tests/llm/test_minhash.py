"""Tests for MinHash Jaccard estimates and near-duplicate clustering against brute force."""

import numpy as np
import pytest

from epipanel.llm.minhash import MinHasher, cluster_near_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    shingles,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows

ORIGINAL_TEXT = generate_text("original", 200)


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def test_signatures_estimate_jaccard_similarity(spark):
    pairs = [
        (ORIGINAL_TEXT, replace_random_words(ORIGINAL_TEXT, n, n)) for n in range(1, 60)
    ]
    pairs += [
        (None, ""),
        (" ", "\n"),
        ("A b", "a\tB"),
        ("a", ""),
        (ORIGINAL_TEXT, generate_text(1, 200)),
    ]
    rows = [
        (jaccard(*(set(shingles(text, 5)) for text in pair)), *pair) for pair in pairs
    ]
    df = spark.createDataFrame(rows, "exact double, a string, b string")
    hasher = MinHasher()
    signatures_df = hasher.fingerprint(
        with_conflicting_columns(df.coalesce(2)), "a", "b"
    )
    exact, estimated = np.array(
        signatures_df.select("exact", hasher.likeness("a", "b")).collect()
    ).T
    assert np.all(
        np.abs(estimated - exact) <= 4 * np.sqrt(exact * (1 - exact) / hasher.values)
    )
    assert abs(np.mean(estimated - exact)) < 0.02


def test_long_text_signature_is_elementwise_min_of_part_signatures():
    hasher = MinHasher()
    hashes = hasher.shingle_set(generate_text("long", 100_000).encode())
    shingle_sets = [hashes[:5], hashes, hashes[:40_000], hashes[40_000:]]
    _, full_sig, *part_sigs = (
        np.frombuffer(s, ">u4") for s in hasher.signatures(shingle_sets).to_pylist()
    )
    assert full_sig.tolist() == np.minimum(*part_sigs).tolist()


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(bands=8, band_values=1)])
def test_clusters_match_brute_force(spark, as_if_huge, hasher):
    # Variants of one text collide in the same LSH buckets, but most only match their paired variant.
    variants = [replace_random_words(ORIGINAL_TEXT, n, 4 + n % 3) for n in range(30)]
    texts = [
        *variants,
        *(replace_random_words(text, -n, 2) for n, text in enumerate(variants, 100)),
    ]
    texts += [generate_text("copied", 50)] * 40 + [
        generate_text(n, 60) for n in range(20)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(ORIGINAL_TEXT)]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [set(shingles(text, 5)) for _, text in rows]
    cluster_ids = reference_connected_components(
        ids, shingle_sets, lambda a, b: jaccard(a, b) >= 0.8
    )
    assert 5 < len(set(cluster_ids[:60])) < 30
    result = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), 0.8, hasher, tile_rows=8
    )
    assert_rows(result, zip(ids, cluster_ids, strict=True))


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert MinHasher().fingerprint(documents(spark, []), "text").collect() == []
