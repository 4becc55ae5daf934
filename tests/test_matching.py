"""Test that similarity joins match a brute-force comparison of all pairs."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from epipanel.operators import neighbours
from epipanel.operators.components import connected_components
from epipanel.operators.edit_distance import find_fuzzy_matches, find_candidate_pairs
from epipanel.quality import names
from epipanel.quality.queries import unmatched_name_suggestions
from epipanel.session import create_small_dataframe
from tests.support import assert_rows, run_sql, table


def edit_distance(a, b):
    """Return the Levenshtein distance if it is at most 2, otherwise some value greater than 2."""
    if abs(len(a) - len(b)) > 2:
        return 3
    row = {j: j for j in range(3)}
    for i, char in enumerate(a, 1):
        prev_row, row = row, {0: i}
        for j in range(max(1, i - 2), min(len(b), i + 2) + 1):
            substitution_cost = prev_row.get(j - 1, 3) + (char != b[j - 1])
            row[j] = min(
                prev_row.get(j, 3) + 1, row.get(j - 1, 3) + 1, substitution_cost
            )
    return row[len(b)]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = text[:pos] + rng.choice(["", "a", "𝔘"]) + text[pos + rng.randrange(2) :]
    return text


def test_fuzzy_matches_equal_brute_force_for_short_and_long_strings(spark):
    rng = random.Random(1)
    lengths = [0, 1, 2, 5, 12, *range(157, 165), 400, 5000]
    base_texts = ["".join(rng.choices("ab𝔘é ", k=length)) for length in lengths]
    sides = [
        {add_typos(rng, base) for base in base_texts for _ in range(5)}
        for _ in range(2)
    ]
    distances = ((a, b, edit_distance(a, b)) for a in sides[0] for b in sides[1])
    dfs = (
        create_small_dataframe(spark, [(text,) for text in texts], "x string")
        for texts in sides
    )
    assert_rows(find_fuzzy_matches(*dfs), [pair for pair in distances if pair[2] <= 2])


def make_similar_name_frames(spark, rng, count, template, alphabet, length):
    random_parts = ("".join(rng.choices(alphabet, k=length)) for _ in range(count))
    candidates = {template.format(part) for part in random_parts}
    sides = [{add_typos(rng, name) for name in sorted(candidates)}, candidates]
    return [create_small_dataframe(spark, zip(texts), "x string") for texts in sides]


@pytest.mark.parametrize("template", ["{}", "Region " * 30 + "{} (all ages)"])
def test_splitting_skewed_join_keys_preserves_all_matches(spark, template):
    dfs = make_similar_name_frames(spark, random.Random(3), 120, template, "ab𝔘", 6)
    all_pairs_df = dfs[0].toDF("a").crossJoin(dfs[1].toDF("b"))
    expected = all_pairs_df.selectExpr("a", "b", "levenshtein(a, b) AS d").where(
        "d <= 2"
    )
    assert_rows(find_fuzzy_matches(*dfs), expected.collect())


def test_candidate_pairs_scale_near_linearly_for_names_with_common_prefix(spark):
    def count_candidate_pairs(num_names):
        template = "The Reporting District of " * 7 + "{}"
        dfs = make_similar_name_frames(
            spark, random.Random(4), num_names, template, "abcdefghijklmnop", 12
        )
        return find_candidate_pairs(*dfs).count()

    small_count = count_candidate_pairs(500)
    large_count = count_candidate_pairs(1000)
    assert large_count < 2.6 * small_count and large_count < 30_000


def test_name_suggestions_match_brute_force(spark, data_dir):
    def count_by_location(name):
        result = run_sql(
            data_dir, f"SELECT location FROM {name} WHERE location IS NOT NULL"
        )
        return Counter(result["location"].to_pylist())

    def normalize(name):
        return unicodedata.normalize("NFC", name).strip(" ").lower()

    known = count_by_location("indicators")
    expected = []
    for name, row_count in count_by_location("vaccinations").items():
        if name not in known:
            ranked = (
                (edit_distance(normalize(name), normalize(k)), -n, k)
                for k, n in known.items()
            )
            distance, _, best = min(ranked)
            expected.append(
                (
                    name,
                    row_count,
                    *((best, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_rows(unmatched_name_suggestions(spark, data_dir), expected)


def test_name_suggestions_break_ties_by_row_count_then_name(spark):
    indicators = table(
        spark, "indicators", "location", zip(["Bree", "Cree", "Cree", "Ab", "Aa"])
    )
    vaccinations = table(
        spark, "vaccinations", "location", zip(["Dree", "Ax", " BREE ", "Bree"])
    )
    expected = [("Dree", 1, "Cree", 1), ("Ax", 1, "Aa", 1), (" BREE ", 1, "Bree", 0)]
    assert_rows(names.unmatched_name_suggestions(vaccinations, indicators), expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark, either_size):
    nodes = random.Random(2).sample(range(10_000), 420)
    path = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (n, min(group))
        for group in (path, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert_rows(
        connected_components(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


def search(spark, vectors):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"{n:05d}", vector.tolist()) for n, vector in enumerate(vectors)]
    result = neighbours.nearest_neighbours(
        create_small_dataframe(spark, rows, "id string, v array<double>"), 5
    )
    return vectors, result.orderBy("id", "place").toPandas().astype(
        {"id": int, "neighbour": int}
    )


def test_nearest_neighbours_have_high_recall_on_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 64)
    vectors, result = search(spark, np.random.default_rng(3).normal(size=(1500, 12)))
    similarity = vectors @ vectors.T - 9 * np.eye(len(vectors))
    assert result["place"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    np.testing.assert_allclose(
        result["similarity"], similarity[result["id"], result["neighbour"]]
    )
    fifth_best = np.sort(similarity, axis=1)[:, -5]
    assert np.mean(result["similarity"] >= fifth_best[result["id"]] - 1e-9) > 0.95


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    others = np.random.default_rng(4).random((200, 4))
    _, result = search(spark, np.vstack([np.tile([1.0, 0, 0, 0], (3000, 1)), others]))
    assert result[result["id"] == 2]["neighbour"].tolist() == [0, 1, 3, 4, 5]
    assert result[result["id"] == 2999]["neighbour"].tolist() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("size", [1, 2, 4, 7])
def test_small_inputs_return_all_available_neighbours_up_to_k(spark, size):
    _, result = search(spark, np.eye(size))
    assert len(result) == size * min(size - 1, 5)
    assert not (result["id"] == result["neighbour"]).any()
