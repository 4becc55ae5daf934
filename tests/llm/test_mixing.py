"""Tests for source mixing with capped targets and exponentially tilted sampling rates."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import queries
from epipanel.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
    compute_source_targets,
)
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import physical_plan, collect_row_counts


def make_rows_with_sizes(sizes_by_source):
    sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (n, "w " * int(size), None, source) for n, (source, size) in enumerate(sizes)
    ]


@settings(max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 9))), st.floats(0, 3))
def test_targets_match_iterative_redistribution(sources, budget):
    sizes, weights = (
        {n: pair[field] for n, pair in enumerate(sources)} for field in (0, 1)
    )
    expected, excess = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    weighted = [source for source in sizes if weights[source]]
    while excess > 1e-9 and (
        uncapped := [s for s in weighted if expected[s] < 2 * sizes[s]]
    ):
        shares = {
            s: expected[s] + excess * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        expected |= {s: min(share, 2 * sizes[s]) for s, share in shares.items()}
        excess = sum(share - expected[s] for s, share in shares.items())
    assert compute_source_targets(sizes, weights, budget, 2) == pytest.approx(
        expected, abs=1e-6
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "😀", "￮", "", "b"]
    docs = documents(
        spark, [(n, "x", None, source) for n, source in enumerate(sources)]
    )
    assert assign_cyclic_weights(docs, [5, 2, 1]) == {
        "": 5,
        "B": 2,
        "b": 1,
        "￮": 5,
        "😀": 2,
        None: 1,
    }


def test_sample_meets_source_targets_within_tolerance(spark, sample_dir):
    plan = queries.balanced_mixture(spark, sample_dir).toPandas()
    source_totals = plan.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.02)
    assert (plan.source_size == plan.source.map(source_totals["size"])).all()
    assert plan.copies.between(
        np.floor(plan.rate), np.ceil(plan.rate).clip(upper=2)
    ).all()


def test_tilted_rates_reduce_length_drift(spark):
    rng = np.random.default_rng(0)
    rows = make_rows_with_sizes(
        {"short": rng.integers(1, 60, 400), "long": rng.integers(20, 400, 60)}
    )
    plan = plan_mixture(documents(spark, rows), {"short": 1, "long": 4}).toPandas()
    plan = plan.assign(words=plan.rate * plan["size"], length=np.log(plan["size"]))
    tilts = []
    for _, source_plan in plan.groupby("source"):
        assert source_plan.words.sum() == pytest.approx(
            source_plan.target.iloc[0], rel=1e-6
        )
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max() / 2
        )
        uncapped = source_plan[source_plan.rate < 2]
        coefficients = np.polyfit(uncapped.length, np.log(uncapped.rate), 1)
        assert np.allclose(
            np.polyval(coefficients, uncapped.length), np.log(uncapped.rate)
        )
        tilts.append(coefficients[0])
    assert tilts[0] == pytest.approx(tilts[1]) and tilts[0] < 0
    untilted_words = plan["size"] * plan.target / plan.source_size
    means = [
        np.average(plan.length, weights=words)
        for words in (plan["size"], plan.words, untilted_words)
    ]
    assert means == sorted(means)


@pytest.mark.parametrize("budget", [0.0, 0.001, 1.0, 1.9999, 2.5])
def test_rates_converge_for_extreme_size_distributions(spark, budget):
    rows = make_rows_with_sizes(
        {
            "tiny": [1] * 50,
            "one": [200_000],
            "wide": [1, 10, 1000, 50_000],
            None: [0, 3],
        }
    )
    weights = {"tiny": 9, "one": 1, "wide": 2, None: 1}
    plan = plan_mixture(documents(spark, rows), weights, budget).toPandas()
    for _, source_plan in plan.groupby("source", dropna=False):
        target = source_plan.target.iloc[0]
        assert (source_plan.rate * source_plan["size"]).sum() == pytest.approx(
            target, rel=1e-6
        )
        assert abs(source_plan.taken.sum() - target) <= source_plan["size"].max() / 2


def test_mixture_matches_plan_regardless_of_partitioning(spark, as_if_huge):
    rows = make_rows_with_sizes(
        {"a": range(60), "b": range(30), "unweighted": [5]}
    ) + make_edge_case_rows("some words")
    docs = with_conflicting_columns(documents(spark, rows))
    weights = {"a": 3, "b": 1, None: 2, "absent": 1}
    plan = plan_mixture(docs, weights, 1.2)
    assert collect_row_counts(plan) == collect_row_counts(
        plan_mixture(docs.repartition(5), weights, 1.2)
    )
    plan_rows = plan.collect()
    assert len(plan_rows) == len(rows)
    assert not any(
        row.copies for row in plan_rows if row.source == "unweighted" or not row.size
    )
    mixed_df = mix_sources(docs, weights, 1.2)
    assert mixed_df.dtypes == docs.dtypes
    assert not re.search("Python|Pandas|Arrow|Exchange hash", physical_plan(mixed_df))
    expected_counts = Counter(
        (row.doc_id, "extra size") for row in plan_rows for _ in range(row.copies)
    )
    assert collect_row_counts(mixed_df, "doc_id", "size") == expected_counts


def test_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mixture(docs, assign_cyclic_weights(docs, [1])).collect() == []
