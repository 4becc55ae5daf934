"""Tests for the network's gradients and for language identification on unseen texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import queries
from epipanel.llm.byte_network import ByteNetwork
from epipanel.llm.language import train_identifier
from epipanel.sources.inputs import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

# Imbalanced classes: the first language has 100 times as many documents as the last.
LABELS = ["north"] * 300 + ["south"] * 30 + ["east"] * 30 + ["west"] * 3
LABELLED_ROWS = [
    (n, generate_text(n, 60, language), language) for n, language in enumerate(LABELS)
]
LABELLED_ROWS += [(None, text, "north") for text in EDGE_CASE_TEXTS] + [
    (1, "123", "digits"),
    (2, "abc", None),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        with_conflicting_columns(documents(spark, LABELLED_ROWS)),
        sample_docs=200,
        steps=150,
    )


def predict_languages(spark, identifier, texts):
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text")
    )
    return [tuple(row[1]) for row in sorted(predictions.collect())]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng, widths=(1, 3), filters_per_width=2, embedding_size=2)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 6, (5, 9))
    classes = rng.integers(0, 3, 5)

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        probabilities = network.probabilities(windows)[np.arange(5), classes]
        network.weights[name] -= delta
        return -np.log(probabilities).mean()

    for name, gradient in network.gradients(windows, classes).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        delta *= network.support if name == "filters" else 1
        central_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        ), name


def test_unseen_texts_are_identified(spark, identifier):
    languages = list(SYLLABLES) * 25
    predictions = predict_languages(
        spark,
        identifier,
        [generate_text(-n, 12, lang) for n, lang in enumerate(languages)],
    )
    assert identifier.languages == tuple(sorted(SYLLABLES))
    assert [lang for lang, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_prediction_reflects_entire_long_text(spark, identifier):
    text = f"{generate_text(1, 60_000, 'north')} {generate_text(2, 150_000, 'east')}"
    ((lang, score),) = predict_languages(spark, identifier, [text])
    assert lang == "east" and 0.65 < score < 0.85


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = predict_languages(
        spark, identifier, [None, "", " \n", "12 + 34", "😀 €", "x", "語"]
    )
    assert predictions[:5] == [("und", 0.0)] * 5
    assert all(lang in SYLLABLES for lang, _ in predictions[5:])


def test_filter_drops_rejected_rows_and_preserves_accepted_rows(spark, identifier):
    mixed_text = " ".join(
        generate_text(0, 300, lang)[:1000] for lang in ("north", "south", "east")
    )
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40, "west")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, mixed_text), (4, "42"), (5, None)])
    )
    accepted = identifier.accepted(docs)
    assert accepted.dtypes == docs.dtypes
    assert_rows(accepted, rows, "doc_id", "text")
    assert_rows(identifier.accepted(docs, languages=["west"]), [(None,)], "doc_id")


def test_training_is_deterministic(spark, identifier):
    retrained = train_identifier(
        documents(spark, LABELLED_ROWS[::-1]), sample_docs=200, steps=150
    )
    np.testing.assert_equal(retrained.network.weights, identifier.network.weights)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), (LABELLED_ROWS[:1], ("north", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    identifier = train_identifier(documents(spark, rows))
    assert predict_languages(spark, identifier, ["word"]) == [expected]
    assert predict_languages(spark, identifier, []) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents")
    predictions = queries.predicted_languages(spark, sample_dir)
    held_out = predictions.filter("held_out").join(labels, "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    count, accuracy = held_out.agg(F.count("*"), F.avg(is_correct)).first()
    assert count > 200 and accuracy > 0.97
