"""Tests for the byte-level language ID model: gradients, full-text inference and accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm.jobs import document_languages
from shelfscope.llm.language_id import (
    WINDOW_BYTES,
    ByteNetwork,
    identify_language,
    train_language_model,
)
from shelfscope.llm.texts import TextBatch
from shelfscope.sources.small import create_local_dataframe
from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    make_prose,
    read_rows,
    with_dummy_columns,
)

LABELLED_DOCS = [
    (n, make_prose(n, 40, lang), lang)
    for n, lang in enumerate([*SYLLABLES, "north"] * 50)
]


def make_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def network(spark):
    edge_case_rows = [
        (None, "kako", "north"),
        (900, None, "void"),
        (901, "12", "digits"),
        (902, "x", None),
    ]
    docs = with_dummy_columns(
        make_labelled_df(spark, LABELLED_DOCS + edge_case_rows),
        "lot",
        "rate",
        "window",
        "count",
    )
    return train_language_model(docs, steps=100)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(np.float64) for name, array in network.weights.items()
    }
    float64_network = ByteNetwork(network.languages, weights)
    batch = rng.integers(0, 256, (WINDOW_BYTES, 6)), rng.integers(0, 3, 6)
    loss, gradients = float64_network.gradients(*batch)
    for name, array in weights.items():
        perturbation = 1e-8 * rng.normal(size=array.shape) * (array != 0)
        array += perturbation
        loss_delta = float64_network.gradients(*batch)[0] - loss
        array -= perturbation
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, network):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 … ☃": "und",
        "ЖАШО": "east",
        "vélimé": "south",
        make_prose(1, 2_000, "north") + " " + make_prose(2, 300_000, "south"): "south",
    }
    docs = with_dummy_columns(
        make_documents_df(spark, [*expected, (None, "vélimé")]), "score", "lang_pred"
    )
    rows = identify_language(docs, network).collect()
    assert network.languages == ("east", "north", "south") and len(rows) == 7
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_predictions_are_independent_of_batching(network):
    texts = [make_prose(n, n, lang) for n, lang in enumerate([*SYLLABLES] * 15)]
    batched = network.probabilities(TextBatch.from_arrow(pa.array(texts)))
    unbatched = [
        network.probabilities(TextBatch.from_arrow(pa.array([text])))[0]
        for text in texts
    ]
    assert batched == pytest.approx(np.array(unbatched), abs=1e-5)


def test_training_is_independent_of_partitioning(spark):
    first, second = (
        train_language_model(
            make_labelled_df(spark, LABELLED_DOCS).repartition(num_partitions),
            sample_windows=30,
            steps=5,
        )
        for num_partitions in (1, 5)
    )
    assert all(
        (first.weights[name] == second.weights[name]).all() for name in first.weights
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), (LABELLED_DOCS[:1], ("north", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    network = train_language_model(make_labelled_df(spark, rows))
    assert (
        identify_language(make_documents_df(spark, ["abc"]), network).first()[2:]
        == expected
    )
    assert identify_language(make_documents_df(spark, []), network).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) > 0.97
