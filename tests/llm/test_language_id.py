"""Tests for the byte-level GRU and language identification."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.byte_gru import PAD, ByteGru
from panelcast.llm.corpus import read_table
from panelcast.llm.language_id import fit_language_model, identify_language
from tests.llm.corpora import documents, make_random_text, make_documents_df
from tests.panels import rows_of

# Alphabets of three synthetic test languages.
ALPHABETS = {"soft": "aeilmnou", "hard": "aekprstz", "greek": "αβγδεζηθ"}


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(classes=3, hidden=4, random=rng)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 1] = PAD
    _, gradients = network.gradients(symbols, labels)
    for name, weights in network.weights.items():
        direction = rng.normal(size=weights.shape) * (gradients[name] != 0)
        losses = []
        for sign in (1, -1):
            network.weights[name] = weights + sign * 1e-6 * direction
            losses.append(network.gradients(symbols, labels)[0])
        network.weights[name] = weights
        assert direction.any()
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradients[name] * direction).sum()
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = ByteGru(classes=2, hidden=4, random=np.random.default_rng(0))

    def predict_middle(*symbols: int) -> np.ndarray:
        return network.probabilities(np.array(symbols)[:, None])[:, 1, 0]

    assert predict_middle(1, 2, 3).sum() == pytest.approx(1)
    assert predict_middle(1, 2, 3, PAD, PAD) == pytest.approx(predict_middle(1, 2, 3))
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, make_random_text(seed, 30, alphabet), lang, None)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    invalid_rows = [
        (1, None, "soft", None),
        (2, "123", "digits", None),
        (3, "words", None, None),
    ]
    return fit_language_model(make_documents_df(spark, rows + invalid_rows), steps=60)


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    soft, hard, greek = (
        make_random_text(99, 300, alphabet) for alphabet in ALPHABETS.values()
    )
    texts = [soft, hard, "β", f"{soft} {greek}", None, "", "12 ?! 😀"]
    predictions_df = identify_language(documents(spark, texts), model)
    rows = rows_of(predictions_df, "doc_id", "lang_pred", "score", "lang_share")
    _, languages, scores, shares = zip(*rows)
    assert model.languages == sorted(ALPHABETS)
    assert languages == ("soft", "hard", "greek", "greek", "und", "und", "und")
    assert (
        min(scores[:2]) > 0.9
        and max(scores) <= 1
        and scores[4:] == shares[4:] == (0, 0, 0)
    )
    assert shares[3] == pytest.approx(
        len(greek.encode()) / len(texts[3].encode()), abs=0.02
    )


def test_training_handles_single_language_edge_case_rows_and_empty_input(
    unruly, nothing
):
    predictions_df = identify_language(unruly, fit_language_model(unruly))
    empty_model = fit_language_model(nothing)
    assert rows_of(predictions_df, "lang_pred", "score") == [
        *[("en", 1.0)] * 7,
        ("und", 0.0),
    ]
    assert (
        rows_of(identify_language(unruly, empty_model), "lang_pred") == [("und",)] * 8
    )
    assert identify_language(nothing, empty_model).isEmpty()


def test_query_accuracy_on_held_out_documents(spark, medium_chain):
    labels_df = read_table(spark, medium_chain, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, medium_chain).join(labels_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) >= 0.98
