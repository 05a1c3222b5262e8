"""Tests for the abuse grammar and toxicity scoring. All insults and threats are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import abuse_grammar as grammar
from panelcast.llm import queries
from panelcast.llm.corpus import read_table
from panelcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from panelcast.workspace import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text
from tests.panels import rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"
STAGES = [
    build_stage()
    for build_stage in (
        grammar.reported_speech,
        grammar.negation,
        grammar.threat,
        grammar.insult,
        grammar.target,
    )
]
COMPOSED_GRAMMAR = grammar.build_abuse_grammar()


@given(st.lists(st.sampled_from(grammar.SYMBOLS[:-1]), max_size=25))
def test_composed_transducer_matches_sequential_stages(symbols):
    outputs = list(symbols)
    weights = [1.0] * len(symbols)
    final_weight = 1.0
    for stage in STAGES:
        state = 0
        for pos, symbol in enumerate(outputs):
            state, outputs[pos], weight = stage.arcs[state][symbol]
            weights[pos] *= weight
        final_weight *= stage.finals[state]
    attack_weight = sum(
        weight for symbol, weight in zip(outputs, weights) if symbol == grammar.ATTACK
    )
    assert COMPOSED_GRAMMAR.score(symbols, [1.0] * len(symbols)) == pytest.approx(
        final_weight * attack_weight
    )


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("You aren't an idiot.", False),
        ("You are not kind but an idiot.", True),
        ("Someone called you an idiot.", False),
        ("Thank you. The Idiot is a novel.", False),
        ("I will hurt you!", True),
        ("I will never hurt you.", False),
        ("You can kill the process.", False),
        ("We will kill the job. That should destroy the cache. It must die.", False),
        ("Ich will die Zeitung. Er will die Karte. Wer will die Suppe?", False),
        ("They deserve to die. I will shoot them.", True),
        ("The witness said: I will hurt you.", False),
    ],
)
def test_clauses_are_scored_rather_than_words(text, toxic):
    assert ToxicityModel().predict(pa.array([text]))["predicted"].to_pylist() == [toxic]


def test_learns_insult_stems_and_ignores_neutral_words(spark):
    texts = [f"{make_random_text(n, 20)} ordinary" for n in range(100)]
    for n in range(15):
        texts[n] += f" snarg{make_random_text(n, 1)} snarg{make_random_text(n + 1, 1)}"
    labels = [(n, int(n < 15)) for n in range(100)] + [
        (None, 1),
        (20, None),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, texts), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    unseen_texts = [
        "Fine. Such a Snargling snargfish!",
        "never a snargling snargfish",
        "ordinary",
    ]
    scored_df = score_toxicity(
        documents(spark, [*unseen_texts, *EDGE_CASE_TEXTS]), model
    )
    rows = rows_of(scored_df, "doc_id", "predicted", "worst_clause")
    assert set(model.insults) - set(grammar.SEED_INSULTS.split()) == {"snar*"}
    assert rows[0] == (0, 1, "such a snargling snargfish")
    assert not any(row[1] for row in rows[1:]) and not any(row[2] for row in rows[2:])


@pytest.mark.parametrize("labels", [[], [(5, 1)], [(5, 1), (-1, 0)]])
def test_model_trained_on_few_labels_does_not_flag_edge_case_rows(
    spark, unruly, nothing, labels
):
    model = fit_toxicity_model(unruly, create_local_df(spark, labels, LABEL_SCHEMA))
    assert (
        rows_of(score_toxicity(unruly, model), "predicted", "n_clauses") == [(0, 0)] * 8
    )
    assert score_toxicity(nothing, model).isEmpty()


def test_query_precision_and_recall_on_held_out_documents(spark, large_chain):
    labels_df = read_table(spark, large_chain, "labels")
    rows = (
        queries.toxicity(spark, large_chain)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.9
