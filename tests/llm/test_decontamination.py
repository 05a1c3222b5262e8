"""Tests for benchmark decontamination, checked against dynamic-programming edit distance."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.decontamination import (
    BLOCK_BYTES,
    RESULT_COLUMNS,
    PieceIndex,
    min_substring_edit_distance,
    flag_contamination,
)
from panelcast.workspace import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text
from tests.panels import rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_bit_parallel_distance_matches_reference_beyond_one_machine_word():
    rng = random.Random(4)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 90))
        text = rng.choices(range(3), k=rng.randint(0, 120))
        assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=14), max_size=4),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=4),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_piece_index_finds_all_matches_within_max_edit_distance(
    items, texts, edit_rate
):
    spaced_items = pa.array(map(" ".join, items), pa.string())
    spaced_texts = pa.array(map(" ".join, texts), pa.string())
    table = pa.table(
        {"item_id": pa.array(range(len(items)), pa.int64()), "text": spaced_items}
    )
    assert PieceIndex(table, edit_rate, min_words=2).matches(spaced_texts) == {
        (t, i): reference_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if len(item) >= 2
        and reference_edit_distance(item, text) <= edit_rate * len(item)
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_flags_edited_items_within_max_edit_distance(spark, block_bytes):
    # These benchmark items are synthetic.
    question = "Which river flows through the old town of Élanor today?"
    essay = make_random_text(1, 30)
    items = [
        (7, question),
        (7, question),
        (8, essay),
        (None, "a b c d"),
        (9, None),
        (10, "one"),
    ]
    texts = [
        "Quiz: “WHICH river\nflows through the old town of élanor—today”",
        "which stream flows through the town of Élanor today",
        "which stream flows through the town of Élanor tomorrow then",
        f"{essay} and {question} a b c d",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_local_df(spark, items, ITEM_SCHEMA)
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    no_match = (False, 0, [], None)
    assert [row[1:] for row in rows_of(flagged_df, "doc_id", *RESULT_COLUMNS)] == [
        (True, 1, [7], 0),
        (True, 1, [7], 2),
        no_match,
        (True, 3, [7, 8], 0),
        *[no_match] * len(EDGE_CASE_TEXTS),
    ]


def test_flags_edge_case_rows_independently(spark, unruly):
    items = [
        (1, make_random_text(1, 20)),
        (3, make_random_text(3, 20)),
        (4, make_random_text(4, 20)),
        (6, make_random_text(6, 150_000)[-200:]),
    ]
    flagged_df = flag_contamination(unruly, create_local_df(spark, items, ITEM_SCHEMA))
    assert rows_of(flagged_df, "doc_id", "item_ids") == [
        (None, []),
        (None, [1]),
        (-1, []),
        (5, [3]),
        (5, [3]),
        (6, []),
        (6, [4]),
        (2**62, [6]),
    ]


def test_empty_inputs_produce_no_matches(spark, unruly, nothing):
    no_items_df, one_item_df = (
        create_local_df(spark, rows, ITEM_SCHEMA) for rows in ([], [(1, "a b c d")])
    )
    assert (
        rows_of(flag_contamination(unruly, no_items_df), "contaminated")
        == [(False,)] * 8
    )
    assert flag_contamination(nothing, one_item_df).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_chain):
    items = pq.read_table(f"{medium_chain}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{medium_chain}/documents.parquet").to_pylist()
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report = queries.benchmark_decontamination(spark, medium_chain).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
