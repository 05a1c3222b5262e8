"""Tests for substring deduplication, checked against brute-force sliding-window counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries, queries_sql
from panelcast.llm.batches import covered
from panelcast.llm.substring_dedup import ReferenceBlock, remove_duplicate_substrings
from panelcast.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    split_words,
)
from tests.panels import rows_of
from tests.sql_check import assert_matches_sql


def mark_repeated_words(texts: list[str | None], window: int) -> list[list[bool]]:
    words_by_doc = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    masks = [[False] * len(words) for words in words_by_doc]
    for doc_ngrams, mask in zip(ngrams, masks):
        for start, ngram in enumerate(doc_ngrams):
            if ngram_counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x00\x1c aé猫", max_size=40), max_size=5))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        words.stretches(np.arange(len(words)), np.arange(len(words)) + 1) == flat_words
    )
    assert (
        len(set(words.hashes()))
        == len(set(flat_words))
        == len(set(zip(words.hashes(), flat_words)))
    )


def test_finds_duplicate_spanning_greedy_parse_boundary():
    block = ReferenceBlock(pa.array(["a b c d e", "a b c x", "b c d e"]))
    passage_indices = np.array([0])
    assert [part.tolist() for part in block.parse(passage_indices)] == [[0, 3], [3, 2]]
    assert [part.tolist() for part in block.long_factors(passage_indices, 4)] == [
        [1],
        [5],
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=4, max_size=17).map(" ".join), min_size=1, max_size=5
    )
)
def test_long_factors_cover_exactly_the_repeated_windows(passages):
    block = ReferenceBlock(pa.array(passages))
    coverage_mask = covered(
        *block.long_factors(np.arange(len(passages)), 4), len(block.suffixes)
    )
    masks = [
        coverage_mask[start:end].tolist()
        for start, end in zip(block.starts, block.ends)
    ]
    assert masks == mark_repeated_words(passages, 4)


@pytest.mark.parametrize(
    ("window", "crowded_anchor"), [(35, 1000), (35, 2), (12, 5), (1, 3)]
)
def test_deduplication_matches_brute_force(spark, window, crowded_anchor):
    rng = random.Random(1)
    passage = make_random_text(1, 35)
    original = make_random_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_random_text(3, 20)} {passage} {make_random_text(4, 20)}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        passage.split(" ", 1)[1] + " short",
        f"{make_random_text(5, 40)} middle {make_random_text(5, 40)}",
        *(apply_random_edits(original, 4, seed) for seed in range(8)),
        *(" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(10)),
    ]
    rows = remove_duplicate_substrings(
        documents(spark, texts), window, crowded_anchor
    ).collect()
    assert len(rows) == len(texts)
    for row, text, mask in zip(sorted(rows), texts, mark_repeated_words(texts, window)):
        span_positions = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, row.n_removed) == (len(mask), sum(mask))
        assert span_positions == [
            pos for pos, is_duplicate in enumerate(mask) if is_duplicate
        ]
        assert split_words(row.text) == [
            w for w, is_duplicate in zip(split_words(text), mask) if not is_duplicate
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["Title\n\na b c\nEnd  here\n", "a b c"]), window=3
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, "Title\n\nEnd  here\n"),
        (1, ""),
    ]


def test_returns_one_row_per_edge_case_row_and_handles_empty_input(unruly, nothing):
    assert rows_of(
        remove_duplicate_substrings(unruly), "doc_id", "n_words", "n_removed"
    ) == [
        (None, 0, 0),
        (None, 60, 0),
        (-1, 60, 0),
        (5, 60, 60),
        (5, 60, 60),
        (6, 61, 0),
        (6, 71, 0),
        (2**62, 150_000, 0),
    ]
    assert remove_duplicate_substrings(nothing).isEmpty()


def test_query_matches_reference_sql(spark, small_chain):
    result_df = queries.substring_dedup(spark, small_chain)
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP, small_chain)
