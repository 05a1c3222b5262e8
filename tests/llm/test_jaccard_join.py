"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from panelcast.llm import queries, queries_sql
from panelcast.llm.components import connected_components
from panelcast.llm.cores import deduplicate_sets
from panelcast.llm.jaccard_join import (
    TILE_SHINGLES,
    find_candidate_bucket_pairs,
    jaccard_join,
)
from panelcast.llm.shingles import build_shingle_profiles
from panelcast.workspace import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    make_random_text,
    split_words,
)
from tests.panels import rows_of
from tests.sql_check import assert_matches_sql


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]
    min_similarity = Fraction(str(threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        labels = [
            min(labels[j] for j in (i, *neighbours))
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), labels[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(4, 0.85, TILE_SHINGLES), (5, 0.8, 2000), (1, 0.6, 4000)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, tile_shingles):
    rng = random.Random(3)
    original = make_random_text(1, 120)
    footer = make_random_text(2, 30)
    edit_chain = [make_random_text(3, 100)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, seed))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(apply_random_edits(original, rng.randrange(4), seed) for seed in range(50)),
        *(f"{make_random_text(seed, seed % 9)} {footer}" for seed in range(100, 130)),
        *(
            " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9)))
            for _ in range(60)
        ),
    ]
    rng.shuffle(texts)
    result_df = jaccard_join(documents(spark, texts), width, threshold, tile_shingles)
    assert rows_of(result_df) == brute_force_jaccard_join(texts, width, threshold)


def test_links_dense_cluster_without_pairwise_comparison(spark):
    docs_df = documents(
        spark, [f"{make_random_text(1, 200)} visitor {n % 500}" for n in range(600)]
    )
    sets_df = deduplicate_sets(
        build_shingle_profiles(docs_df, 5, Fraction(4, 5)), Fraction(4, 5)
    )
    assert find_candidate_bucket_pairs(sets_df, Fraction(4, 5)).isEmpty()
    assert rows_of(jaccard_join(docs_df)) == [(n, 198, 0, 599) for n in range(600)]


@pytest.mark.parametrize(("count_links", "reach"), [(True, 5), (False, 10)])
def test_links_at_core_boundary_match_brute_force(spark, count_links, reach):
    # Two texts that differ in 10 of their 90 words have a Jaccard similarity of exactly 0.8.
    def make_variant(doc_id: int, n_replaced: int) -> str:
        replaced_positions = random.Random(doc_id).sample(range(90), n_replaced)
        return " ".join(
            f"{doc_id}-{n}" if n in replaced_positions else f"word{n}"
            for n in range(90)
        )

    replacement_counts = [0, *[1, 5, 6, 10, 11] * 60]
    texts = [
        make_variant(doc_id, n_replaced)
        for doc_id, n_replaced in enumerate(replacement_counts)
    ]
    texts += texts[:4]
    docs_df = documents(spark, texts)
    sets_df = deduplicate_sets(
        build_shingle_profiles(docs_df, 1, Fraction(4, 5)), Fraction(4, 5), count_links
    )
    assert (
        max(
            replacement_counts[row.set_id]
            for row in sets_df.filter("in_core").collect()
        )
        == reach
    )
    result_df = jaccard_join(docs_df, width=1, count_links=count_links)
    assert rows_of(result_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(texts, 1, 0.8)
    ]


def test_cluster_spanning_multiple_home_buckets_shares_one_core(spark):
    words = make_random_text(1, 30).split()
    texts = [
        " ".join([*words[: n % 30], str(n), *words[n % 30 + 1 :]]) for n in range(1200)
    ]
    profiles_df = build_shingle_profiles(documents(spark, texts), 1, Fraction(4, 5))
    assert profiles_df.select("home").distinct().count() > 1
    assert find_candidate_bucket_pairs(
        deduplicate_sets(profiles_df, Fraction(4, 5)), Fraction(4, 5)
    ).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_random_text(1, 23),
        make_random_text(1, 20),
        make_random_text(2, 23),
        make_random_text(2, 19),
    ]
    result_df = jaccard_join(documents(spark, texts), width=4, threshold=0.85)
    assert rows_of(result_df) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


def test_returns_one_row_per_non_null_id_and_handles_empty_input(unruly, nothing):
    expected = [
        (-1, 56, -1, 0),
        (5, 56, 5, 0),
        (6, 67, 6, 0),
        (2**62, 149_996, 2**62, 0),
    ]
    assert rows_of(jaccard_join(unruly)) == expected
    assert jaccard_join(nothing).isEmpty()


def test_null_and_blank_texts_produce_no_links(spark):
    assert rows_of(jaccard_join(documents(spark, [None, " "]))) == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
    ]


def test_connected_components_on_long_path_and_star_with_max_id_hub(spark):
    edges = (
        [(n, n + 1) for n in range(20)]
        + [(200, n) for n in range(100, 120)]
        + [(300, 300)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    path = [(n, 0) for n in range(21)]
    star = [(n, 100) for n in (*range(100, 120), 200)]
    assert rows_of(components_df) == path + star


def test_query_matches_reference_sql(spark, medium_chain):
    result_df = queries.ngram_jaccard_join(spark, medium_chain)
    assert_matches_sql(result_df, queries_sql.NGRAM_JACCARD_JOIN, medium_chain)
