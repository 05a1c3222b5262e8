"""Tests for the quality rules. All pages and their boilerplate are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from panelcast.llm import queries, queries_sql
from panelcast.llm.quality import METRIC_COLUMNS, QualityLimits, apply_quality_rules
from panelcast.operators import keyed
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    make_documents_df,
)
from tests.panels import get_final_plan, rows_of
from tests.sql_check import assert_matches_sql


def test_metrics_and_thresholds_match_hand_computed_values(spark):
    half_repeated = (
        f"{make_random_text(1, 13)} {make_random_text(2, 26)} {make_random_text(1, 13)}"
    )
    texts = [
        "a b c #é\n \n \na b c #é\n<😀>",
        make_random_text(1, 49),
        make_random_text(1, 50),
        half_repeated,
    ]
    texts.append(
        f"{make_random_text(1, 13)} {make_random_text(2, 25)} {make_random_text(1, 13)}"
    )
    rows = rows_of(
        apply_quality_rules(documents(spark, texts)), "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert rows[0] == (0, 9, 13, 4, 1, 8, False)
    assert [row[-2:] for row in rows[1:]] == [
        (0, False),
        (0, True),
        (26, True),
        (26, False),
    ]


@pytest.mark.parametrize("broadcast_limit", [keyed.MAX_BROADCAST_BYTES, -1])
def test_removes_boilerplate_lines_per_host(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    menu = make_random_text(0, 30)
    pages = [
        ("shop", f"{menu} 2019\n{make_random_text(1, 30)}\n---"),
        ("shop", f"{menu.upper()}, 2020\n{make_random_text(2, 29)}\n---"),
        ("shop", f"{menu}\n{make_random_text(3, 60)}\n---"),
        *(("blog", f"{menu}\n{make_random_text(seed, 60)}") for seed in (4, 5, 5, 5)),
        *((None, f"{menu}\n{make_random_text(seed, 60)}") for seed in (6, 7, 8)),
        *(
            ("portal", f"{menu * (seed < 3)}\n{make_random_text(seed + 9, 60)}")
            for seed in range(10)
        ),
    ]
    docs_df = make_documents_df(
        spark, [(n, text, None, host) for n, (host, text) in enumerate(pages)]
    )
    result_df = apply_quality_rules(
        docs_df, QualityLimits(max_line_documents=2, max_line_share=0.3)
    )
    rows = rows_of(result_df, "doc_id", "n_removed_words", "kept", "clean_text")
    _, removed_counts, kept_flags, texts = zip(*rows)
    assert removed_counts == (31, 31, 30, 0, 0, 0, 0, 30, 30, 30, *[0] * 10)
    assert [doc_id for doc_id, is_kept in enumerate(kept_flags) if not is_kept] == [1]
    assert (texts[0], texts[3]) == (f"{make_random_text(1, 30)}\n---", pages[3][1])


def test_boilerplate_threshold_does_not_scale_with_host_size(spark):
    menu = make_random_text(1000, 40)
    rare_line = make_random_text(1001, 10)
    texts = [
        f"{menu}\n{make_random_text(0, 15)}",
        *(f"{menu}\n{make_random_text(n, 60)}" for n in range(1, 6)),
    ]
    texts += [f"{rare_line}\n{make_random_text(n, 60)}" for n in range(6, 11)]
    texts += [make_random_text(n, 60) for n in range(11, 800)]
    result_df = apply_quality_rules(documents(spark, texts))
    rows = rows_of(result_df, "doc_id", "n_removed_words", "kept")
    assert [row[1:] for row in rows] == [
        (40, False),
        *[(40, True)] * 5,
        *[(0, True)] * 794,
    ]


def test_preserves_text_of_one_variant_per_near_duplicate_group(spark, tmp_path):
    menu = make_random_text(100, 5)
    article = "\n".join(make_random_text(n, 20) for n in range(101, 105))
    texts = [f"{menu}\n{article}\n{make_random_text(n, 3)}" for n in range(8)]
    texts += [texts[0], *(f"{menu}\n{make_random_text(n, 60)}" for n in range(10, 20))]
    docs_df = documents(spark, texts)
    rows = rows_of(
        apply_quality_rules(docs_df).where("kept AND doc_id < 9"),
        "doc_id",
        "clean_text",
    )
    assert rows == [
        (doc_id, f"{article}\n{make_random_text(0, 3)}") for doc_id in (0, 8)
    ]

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.quality_rules(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.QUALITY_RULES, tmp_path)


def test_preserves_edge_case_rows_and_handles_empty_input(unruly, nothing):
    result_df = apply_quality_rules(unruly)
    assert rows_of(result_df.groupBy("kept", "`with.dot`").count()) == [
        (False, "with.dot", 1),
        (True, "with.dot", 7),
    ]
    assert apply_quality_rules(nothing).isEmpty()


def test_query_matches_reference_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab|  \n\r", k=300)) for _ in range(60)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.quality_rules(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.QUALITY_RULES, tmp_path)


def test_query_matches_reference_sql_without_python_udfs(spark, medium_chain):
    result_df = queries.quality_rules(spark, medium_chain)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    assert_matches_sql(result_df, queries_sql.QUALITY_RULES, medium_chain)
