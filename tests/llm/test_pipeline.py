"""End-to-end tests for the five-stage pipeline. The email address in the corpus is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm.corpus import read_table
from panelcast.workspace import create_local_df
from tests.failures import evict_cached_partitions
from tests.llm.corpora import (
    apply_random_edits,
    make_random_text,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.panels import rows_of

BENCHMARK_ITEM = make_random_text(50, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_applies_every_stage_and_preserves_clean_documents(spark, folder, plain_ids):
    texts = {
        10: "too short",
        11: make_random_text(11, 200),
        12: make_random_text(11, 200),
        13: apply_random_edits(make_random_text(11, 200), 2, seed=1),
        14: f"{make_random_text(14, 40)} {apply_random_edits(BENCHMARK_ITEM, 2, seed=2)}",
        15: f"{make_random_text(15, 60)} someone@example.com",
        **{
            n: f"Subscribe to our letter\n{make_random_text(n, 60)}"
            for n in range(20, 26)
        },
    }
    rows = [
        (n, text, "en", "site") for n, text in texts.items()
    ] + make_edge_case_rows()[:-1]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    evict_cached_partitions(spark)

    stage_dfs = [
        read_table(spark, f"{folder}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert [[n for (n,) in rows_of(stage_df, "doc_id")] for stage_df in stage_dfs] == [
        [None, -1, 5, 5, 6, 6, 11, 12, 13, 14, 15, *range(20, 26)],
        [None, -1, 5, 6, 6, 11, 14, 15, *range(20, 26)],
        *[[None, -1, 5, 6, 6, 11, 15, *range(20, 26)]] * 2,
    ]
    final_by_id = {row.doc_id: row for row in stage_dfs[-1].collect()}
    assert (final_by_id[11].text, final_by_id[20].text) == (
        texts[11],
        make_random_text(20, 60),
    )
    assert final_by_id[15].text == f"{make_random_text(15, 60)} [EMAIL]"
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "kept")
        for row in final_by_id.values()
    )

    token_bytes = b"".join(
        row[-1] for row in rows_of(packed_df, "doc_id", "queue", "start", "ids")
    )
    final_rows = rows_of(stage_dfs[-1], "doc_id", "source", "text")
    expected = [token_id for _, _, text in final_rows for token_id in plain_ids(text)]
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected


def test_deduplicates_on_text_only(spark, folder):
    text_a, text_b, text_c = (make_random_text(seed, 200) for seed in range(3))
    rows = [
        (None, text_a),
        (9, apply_random_edits(text_a, 1, seed=1)),
        (None, text_b),
        (7, text_c),
        (9, text_c),
    ]
    rows += [(8, None), (8, None), (10, ""), *[(7, text_c)] * 50]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(*row, None, None) for row in rows])
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, folder)
    assert rows_of(deduped_df, "doc_id", "text") == [
        rows[2],
        rows[3],
        (8, None),
        rows[1],
        (10, ""),
    ]


def test_empty_corpus_produces_empty_output(spark, folder, nothing):
    nothing.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
