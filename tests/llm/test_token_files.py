"""Tests for tokenization and the token file write/read round trip."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from panelcast.llm import queries
from panelcast.llm.batches import sizes_to_bounds
from panelcast.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from panelcast.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    make_edge_case_rows,
)
from tests.panels import rows_of


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, bounds[1:-1])]


@pytest.fixture(scope="module")
def forgetful() -> Encoder:
    return Encoder(tokenizer_file(queries.VOCABULARY), memo_slots=64)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\x01\x85'sΣa1.́ "), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(forgetful, plain_ids, texts):
    assert forgetful.by_word
    assert encode_to_lists(forgetful, texts) == [plain_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=70_000)
    text = "Hello  big\nworld"
    assert not encoder.by_word
    assert encode_to_lists(encoder, [text, ""]) == [
        [*encoder.tokenizer.encode(text).ids, 70_000],
        [70_000],
    ]


def test_control_and_data_bytes_match_hand_computed_values():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]
    with pytest.raises(ValueError, match="Damaged"):
        decode_values(control, pa.array([bytes(13)]), np.array([5]))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1, max_size=5)
)
def test_codec_round_trips_uint32_values(rows):
    sizes = np.array([len(row) for row in rows])
    values = [value for row in rows for value in row]
    encoded = encode_values(np.array(values, np.uint32), sizes_to_bounds(sizes))
    assert decode_values(*encoded, sizes).tolist() == values


def test_writes_ordered_shards_with_frequency_ranked_vocabulary(
    spark, encoder, plain_ids, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(seed, 40) for seed in range(40))]
    token_ids = [plain_ids(text) for text in texts]
    write_token_files(documents(spark, texts).repartition(3), str(tmp_path), encoder)

    offsets = [0, *accumulate(map(len, token_ids))]
    assert rows_of(read_token_files(spark, str(tmp_path))) == [
        (n, offsets[n], len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for n, doc_tokens in enumerate(token_ids)
    ]
    shards = [
        pq.read_table(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(shards) == 3
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == list(range(len(texts)))
    counts = Counter(token_id for doc_tokens in token_ids for token_id in doc_tokens)
    ids_by_rank = (
        pq.read_table(tmp_path / "vocabulary").sort_by("rank")["id"].to_pylist()
    )
    assert ids_by_rank == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )


def test_writes_all_edge_case_rows(spark, unruly, encoder, plain_ids, tmp_path):
    write_token_files(unruly, str(tmp_path), encoder)
    rows = rows_of(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens"
    )
    assert [row[1] for row in rows] == [row[0] for row in make_edge_case_rows()]
    assert [row[0] for row in rows] == [0, *accumulate(row[2] for row in rows[:-1])]
    assert sorted(row[2] for row in rows) == sorted(
        len(plain_ids(row[1])) for row in make_edge_case_rows()
    )


def test_empty_corpus_writes_empty_files_and_overwrite_raises(
    spark, nothing, encoder, tmp_path
):
    write_token_files(nothing, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(nothing, str(tmp_path), encoder)


def test_query_returns_checksums_of_stored_tokens(spark, small_chain, plain_ids):
    docs = pq.read_table(f"{small_chain}/documents.parquet").sort_by("doc_id")
    token_ids = [np.array(plain_ids(text), "<u4") for text in docs["text"].to_pylist()]
    offsets = [0, *accumulate(map(len, token_ids))]
    expected = zip(
        docs["doc_id"].to_pylist(),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert rows_of(queries.token_files(spark, small_chain)) == list(expected)
