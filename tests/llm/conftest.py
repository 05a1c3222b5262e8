"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from panelcast.llm.queries import VOCABULARY
from panelcast.llm.tokenizing import Encoder, tokenizer_file
from tests.conftest import get_sample_dir
from tests.llm.corpora import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def large_chain() -> str:
    """Sample data directory with 10,000 documents, enough to learn each language's toxic terms."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def unruly(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("unruly") / "documents.parquet")
    with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def nothing(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(tokenizer_file(VOCABULARY))


@pytest.fixture(scope="session")
def plain_ids(encoder):
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    return lambda text: [
        *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]
