"""Small test corpora. All texts, including the edge cases, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.workspace import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row count found stream shard start spans score kept clean_text labels term host_key id_key "
    "text_key n_words contaminated version toxic"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é é \U0001f600 猫 \x00 \x01 \x1c é ́e İ K",
    "x" * 5000,
    "again " * 200,
    "<|endoftext|> it's 12,345",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of `count` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_deleted] = make_random_text(
            rng.getrandbits(30), n_inserted
        ).split()
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_local_df(spark, rows_with_length, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a single-source documents DataFrame with ids from 0 and extra conflicting columns."""
    rows = [(doc_id, text, "en", "site") for doc_id, text in enumerate(texts)]
    return with_conflicting_columns(make_documents_df(spark, rows))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "with.dot")}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null ids, duplicates, an id conflict, all nulls and a very long text."""
    return [
        (None, make_random_text(1, 60), "en", "site"),
        (None, None, None, None),
        (-1, make_random_text(2, 60), None, None),
        (5, make_random_text(3, 60), "en", "site"),
        (5, make_random_text(3, 60), "en", "site"),
        (6, "a " + make_random_text(4, 60), "en", "site"),
        (6, "b " + make_random_text(5, 70), "en", "other"),
        (2**62, make_random_text(6, 150_000), "en", "site"),
    ]
