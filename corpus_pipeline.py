"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. Every stage except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import (
    ROW_KEY,
    read_table,
    row_key,
    repartition_small_corpus,
    pack_row,
)
from panelcast.llm.decontamination import flag_contamination
from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.packing import pack_documents
from panelcast.llm.pii import sanitise
from panelcast.llm.quality import apply_quality_rules
from panelcast.llm.queries import VOCABULARY
from panelcast.llm.tokenizing import Encoder, tokenizer_file
from panelcast.operators.keyed import lookup_join
from panelcast.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    return _apply_clean_text(apply_quality_rules(_wrap_input_rows(docs)).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over 5-word shingles. Matching uses
    only the text, so rows with null or duplicate ids are compared like any other. Null ids sort
    last, and exact duplicate rows are reduced to one.
    """
    surrogate_id = F.xxhash64(*ROW_KEY).alias("doc_id")
    keyed_docs = docs.select(pack_row(), *row_key())
    texts = keyed_docs.select(surrogate_id, "row.text")
    clusters = jaccard_join(texts, width=5, threshold=0.8, count_links=False)
    precedence = F.struct(F.isnull("row.doc_id"), *ROW_KEY).alias("precedence")
    representatives = (
        lookup_join(
            keyed_docs.select(surrogate_id, precedence), clusters, ["doc_id"], "inner"
        )
        .groupBy("component_id")
        .agg(F.min("precedence").alias("first"))
    )
    # Deduplicate before the join so that each task shuffles at most one copy of a row.
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.isnull("row.doc_id"), F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed_docs.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(representatives.select("first.*"), list(ROW_KEY), "left_semi")
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged = flag_contamination(
        _wrap_input_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses, numbers and the terms that disclose them) without dropping documents."""
    return _apply_clean_text(sanitise(_wrap_input_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences that preserve the source mixture.

    Returns the segments of each sequence with their token ids.
    """
    return pack_documents(docs, Encoder(tokenizer_file(VOCABULARY)), length=4096)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``<stage>.parquet``.

    ``output_dir`` defaults to a new scratch directory inside the shared directory.
    """
    output_path = output_dir or new_scratch_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_path}/{name}.parquet")
        df = read_table(spark, output_path, name)
    return df


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus the original row as a struct so it cannot be overwritten."""
    return repartition_small_corpus(docs).select(pack_row(), "doc_id", "text", "source")


def _apply_clean_text(results: DataFrame) -> DataFrame:
    """Restore the input rows, setting ``text`` and ``n_chars`` from ``clean_text``."""
    updates = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("bigint"),
    }
    columns = results.schema["row"].dataType.names
    return results.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in columns)
    )
