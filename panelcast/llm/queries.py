"""Queries that run each corpus operator on a directory of tables and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontamination, quality
from panelcast.llm.corpus import read_documents, read_table
from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.language_id import fit_language_model, identify_language
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.packing import pack_documents
from panelcast.llm.pii import DETECTORS, sanitise
from panelcast.llm.substring_dedup import remove_duplicate_substrings
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.tokenizing import Encoder, tokenizer_file
from panelcast.llm.toxicity import fit_toxicity_model, score_toxicity
from panelcast.workspace import new_scratch_path

VOCABULARY = "word_bpe_49k.json"


def held_out() -> Column:
    """Flag the 20% of documents held out from training for model evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return (fold == 0).alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 35-word substrings and summarise each document's remaining text."""
    cleaned = remove_duplicate_substrings(read_documents(spark, data_dir), window=35)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of its PII and disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and report each document's offset, size and checksum."""
    output_path = output_dir or new_scratch_path(spark, "token-files")
    encoder = Encoder(tokenizer_file(VOCABULARY))
    write_token_files(read_table(spark, data_dir, "documents"), output_path, encoder)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the word offsets of its base rule matches."""
    base_labels = F.sort_array(F.array_distinct("base_matches.label"))
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size("base_matches").cast("bigint").alias("n_base"),
        F.array_min("base_matches.start").alias("first_word"),
        F.array_max("base_matches.start").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return flagged.select("doc_id", *decontamination.RESULT_COLUMNS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out())
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).drop("text", "lang")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filters."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return quality.apply_quality_rules(docs).drop("text", "source", "clean_text")


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences that each match the corpus's source mixture."""
    encoder = Encoder(tokenizer_file(VOCABULARY))
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), encoder, length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "queue",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", held_out())
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted", "evidence", "n_clauses"
    )
