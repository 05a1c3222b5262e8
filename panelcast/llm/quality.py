"""Quality filters for documents that are too short, too repetitive or mostly host boilerplate.

This module uses only built-in Spark expressions. As long as the table of lines to remove is small
enough to broadcast, only line hashes are shuffled, not the documents themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import (
    unpack_with_results,
    doc_id,
    materialize,
    size_aware_lookup_join,
    pack_row,
    text_or_empty,
)
from panelcast.llm.expressions import (
    expand_struct,
    let,
    sorted_contains,
    filter_duplicates_by_key,
)
from panelcast.operators.keyed import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

PAGE_KEY = ("host_key", "text_key")
LINE_KEY = ("host_key", "line_key")

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for rejecting documents and removing frequent lines.

    A line may always appear in up to ``max_line_documents`` of a host's documents. The proportional
    limit ``max_line_share`` is capped at ``line_documents_ceiling`` documents, so by default all
    hosts have the same threshold.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words: int = 50
    max_repeated_share: float = 0.5
    max_removed_share: float = 0.5
    line_documents_ceiling: int = 5


def find_frequent_lines(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), host_col: str = "source"
) -> DataFrame:
    """Return ``host_key``, ``line_key`` and ``documents`` for lines above the frequency threshold.

    Lines are normalized to lowercase letters, so digits in dates and counters are ignored. Exact
    duplicates count as one document; removing them is left to deduplication.
    """
    return _find_frequent_page_lines(_build_distinct_pages(docs, host_col), limits)


def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), host_col: str = "source"
) -> DataFrame:
    """Compute quality metrics, strip each host's frequent lines and flag the documents to keep.

    Adds metrics on the original text: ``n_words`` (split on ASCII whitespace), their total
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words covered by repeated trigrams). ``base_failed`` flags short or
    repetitive texts. ``clean_text`` is the text after removing ``n_removed_lines`` lines containing
    ``n_removed_words`` words. A document is ``kept`` unless it failed or too much was removed.

    Near-duplicates make each other's lines frequent, so one canonical document is exempt. A line
    counts as copied if most documents containing it would exceed the removal limit. The first of
    those by id, with short texts sorted last, retains such lines if they account for most of the
    words it would lose. Its exact duplicates retain them too.

    Null text is treated as empty and fails. Null hosts are grouped as one host, and lines without
    letters are never removed. Returns one row per input row, regardless of id.
    """
    lines_to_remove = _find_lines_to_remove(
        _build_distinct_pages(docs, host_col), limits
    )
    rows = docs.select(pack_row(), text_or_empty(), *_page_key(host_col))
    text, n_words = F.col("text"), F.col("n_words")
    metrics = F.struct(
        _compute_text_metrics(text).alias("own"),
        _strip_frequent_lines(text, F.col("frequent")).alias("lines"),
    )
    is_repetitive = F.col("n_repeat_words") > limits.max_repeated_share * n_words
    exceeds_removal_limit = (
        F.col("n_removed_words") > limits.max_removed_share * n_words
    )
    flagged = (
        size_aware_lookup_join(rows, lines_to_remove, PAGE_KEY)
        .select("row", expand_struct(metrics))
        .select("row", "own.*", "lines.*")
        .withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~exceeds_removal_limit)
    )
    return unpack_with_results(flagged, RESULT_COLUMNS)


def _build_distinct_pages(docs: DataFrame, host_col: str) -> DataFrame:
    """Deduplicate texts per host, keeping the smallest id and each line's key and word count."""
    lines = F.split(text_or_empty(), "\n")
    line_keys = F.transform(lines, _line_key).alias("line_key")
    word_counts = F.transform(
        lines, lambda line: F.regexp_count(line, F.lit(WORD_PATTERN))
    ).alias("words")
    return materialize(
        docs.select(*_page_key(host_col), doc_id(), line_keys, word_counts)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("line_key", "words")),
        )
        .withColumn(
            "n_words", F.aggregate("words", F.lit(0), lambda acc, count: acc + count)
        )
    )


def _find_frequent_page_lines(pages: DataFrame, limits: QualityLimits) -> DataFrame:
    # Add the empty-line key to every document, so its count is the host's document count.
    empty_line_key = _line_key(F.lit(""))
    line_keys = F.array_union("line_key", F.array(empty_line_key))
    counts = materialize(
        pages.select("host_key", F.explode_outer(line_keys).alias("line_key"))
        .groupBy(*LINE_KEY)
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
    )
    is_total = F.col("line_key") == empty_line_key
    host_sizes = counts.filter(is_total).selectExpr(
        "host_key", "documents AS host_size"
    )
    share_threshold = limits.max_line_share * F.col("host_size")
    return (
        lookup_join(counts.filter(~is_total), host_sizes, ["host_key"], "inner")
        .filter(
            F.col("documents")
            > F.least(share_threshold, F.lit(limits.line_documents_ceiling))
        )
        .drop("host_size")
    )


def _find_lines_to_remove(pages: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the sorted ``frequent`` line keys to remove from each page.

    Each array is bounded in size by its page's line count.
    """
    page_cols = (*PAGE_KEY, "doc_id", "n_words")
    lines = pages.select(*page_cols, F.inline(F.arrays_zip("line_key", "words")))
    frequent_lines = materialize(
        size_aware_lookup_join(
            lines, _find_frequent_page_lines(pages, limits), LINE_KEY, "inner"
        )
        .groupBy(*page_cols, "line_key")
        .agg(F.sum("words").alias("words"))
        .groupBy(*page_cols)
        .agg(
            F.sum("words").alias("lost"),
            F.collect_list(F.struct("line_key", "words")).alias("lines"),
        )
    ).select(*page_cols, "lost", F.inline("lines"))

    n_words = F.col("n_words")
    n_removable_words = F.col("lost")
    exceeds_removal_limit = n_removable_words > limits.max_removed_share * n_words
    sort_key = F.struct(
        n_words < limits.min_words, F.isnull("doc_id"), "doc_id", "text_key"
    )
    canonical_pages = (
        frequent_lines.groupBy(*LINE_KEY)
        .agg(
            (2 * F.count_if(exceeds_removal_limit) > F.count("*")).alias("copied"),
            F.min(F.when(exceeds_removal_limit, sort_key))["text_key"].alias("keeper"),
        )
        .filter("copied")
        .drop("copied")
    )
    is_canonical = F.col("keeper").eqNullSafe(F.col("text_key"))
    is_exempt = 2 * F.sum(F.when(is_canonical, F.col("words"))) > F.max(
        n_removable_words
    )
    non_canonical_keys = F.collect_list(F.when(~is_canonical, F.col("line_key")))
    keys_to_remove = F.when(is_exempt, non_canonical_keys).otherwise(
        F.collect_list("line_key")
    )
    return (
        size_aware_lookup_join(frequent_lines, canonical_pages, LINE_KEY)
        .groupBy(*PAGE_KEY)
        .agg(F.sort_array(keys_to_remove).alias("frequent"))
    )


def _page_key(host_col: str) -> list[Column]:
    return [
        F.xxhash64(F.col(host_col).cast("string")).alias("host_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(line, r"\P{L}+", "")))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        metrics = zip(values, METRIC_COLUMNS, strict=True)
        return F.struct(*(value.cast("bigint").alias(name) for value, name in metrics))

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and position are packed into one integer for sorting. Only candidates with
    duplicate hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    packed_ngrams = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (REPEAT_WINDOW - 1)), pack_ngram
    )
    candidates = F.transform(
        filter_duplicates_by_key(
            packed_ngrams, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    repeated = filter_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _strip_frequent_lines(text: Column, frequent_keys: Column) -> Column:
    def flag_line(line: Column) -> Column:
        is_frequent = let(
            _line_key(line), lambda key: sorted_contains(frequent_keys, key)
        )
        return F.struct(
            line.alias("line"), (frequent_keys.isNotNull() & is_frequent).alias("goes")
        )

    def summarise(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda entry: entry["goes"])["line"]
        retained_lines = F.filter(lines, lambda entry: ~entry["goes"])["line"]
        n_removed_words = F.regexp_count(
            F.array_join(removed_lines, " "), F.lit(WORD_PATTERN)
        )
        return F.struct(
            F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
            n_removed_words.cast("bigint").alias("n_removed_words"),
            F.array_join(retained_lines, "\n").alias("clean_text"),
        )

    return let(F.transform(F.split(text, "\n"), flag_line), summarise)
