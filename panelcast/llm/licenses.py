"""License detection using prioritized regex rules.

The scan is a single projection of built-in Spark expressions and needs no shuffle. The rules are
embedded as an array literal, and each rule runs only on texts that contain its keyword as a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import unpack_with_results, pack_row, text_or_empty
from panelcast.llm.expressions import (
    expand_struct,
    let,
    locate_all,
    drop_nested_intervals,
)
from panelcast.llm.license_rules import CONFIDENCE, RULES, Rule

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercase text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RESULT_COLUMNS = ("n_words", "base_matches", "detections", "labels", "score")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license statements in each document.

    A match has a ``label``, ``start`` and ``end`` word offsets (zero-based, end exclusive) and its
    rule's ``priority``. Nested matches are suppressed, such as "CC BY" inside "CC BY-SA". When spans
    are identical or partially overlap, the lower-priority match is suppressed. Ties between
    identical spans are broken by label in ascending order.

    Adds ``n_words``, ``base_matches`` (including suppressed ones), the unsuppressed ``detections``,
    the sorted distinct ``labels`` of both, and a confidence ``score`` from 0 to 1 that the text
    contains a license statement. Null text is treated as empty: no words, no labels and a score of
    0. Returns one row per input row.
    """
    text = text_or_empty()
    keywords = F.expr(
        f"array({', '.join(sorted({_sql(rule.keyword) for rule in rules}))})"
    )

    # Unicode lowercasing is much faster than ASCII-only, with the same word counts and keywords.
    def prefilter(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.array_intersect(words, keywords).alias("present"),
        )

    matches = F.when(
        F.size("present") > 0, _find_matches(F.col("text"), F.col("present"), rules)
    )
    detections = F.filter(
        _resolve_overlaps(F.col("matches")), lambda match: match["label"].isNotNull()
    )
    scanned = (
        docs.select(
            pack_row(),
            text,
            expand_struct(let(_extract_words(F.lower(text)), prefilter)),
        )
        .select(
            "row",
            "n_words",
            expand_struct(F.struct(matches.otherwise(F.array()).alias("matches"))),
        )
        .withColumn("base_matches", F.filter("matches", lambda match: match["base"]))
        .withColumn("detections", detections)
        .withColumn(
            "labels",
            F.sort_array(F.array_union("base_matches.label", "detections.label")),
        )
        .withColumn("score", _score(F.col("detections")))
    )
    return unpack_with_results(scanned, RESULT_COLUMNS)


def _sql(value: str | int | None) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def _rule_array(rules: Sequence[Rule]) -> Column:
    """Build the rule array as a single SQL literal to avoid thousands of JVM calls."""
    rows = ", ".join(f"struct({', '.join(map(_sql, rule))})" for rule in rules)
    fields = "label string, priority int, keyword string, pattern string, base boolean"
    return F.expr(f"array({rows})").cast(f"array<struct<{fields}>>")


def _extract_words(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _find_matches(
    text: Column, present_keywords: Column, rules: Sequence[Rule]
) -> Column:
    """Find rule matches. Each word is prefixed with a space, so space counts give word offsets."""

    def count_spaces(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def apply_rule(normalized: Column, rule: Column) -> Column:
        return F.transform(
            locate_all(
                normalized,
                F.format_string(" (?:%s)(?![^ ])", rule["pattern"]),
                count_spaces,
            ),
            lambda match: F.struct(
                rule["label"].alias("label"),
                *(match[name].cast("bigint").alias(name) for name in ("start", "end")),
                *(rule[name].alias(name) for name in ("priority", "base")),
            ),
        )

    active_rules = F.filter(
        _rule_array(rules),
        lambda rule: F.array_contains(present_keywords, rule["keyword"]),
    )
    return let(
        F.concat_ws(
            " ",
            F.lit(""),
            _extract_words(F.translate(text, ascii_uppercase, ascii_lowercase)),
        ),
        lambda normalized: F.flatten(
            F.transform(active_rules, lambda rule: apply_rule(normalized, rule))
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Drop nested matches, then matches that overlap a higher-priority one.

    Without nested matches, starts and ends both increase, so only nearby matches need checking.
    """

    def filter_by_priority(outer_matches: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            def is_suppressed_by(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return overlaps & (other["priority"] > match["priority"])

            radius = (match["end"] - match["start"]).cast("int")
            first = F.greatest(i - radius, F.lit(0))
            last = F.least(i + radius, F.size(outer_matches) - 1)
            return ~F.exists(
                F.sequence(first, last), lambda j: is_suppressed_by(outer_matches[j])
            )

        return F.filter(outer_matches, should_keep)

    return let(
        drop_nested_intervals(matches, lambda match: -match["priority"]),
        filter_by_priority,
    )


def _score(detections: Column) -> Column:
    """Return the probability that at least one detection is correct.

    Distinct (label, priority) pairs are treated as independent.
    """
    label_priorities = F.transform(
        detections, lambda match: F.struct(match["label"], match["priority"])
    )
    false_positive_prob = F.aggregate(
        F.array_distinct(
            label_priorities.cast("array<struct<label string, priority int>>")
        ),
        F.lit(1.0),
        lambda acc, pair: acc * (1 - F.lit(list(CONFIDENCE))[pair["priority"]]),
    )
    return F.round(1 - false_positive_prob, 6)
