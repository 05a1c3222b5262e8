"""Redact personally identifiable information (PII) and terms that could re-identify it.

Regex patterns detect the protected entities: addresses and numbers. Masking only those leaves
quasi-identifiers, such as a surname, that correlate strongly enough with an entity to identify it.
Following Sánchez and Batet (2016), a term ``t`` discloses this fraction of an entity ``e``'s
information content:

    PMI(e; t) / IC(e)  =  log(p(e | t) / p(e)) / -log p(e)

The score is 0 for an unrelated term and 1 for a term that never occurs without the entity. This
module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import (
    ROW_KEY,
    unpack_with_results,
    materialize,
    size_aware_lookup_join,
    row_key,
    pack_row,
    text_or_empty,
)
from panelcast.llm.expressions import (
    expand_struct,
    let,
    locate_all,
    drop_nested_intervals,
)
from panelcast.operators.keyed import lookup_join

LETTER = r"\p{L}"

BLOCK_CHARS = 256

# Span kinds assigned to disclosing terms.
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one entity type. ``hint`` is a cheap regex used to prefilter texts."""

    kind: str
    pattern: str
    hint: str = ""
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.",
        _is_ip_address,
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone),
)


@dataclass(frozen=True)
class Policy:
    """Redaction settings: entity detectors, minimum support and disclosure thresholds."""

    detectors: Sequence[Detector] = DETECTORS
    min_support: int = 3
    generalise_from: float = 0.9
    remove_from: float = 0.99


def compute_term_disclosure(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each ``term`` that co-occurs with an entity and its maximum ``disclosure`` score.

    Terms are lowercased runs of letters outside entity spans. A term and an entity co-occur if they
    appear anywhere in the same text, and a pair must co-occur in at least ``min_support`` texts.
    Counts are over distinct texts, so exact duplicates do not affect the scores.
    """
    text, matches_col = F.col("text"), F.col("found")
    texts, corpus_size = _deduplicate_texts(docs)
    matches = F.concat(
        *(_find_mentions(text, detector) for detector in policy.detectors)
    )
    matches_expr = expand_struct(F.struct(matches.alias("found")))
    exploded_terms = _explode_distinct_terms(_mask(text, matches_col))

    mentions = materialize(
        texts.select("doc", matches_expr).select(
            "doc", F.explode(F.array_distinct(matches_col["entity"])).alias("entity")
        )
    )
    # Entities that occur in exactly the same texts have equal scores, so keep one representative.
    entities = (
        mentions.groupBy("entity")
        .agg(F.count("*").alias("with_entity"), F.bit_xor("doc").alias("texts_key"))
        .filter(F.col("with_entity") >= policy.min_support)
        .groupBy("with_entity", "texts_key")
        .agg(F.min("entity").alias("entity"))
    )
    entities_by_doc = (
        lookup_join(mentions, entities, ["entity"], "inner")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("entity", "with_entity")).alias("entities"))
    )
    # Add a null entity to every text; its co-occurrence count is the term's document frequency.
    null_entity = F.array(F.lit(None))
    counts = materialize(
        size_aware_lookup_join(texts, entities_by_doc, ["doc"])
        .select("text", "entities", matches_expr)
        .select("entities", exploded_terms)
        .select(
            "term", F.inline(F.coalesce(F.concat("entities", null_entity), null_entity))
        )
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= policy.min_support)
    )
    pair_counts = counts.filter("entity IS NOT NULL")
    term_counts = counts.filter("entity IS NULL").selectExpr(
        "term", "together AS with_term"
    )
    information_content = F.log(corpus_size / F.col("with_entity"))
    pmi = F.log(F.col("together") / F.col("with_term")) + information_content
    return (
        lookup_join(pair_counts, term_counts, ["term"], "inner")
        .groupBy("term")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
    )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Detect and mask protected entities and disclosing terms in each document.

    Adds ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive), ordered by kind and
    then by start. Kinds follow detector order, then ``generalised`` and ``removed``. Spans of
    different kinds may overlap. In ``clean_text``, a generalised term is truncated to its initial,
    and any other span is replaced with a placeholder for its kind, such as ``[EMAIL]``.

    Null text is treated as empty and has no spans. An entity present in every document has zero
    information content, so no term discloses it. Returns one row per input row, regardless of id.
    """
    text, term = F.col("text"), F.col("term")
    disclosing_terms = (
        compute_term_disclosure(docs, policy)
        .filter(F.col("disclosure") >= min(policy.generalise_from, policy.remove_from))
        .select("term", (F.col("disclosure") >= policy.remove_from).alias("goes"))
    )
    rows = docs.select(pack_row(), *row_key(), text_or_empty())
    terms_by_row = (
        size_aware_lookup_join(
            rows.select(*ROW_KEY, _explode_distinct_terms(text)),
            disclosing_terms,
            ["term"],
            "inner",
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.when(~F.col("goes"), term)).alias(GENERALISED),
            F.collect_set(F.when(F.col("goes"), term)).alias(REMOVED),
        )
    )
    spans = F.concat(
        *(_entity_spans(text, detector) for detector in policy.detectors),
        *(_term_spans(text, kind) for kind in (GENERALISED, REMOVED)),
    )
    masked = (
        size_aware_lookup_join(rows, terms_by_row, ROW_KEY)
        .select("row", "text", expand_struct(F.struct(spans.alias("spans"))))
        .withColumn("clean_text", _mask(text, F.col("spans")))
    )
    return unpack_with_results(masked, ("spans", "clean_text"))


def _explode_distinct_terms(text: Column) -> Column:
    terms = F.regexp_extract_all(F.lower(text), F.lit(f"{LETTER}+"), 0)
    return F.explode(F.array_distinct(terms)).alias("term")


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct ``text`` with its hash ``doc``, and the number of distinct texts.

    Only texts with duplicates go through ``distinct()``.
    """
    texts = docs.select(F.xxhash64(text_or_empty()).alias("doc"), text_or_empty())
    hash_counts = materialize(texts.groupBy("doc").agg(F.count("*").alias("copies")))
    flagged = size_aware_lookup_join(texts, hash_counts.filter("copies > 1"), ["doc"])
    deduplicated = flagged.filter("copies IS NULL").union(
        flagged.filter("copies > 1").distinct()
    )
    return deduplicated.drop("copies"), hash_counts.count()


def _find_mentions(text: Column, detector: Detector) -> Column:
    """Return valid matches as spans with an empty kind and ``entity``, a normalized-value hash."""

    def to_mention(match: Column) -> Column:
        normalized = F.lower(F.regexp_replace(match["value"], r"[\x20()-]", ""))
        entity = F.xxhash64(F.lit(detector.kind), normalized).alias("entity")
        offsets = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(F.lit("").alias("kind"), *offsets, entity)

    mentions = F.transform(_find_valid_matches(text, detector), to_mention)
    return F.when(text.rlike(detector.hint), mentions).otherwise(F.array())


def _find_valid_matches(text: Column, detector: Detector) -> Column:
    matches = locate_all(text, F.lit(detector.pattern))
    return F.filter(matches, lambda match: detector.accepts(match["value"]))


def _build_spans(kind: str, should_search: Column, matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        offsets = (match[name].alias(name) for name in ("start", "end"))
        return F.struct(F.lit(kind).alias("kind"), *offsets)

    return F.when(should_search, F.transform(matches, to_span)).otherwise(F.array())


def _entity_spans(text: Column, detector: Detector) -> Column:
    return _build_spans(
        detector.kind, text.rlike(detector.hint), _find_valid_matches(text, detector)
    )


def _term_spans(text: Column, kind: str) -> Column:
    """Return the spans of the terms listed in the array column named by ``kind``."""
    pattern = F.format_string(
        f"(?iu)(?<!{LETTER})(?:%s)(?!{LETTER})", F.array_join(kind, "|")
    )
    return _build_spans(kind, F.array_size(kind) > 0, locate_all(text, pattern))


def _mask(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its mask.

    Substrings are read from short blocks to avoid rescanning the full text from the start.
    """

    def apply_masks(blocks: Column, mask_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_indices = F.sequence(
                *((offset / BLOCK_CHARS).cast("int") for offset in (start, end))
            )
            block_text = F.array_join(
                F.transform(block_indices, lambda i: F.get(blocks, i)), ""
            )
            return F.substring(block_text, start % BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            initial = F.concat(slice_text(span["start"], span["start"] + 1), F.lit("…"))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            next_start = F.coalesce(
                F.get(mask_spans, i + 1)["start"], F.size(blocks) * BLOCK_CHARS
            )
            replacement = F.when(span["kind"] == GENERALISED, initial).otherwise(
                placeholder
            )
            return F.concat(replacement, slice_text(span["end"], next_start))

        prefix = slice_text(F.lit(0), mask_spans[0]["start"])
        return F.concat(
            prefix, F.array_join(F.transform(mask_spans, build_segment), "")
        )

    outer_spans = drop_nested_intervals(spans, lambda span: span["kind"] == GENERALISED)
    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    masked = let(
        text_blocks,
        lambda blocks: let(
            outer_spans, lambda mask_spans: apply_masks(blocks, mask_spans)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
