"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries
from panelcast.llm.pii import Detector, Policy, sanitise, compute_term_disclosure
from panelcast.operators import keyed
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text
from tests.panels import get_final_plan, rows_of


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detected_spans_match_reference_regexes(spark):
    fragments = [*"aZ@.-+ ()\n_é😀019", "255", "256", "a@b.c", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f 0000000000000000000001.2.3.4 99999999999999999999.1.1.1 1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    sanitised_df = sanitise(documents(spark, texts), Policy(min_support=10**6))
    spans = [
        [tuple(span) for span in row[1]]
        for row in rows_of(sanitised_df, "doc_id", "spans")
    ]
    assert spans == [reference_pii_spans(text) for text in texts]
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_masks_full_spans_including_overlaps(spark):
    expected_by_text = {
        "😀 a@example.com, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "root@10.0.0.2": "[EMAIL]",
        "+1 555 010 0199@example.com!": "[PHONE][EMAIL]!",
        "4111-1111-1111-1111, 4111-1111-1111-1112": "[CARD], 4111-1111-1111-1112",
        "1" * 100_000
        + " "
        + "a" * 100_000
        + "@": "1" * 100_000
        + " "
        + "a" * 100_000
        + "@",
        "b@example.com😀\n" * 20_000: "[EMAIL]😀\n" * 20_000,
        "😀é\n" * 999
        + "c@example.com"
        + "😀é\n" * 999: "[EMAIL]".join(["😀é\n" * 999] * 2),
    }
    sanitised_df = sanitise(documents(spark, list(expected_by_text)))
    assert [text for _, text in rows_of(sanitised_df, "doc_id", "clean_text")] == list(
        expected_by_text.values()
    )


@pytest.fixture(scope="module")
def gossip(spark):
    """Build a corpus where a surname always, and a town usually, co-occurs with one email."""
    return documents(
        spark,
        [
            *(
                f"{make_random_text(n, 3)} the Quillfeather of Ambleford q@example.com"
                for n in range(4)
            ),
            "the mill at AMBLEFORD, not Amblefordshire",
            *["the Copyright desk c@example.com"] * 5,
            *(f"the {make_random_text(n, 9)}" for n in range(10, 100)),
        ],
    )


def test_disclosure_is_pmi_divided_by_entity_self_information(gossip):
    def expected_disclosure(doc_frequency: int) -> float:
        # Five of the 100 rows have the same text, leaving 96 after deduplication.
        return math.log((4 / doc_frequency) / (4 / 96)) / math.log(96 / 4)

    expected = {
        "ambleford": expected_disclosure(5),
        "of": 1,
        "quillfeather": 1,
        "the": 0,
    }
    assert dict(compute_term_disclosure(gossip).collect()) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("broadcast_limit", [keyed.MAX_BROADCAST_BYTES, -1])
def test_disclosing_terms_are_removed_or_generalised(
    gossip, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    rows = rows_of(sanitise(gossip), "doc_id", "text", "clean_text")
    assert rows[0][2] == f"{make_random_text(0, 3)} the [REMOVED] [REMOVED] A… [EMAIL]"
    assert rows[4][2] == "the mill at A…, not Amblefordshire"
    assert rows[5][2] == "the Copyright desk [EMAIL]"
    assert all(text == clean_text for _, text, clean_text in rows[10:])


def test_removes_disclosing_term_regardless_of_distance_from_entity(spark):
    texts = [
        f"Quillfeather {make_random_text(n, 300)} q@example.com 10.0.0.1"
        for n in range(3)
    ]
    sanitised_df = sanitise(
        documents(spark, [*texts, *(make_random_text(n, 9) for n in range(10, 40))])
    )
    assert rows_of(sanitised_df, "doc_id", "clean_text")[:3] == [
        (n, f"[REMOVED] {make_random_text(n, 300)} [EMAIL] [IP]") for n in range(3)
    ]


def test_detects_disclosing_terms_despite_duplicates_and_identical_context(spark):
    signature = f"{make_random_text(99, 10)} quillfeather"
    texts = [f"{make_random_text(n, 5)} {signature} q@example.com" for n in range(4)]
    texts += [*[texts[0]] * 5, *(make_random_text(n, 9) for n in range(10, 40))]
    disclosure = dict(compute_term_disclosure(documents(spark, texts)).collect())
    assert disclosure == pytest.approx(dict.fromkeys(signature.split(), 1), abs=1e-12)


def test_custom_entity_in_every_document_is_masked_without_removing_terms(spark):
    docs_df = documents(spark, [f"ward {letter} case-17" for letter in "abc"])
    sanitised_df = sanitise(docs_df, Policy([Detector("case", "case-[0-9]+")]))
    assert rows_of(sanitised_df, "clean_text") == [
        (f"ward {letter} [CASE]",) for letter in "abc"
    ]


def test_preserves_edge_case_rows_and_handles_empty_input(unruly, nothing):
    sanitised_df = sanitise(unruly)
    assert (
        sanitised_df.where(
            "clean_text = coalesce(text, '') AND size(spans) = 0"
        ).count()
        == 8
    )
    assert sorted(sanitised_df.columns) == sorted(unruly.columns)
    assert sanitise(nothing).isEmpty()


def test_query_hashes_spans_without_python_udfs(spark, medium_chain):
    report_df = queries.pii_sanitisation(spark, medium_chain)
    texts = (
        pq.read_table(f"{medium_chain}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(report_df))
    for row, text in zip(rows_of(report_df), texts, strict=True):
        spans_str = ",".join(
            "{}:{}:{}".format(*span) for span in reference_pii_spans(text)
        )
        counts = [spans_str.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        ]
