"""PII detection and redaction tests. All addresses and numbers are synthetic or well-known sample values."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm import pii, queries
from tests.llm import made_up, plain
from tests.support import assert_same_rows, collect_rows


def luhn(match: str) -> bool:
    digits = re.sub(r"\D", "", match)
    total = sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and total % 10 == 0


PII_VALIDATORS = {
    "email": lambda match: True,
    "ip": lambda match: max(map(int, match.split("."))) <= 255,
    "card": luhn,
    "phone": lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
}


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (recognizer.kind, match)
        for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
        for match in re.finditer(recognizer.pattern, text)
    ]
    return sorted(
        [
            (kind, *match.span())
            for kind, match in matches
            if PII_VALIDATORS[kind](match[0])
        ],
        key=lambda span: span[1],
    )


def get_pii_scores(text: str) -> dict[str, float]:
    spans = [span for recognizer in pii.RECOGNIZERS for span in recognizer.spans(text)]
    return {f"{span.kind} {text[span.start : span.end]}": span.score for span in spans}


def test_pii_report_matches_regex_reference(spark, corpus):
    expected = []
    for doc_id, text in made_up.read(corpus, "documents", "doc_id", "text"):
        spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in PII_VALIDATORS]
        expected.append(
            (
                doc_id,
                *counts,
                plain.sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_same_rows(
        queries.personal_data(spark, corpus).drop("spans", "top_score"), expected
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "_", "@", ".", "-", " ", "+", "1", "0", "256", "a@b.c", "1.2.3"]
        ),
        max_size=30,
    )
)
def test_optimized_scan_matches_regex_reference(parts):
    text = "".join(parts)
    actual = [
        span[:3]
        for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
        for span in recognizer.spans(text)
    ]
    assert sorted(actual) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", {"card 4111 1111 1111 1111": 0.75}),
        ("Visa 4111-1111-1111-1111", {"card 4111-1111-1111-1111": 1.0}),
        ("order 4111111111111111", {"card 4111111111111111": 0.55}),
        ("4111 1111 1111 1112", {}),
        ("7 4111 1111 1111 1111", {}),
        ("GB82 WEST 1234 5698 7654 32", {"iban GB82 WEST 1234 5698 7654 32": 0.85}),
        ("GB83WEST12345698765432", {}),
        ("version 1.2.3.4", {"ip 1.2.3.4": 0.5}),
        ("0000255.1.1.1 and 1.1.1.2550", {"ip 0000255.1.1.1": 0.7}),
        ("123456780", {"routing 123456780": 0.25}),
        ("routing no. 123456780 or 123456781", {"routing 123456780": 0.6}),
        ("call (555) 010-9999", {"local_phone (555) 010-9999": 0.65}),
        ("SSN 078-05-1120, not 666-05-1120", {"ssn 078-05-1120": 0.85}),
    ],
)
def test_checksum_validation_and_context_scoring(text, expected):
    assert get_pii_scores(text) == expected


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert get_pii_scores("a" * 300_000 + "@ " + "9" * 300_000 + ".1.1.1") == {}
    assert time.process_time() - start_time < 20


def test_low_confidence_spans_require_context_and_redaction_handles_overlaps(spark):
    texts = [
        "123456780",
        "bank 123456780.",
        "é 4111111111111111@a.bc é",
        "nothing",
        "",
        None,
    ]
    docs_df = spark.createDataFrame(
        [(text, "own") for text in texts], "text string, pii string"
    )
    assert [len(row.pii) for row in pii.find_pii(docs_df).collect()] == [
        0,
        1,
        2,
        0,
        0,
        0,
    ]
    redacted = ["123456780", "bank <ROUTING>.", "é <EMAIL> é", "nothing", "", None]
    assert collect_rows(pii.redact_pii(docs_df)) == [(text, "own") for text in redacted]
