"""PII detection and redaction: regexes find candidates, checksums validate them, and context words adjust their score.

Both operations run in a single pass without a shuffle, in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.llm.arrays import to_python_list
from musterbook.llm.blocks import apply_block_udf, sanitize_text

CONTEXT_CHARACTERS = 48
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that suggest a match is a false positive.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "build",
        "dummy",
        "example",
        "invoice",
        "isbn",
        "order",
        "sample",
        "serial",
        "version",
    }
)


class Span(NamedTuple):
    """A validated match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    Attributes:
        pattern: regex whose leftmost non-overlapping matches are the candidates.
        confirm: validator that accepts or rejects a match. Substrings of a rejected match are not retried.
        score: base confidence of a validated match, before context adjustments.
        context: space-separated words that raise the score when they appear near a match.
        needs: prefilter character class that occurs in every match, used to quickly skip texts without it.
        opening_run: the class ``c`` if the pattern starts with ``c+``, to avoid rescanning a long run of ``c``.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    needs: str = "[0-9]"
    opening_run: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated matches with their scores."""
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.opening_run}){self.pattern}")
            if self.opening_run
            else regex
        )
        end = 0
        while match := regex.match(text, end) or run_start_regex.search(text, end):
            start, end = match.span()
            if self.confirm(match[0]):
                yield Span(self.kind, start, end, self._score_at(text, start, end))

    def _score_at(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        words = set(re.findall(r"[^\W\d_]+", context_text.lower()))
        boosted = bool(words.intersection(self.context.split()))
        penalized = bool(words & NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                self.score
                + CONTEXT_BONUS * boosted
                - NEGATIVE_CONTEXT_PENALTY * penalized,
                1.0,
            ),
            2,
        )


def is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(match: str) -> bool:
    """Return whether the match has 15 to 34 non-space characters and passes the ISO 13616 mod-97 check."""
    compact = match.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(match: str) -> bool:
    """Return whether a nine-digit match passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(match), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_social_security_number(match: str) -> bool:
    """Return whether the area, group and serial numbers are all in valid SSN ranges."""
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ip_address(match: str) -> bool:
    """Return whether every octet is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def is_phone_number(match: str) -> bool:
    """Return whether the match has 9 to 15 digits."""
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_BANK_CONTEXT_WORDS = "account bank banco banque compte cuenta konto transfer wire"

# Pattern and validation suffice for these kinds: negative context never drops them below the default threshold.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        confirm=bool,
        score=0.9,
        context="contact correo courriel email mail mailto write",
        needs="@",
        opening_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        confirm=is_ip_address,
        score=0.7,
        context="address adresse client dirección host ip login server",
        opening_run="[0-9]",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9]([\x20-]?[0-9])+",
        confirm=is_card_number,
        score=0.75,
        context="amex card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=is_phone_number,
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}([A-Z0-9]{11,30}|( [A-Z0-9]{4}){2,7}( [A-Z0-9]{1,3})?)\b",
        confirm=is_iban,
        score=0.85,
        context=f"iban {_BANK_CONTEXT_WORDS}",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.5,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="routing",
        pattern=r"\b[0-9]{9}\b",
        confirm=is_routing_number,
        score=0.25,
        context=f"aba routing {_BANK_CONTEXT_WORDS}",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+.-])(?<![0-9] )(\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirm=is_phone_number,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column with the spans (kind, start, end, score) that score at least ``min_score``.

    Spans are sorted by start, with ties broken by the order of ``recognizers``; different kinds may overlap. Null or
    empty texts have no spans, and long texts are not truncated. All rows are kept, including duplicates. An existing
    ``pii`` column is replaced, and other columns pass through unchanged. Empty input returns no rows.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "score": pa.float64(),
            }
        )
        prefiltered = _prefilter_texts(texts, recognizers)
        return pa.array(
            [
                _find_spans(text, recognizers, min_score) if may_match else []
                for text, may_match in prefiltered
            ],
            pa.list_(span_type),
        )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(
        "pii", apply_block_udf(detect_batch, return_type, sanitize_text(text_col))
    )


def redact_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans ``find_pii`` detects with tags like ``<EMAIL>``. Overlapping spans share the first one's tag.

    Null texts stay null; other edge cases are handled as in ``find_pii``.
    """

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for span in _find_spans(text, recognizers, min_score):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact_text(text) if may_match else text
                for text, may_match in _prefilter_texts(texts, recognizers)
            ],
            pa.string(),
        )

    redacted = apply_block_udf(redact_batch, "string", sanitize_text(text_col))
    return docs.withColumn(text_col, F.when(column(text_col).isNotNull(), redacted))


def _prefilter_texts(
    texts: pa.Array, recognizers: Sequence[Recognizer]
) -> Iterator[tuple[str, bool]]:
    """Pair each text with a flag indicating whether any recognizer could match it."""
    prefilter_pattern = "|".join(
        sorted({recognizer.needs for recognizer in recognizers})
    )
    return zip(
        to_python_list(texts),
        to_python_list(pc.match_substring_regex(texts, prefilter_pattern)),
    )


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans = [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span.score >= min_score
    ]
    return sorted(spans, key=lambda span: span.start)
