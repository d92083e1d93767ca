"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.deobfuscation import normalize
from tallyhouse.llm.workers import map_texts

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every IP address, card number and phone number is contained in a match of this pattern.
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][ ().0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each input row, sorted by kind (``PII_KINDS`` order), then position.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as code point offsets into the source text. Plain
    spans are the leftmost non-overlapping matches of their kind that pass validation. ``disguised`` spans match only
    after normalizing homoglyphs, spelled-out digits and words for "@" and "."; they never replace a plain span.

    Null and empty texts have no spans. IDs may be null or duplicated, and other columns are ignored. Runtime is linear
    in text length.
    """
    return map_texts(
        docs, lambda texts: [(find_spans(text),) for text in texts], _SPANS_SCHEMA
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like :func:`find_personal_data`, but also return ``text`` with each span replaced by a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Null text becomes an empty string.
    """

    def redact(text: str) -> tuple[list[Span], str]:
        spans, parts, cursor = find_spans(text), [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += (text[cursor : span.start], f"<{span.kind.upper()}>")
            cursor = max(cursor, span.end)
        return spans, "".join(parts) + text[cursor:]

    return map_texts(
        docs,
        lambda texts: [redact(text) for text in texts],
        f"{_SPANS_SCHEMA}, text string",
    )


def find_spans(text: str) -> list[Span]:
    spans = {span[:3]: span for span in _find_identifiers(text)}
    normalized = normalize(text)
    if normalized.alignments:
        for kind, start, end, _ in _find_identifiers(normalized.text):
            span = Span(kind, *normalized.source_span(start, end), disguised=True)
            spans.setdefault(span[:3], span)
    return sorted(
        spans.values(),
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _find_identifiers(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for numeric_match in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(text, *numeric_match.span())
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each domain and scanning backwards for the local part.

    A left-to-right search would be quadratic in word length.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(text[search_start : domain.start()][::-1]):
            yield Span("email", domain.start() - local_part.end(), domain.end())
        search_start = domain.end() if local_part else domain.start()


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _NON_DIGIT.sub("", candidate)
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_NON_DIGIT.sub("", candidate)) <= 15
