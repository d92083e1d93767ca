"""Tests for PII detection and redaction. All emails, IP addresses, card numbers and phone numbers are fictitious."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.corpus import counted, documents, make_edge_case_rows

FRAGMENTS = [
    *"a.@-+ (0",
    "b.org",
    "1.2",
    "255.",
    "256",
    "007",
    "4111 1111",
    "1111",
    "+49",
]
FRAGMENTS += [" at ", "[dot]", "two ", "１"]


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


@settings(deadline=None, database=None, derandomize=True, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    expected = []
    for kind, (pattern, is_valid) in REFERENCE_RULES.items():
        expected += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == expected
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)example(DOT)org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jo@еxаmple​.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot two dot 17"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+49 drei null 5550 1234"),
    ],
)
def test_obfuscated_identifier_span_maps_to_original_offsets(kind, disguised):
    text = f"İ 😀 ﬁrst​ (dot) see {disguised}, thanks"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguised,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one",
        "We met at the dot on the map",
        "one or two, at most three",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "domain",
    [
        *(
            f"example dot {tld}"
            for tld in ("nl", "it", "ca", "ch", "JP", "dev", "in", "museum", "xn--p1ai")
        ),
        "example point ch",
        "one dot nl",
        "a dot example dot it",
    ],
)
def test_detects_spelled_out_email_with_any_valid_tld(domain):
    text = f"Write to jo at {domain} today"
    assert find_spans(text) == [("email", len("Write to "), text.index(" today"), True)]


@pytest.mark.parametrize(
    "text",
    [
        "We are at this point in time",
        "And at some point you stop",
        "Look at the dot in the middle",
        "Water at boiling point is hot",
        "It stands at 3 point one",
        "jo at example dot nowhere",
    ],
)
def test_spelled_out_email_detection_ignores_prose_and_unknown_tlds(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@a", "a@", "+1 ", "one ", " at a dot", "[at]", "я"]
)
def test_scans_adversarial_text_in_linear_time(unit):
    assert ("email", 0, 14, False) in find_spans("jo@example.org, " + unit * 50_000)


def test_redaction_handles_edge_case_rows(spark, no_documents):
    rows = [
        (1, "Ask jo [at] example.org or call +1 202 555 0143."),
        *make_edge_case_rows(),
    ]
    expected = [
        (1, "Ask <EMAIL> or call <PHONE>."),
        *((doc_id, text or "") for doc_id, text in make_edge_case_rows()),
    ]
    assert counted(
        redact_personal_data(documents(spark, rows)), "doc_id", "text"
    ) == Counter(expected)
    assert find_personal_data(no_documents).isEmpty()
