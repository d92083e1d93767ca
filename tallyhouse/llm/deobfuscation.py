"""Transducers that deobfuscate identifiers while tracking character offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

from tallyhouse.llm.top_level_domains import TOP_LEVEL_DOMAINS

type Edit = tuple[int, int, str]
"""The start offset, end offset and replacement text of a source span."""
type Transducer = Callable[[str], Iterator[Edit]]

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    [
        *zip(
            "аеіјкморсѕтухһԁАВЕІЈКМНОРСЅТУХ",
            "aeijkmopcstyxhdABEIJKMHOPCSTYX",
            strict=True,
        ),
        *zip("αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeikvoptuxABEZHIKMNOPTYX", strict=True),
        *zip("‐‑‒–−。", "-----.", strict=True),
    ]
)

# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|point|punto)"

_NON_ASCII = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
_NUMERAL = re.compile(rf"\b(?:[0-9]+|{'|'.join(_DIGITS)})\b")
_NUMBER = re.compile(
    rf"{_NUMERAL.pattern}(?:[ ().\[\]-]{{1,3}}(?:{_DOT}[ )\]]{{1,2}})?{_NUMERAL.pattern})++"
)
_BRACKETED_SEPARATOR = re.compile(
    rf"[(\[{{<] ?(?:(?P<at>{_AT}|@)|{_DOT}|\.) ?[)\]}}>] ?"
)
_SPELLED_SEPARATOR = re.compile(
    rf" (?<=[a-z0-9] )(?:(?P<sign>@)|(?P<at>{_AT})|{_DOT}) (?=[a-z0-9])"
)
_OBFUSCATED_DOMAIN = re.compile(
    rf"[a-z0-9.-]{{1,253}}+(?: {_DOT} | ?[(\[{{<] ?(?:{_DOT}|\.) ?[)\]}}>] ?)[a-z]"
)
_LAST_LABEL = re.compile(r"(?:xn--[a-z0-9-]{1,59}+|[a-z]{2,63}+)\b")
_LABEL_WITH_SEPARATOR = re.compile(
    rf"[a-z0-9-]{{1,63}}+(?:\.| {_DOT} | ?[(\[{{<] ?(?:{_DOT}|\.) ?[)\]}}>] ?)"
)
_MAX_LABELS = 8

# Many top-level domains are English words too, as in "at this point in time" and "at some point you will".
_DETERMINER = "(?:a|the|this|that|some|any|one|no|each|every|which|what|another)"
_SHORT_WORD = r"(?:am|as|at|be|by|do|in|is|it|me|mr|ms|my|no|so|to)\b"
_LONGER_WORD = r"(?!(?:com|org|net|edu|gov|info|biz)\b)[a-z]{3}"
_NOUN_PHRASE = re.compile(
    rf"(?<= at )(?:(?:{_DETERMINER} (?:dot|point)|[0-9]+ point) (?={_SHORT_WORD}|{_LONGER_WORD})"
    rf"|[a-z-]+ point (?={_SHORT_WORD}))"
)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Map homoglyphs, full-width and styled forms and Unicode digits to ASCII, and remove invisible characters."""
    for match in _NON_ASCII.finditer(text):
        if (replacement := _to_ascii(match[0])) is not None:
            yield match.start(), match.end(), replacement


@lru_cache(maxsize=2**16)
def _to_ascii(character: str) -> str | None:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else None


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits in a sequence of numerals with digits, and a leading "plus" with "+".

    A single digit word at either end of a sequence is left unchanged: "one 4111..." and "un 4111..." are ordinary prose.
    """
    lowered = _lower_preserving_length(text)
    for number in _NUMBER.finditer(lowered):
        numerals = list(_NUMERAL.finditer(lowered, *number.span()))
        digit_words = [numeral for numeral in numerals if numeral[0] in _DIGITS]
        if len(digit_words) > 1 or (
            digit_words and digit_words[0] not in (numerals[0], numerals[-1])
        ):
            if lowered.endswith("plus ", 0, number.start()):
                yield number.start() - len("plus "), number.start(), "+"
            yield from (
                (word.start(), word.end(), _DIGITS[word[0]]) for word in digit_words
            )


def read_spoken_marks(text: str) -> Iterator[Edit]:
    """Normalize standalone "dot" and "@". Replace "at" only before an obfuscated domain with a valid TLD."""
    lowered = _lower_preserving_length(text)
    for match in _SPELLED_SEPARATOR.finditer(lowered):
        if not match["at"] or _is_obfuscated_domain(lowered, match.end()):
            yield match.start(), match.end(), (
                "@" if match["at"] or match["sign"] else "."
            )


def _is_obfuscated_domain(text: str, position: int) -> bool:
    if not _OBFUSCATED_DOMAIN.match(text, position):
        return False
    noun_phrase = _NOUN_PHRASE.match(text, position)
    for _ in range(_MAX_LABELS):
        if not (match := _LABEL_WITH_SEPARATOR.match(text, position)):
            break
        position = match.end()
        if noun_phrase and position == noun_phrase.end():
            continue
        if (label := _LAST_LABEL.match(text, position)) and label[
            0
        ] in TOP_LEVEL_DOMAINS:
            return True
    return False


def read_bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace separators such as "[at]", "(dot)" and "[.]" with "@" or ".", removing one space on either side."""
    previous_end = 0
    for match in _BRACKETED_SEPARATOR.finditer(_lower_preserving_length(text)):
        has_leading_space = text.endswith(" ", previous_end, match.start())
        yield match.start() - has_leading_space, match.end(), (
            "@" if match["at"] else "."
        )
        previous_end = match.end()


def _lower_preserving_length(text: str) -> str:
    """Lowercase the text without changing its length. Only the dotted capital I has a longer lowercase form."""
    return text.replace("İ", "I").lower()


TRANSDUCERS: tuple[Transducer, ...] = (
    fold_homoglyphs,
    read_spelled_digits,
    read_spoken_marks,
    read_bracketed_marks,
)


@dataclass(frozen=True)
class NormalizedText:
    """Normalized text with the offset alignments produced by each transducer."""

    text: str
    alignments: list[list[tuple[int, int, int, int]]]
    """For each transducer, the ``(output_start, output_end, source_start, source_end)`` of every edit."""

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the original text."""
        for edits in reversed(self.alignments):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    _, output_end, source_start, source_end = edits[
        bisect_right(edits, position, key=lambda edit: edit[0]) - 1
    ]
    source_position = source_end + position - output_end
    return (
        (source_start, source_end)
        if position < output_end
        else (source_position, source_position + 1)
    )


def normalize(text: str) -> NormalizedText:
    """Apply the transducers in order. Text with no obfuscation is returned with no alignments."""
    alignments = []
    for transducer in TRANSDUCERS:
        parts, edits = [], [(0, 0, 0, 0)]
        for start, end, replacement in transducer(text):
            _, output_offset, _, source_offset = edits[-1]
            parts += (text[source_offset:start], replacement)
            output_offset += start - source_offset
            edits.append((output_offset, output_offset + len(replacement), start, end))
        if parts:
            text = "".join(parts) + text[edits[-1][3] :]
            alignments.append(edits)
    return NormalizedText(text, alignments)
