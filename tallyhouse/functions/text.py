"""Text normalization and validation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, any_of, as_column

WHITESPACE = " \t\r\n"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim a code and lowercase its ASCII letters, returning null if the result is empty."""
    return ascii_lower(null_if_empty(trim(text)))


def collapse_whitespace(text: ColumnOrName, whitespace: str = WHITESPACE) -> Column:
    """Collapse each run of ``whitespace`` to a single space and trim, returning null if the result is empty."""
    # Most values are already single-spaced, and a substring check is much cheaper than a regex.
    needs_collapse = any_of(
        as_column(text).contains(substring)
        for substring in ("  ", *whitespace.replace(" ", ""))
    )
    collapsed = when(
        needs_collapse, regexp_replace(text, f"[{whitespace}]+", " ")
    ).otherwise(as_column(text))
    return null_if_empty(trim(collapsed))


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given characters from ``text``."""
    result = as_column(text)
    for character in characters:
        result = replace(result, lit(character))
    return result


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches a regex. Unlike ``$``, the anchor does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches the pattern, otherwise null."""
    return when(matches(text, pattern), text)
