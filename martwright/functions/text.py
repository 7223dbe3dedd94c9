"""Text comparisons that ignore case and trailing spaces, matching the source database."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    rtrim,
    sha2,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from martwright.functions.rules import any_of

CODE_LENGTH = 5


def normalize_text(text: Column | str) -> Column:
    """Lowercase and right-trim text for use in comparisons and join keys."""
    return lower(rtrim(text))


def canonicalize_code(text: Column | str) -> Column:
    """Uppercase and right-trim a code to get the canonical form shown in reports."""
    return upper(rtrim(text))


def _normalize_values(values: Iterable[str]) -> list[str]:
    return [value.rstrip(" ").lower() for value in values]


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Return true if the text equals any of the values."""
    return normalize_text(text).isin(_normalize_values(values))


def starts_with_any(text: Column | str, prefixes: Iterable[str]) -> Column:
    """Return true if the text starts with any of the prefixes."""
    normalized = normalize_text(text)
    return any_of(
        normalized.startswith(prefix) for prefix in _normalize_values(prefixes)
    )


def like_any(text: Column | str, patterns: Iterable[str]) -> Column:
    """Return true if the text matches any LIKE pattern (% for any string, _ for any character).

    The patterns are combined into a single regex, so the text is normalized only once.
    """
    regexes = [_like_to_regex(pattern) for pattern in _normalize_values(patterns)]
    return (
        normalize_text(text).rlike(rf"(?s)\A(?:{'|'.join(regexes)})\z")
        if regexes
        else lit(False)
    )


def _like_to_regex(pattern: str) -> str:
    return "".join(
        {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in pattern
    )


def is_blank(text: Column | str) -> Column:
    """Return true if the text is empty or contains only spaces. Null is not considered blank."""
    return rtrim(text) == ""


def null_if_blank(text: Column) -> Column:
    """Replace blank text with null."""
    return when(~is_blank(text), text)


def space_if_null(text: Column | str) -> Column:
    """Replace null with a single space, the marts' placeholder for a missing value."""
    return coalesce(text, lit(" "))


def strip_code_modifier(code: Column | str) -> Column:
    """Strip the trailing modifier from a procedure code, e.g. '76000 TC' becomes '76000'."""
    return substring(code, 1, CODE_LENGTH)


def clean_tokens(tokens: Column) -> Column:
    """Trim and uppercase array elements, dropping nulls and empty strings."""
    cleaned = transform(tokens, lambda token: upper(trim(token)))
    return F.filter(cleaned, lambda token: token != "")


def hash_columns(*col_names: str) -> Column:
    """Return a 128-bit hash of the columns' exact values, including nulls."""
    serialized = to_json(array(*(col(name).cast("string") for name in col_names)))
    return unhex(substring(sha2(serialized, 256), 1, 32))
