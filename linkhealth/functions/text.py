"""String expressions that are locale-independent and apply no Unicode normalization."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    try_divide,
    try_url_decode,
    url_encode,
    when,
)

_REPLACEMENT_CHARACTER = "\ufffd"

# Punctuation that RFC 3986 allows unescaped in a path segment but that form encoding escapes.
_PATH_SAFE_CHARS = "!$&'()+,:;=@~"


def is_missing(text: Column) -> Column:
    """Check whether the text is null or empty. Never null."""
    return text.isNull() | (text == "")


def contains_any(text: Column, substrings: Iterable[str | Column]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def percent_encode(text: Column) -> Column:
    """Percent-encode the text for use as a single URL path segment."""
    encoded = replace(url_encode(text), lit("+"), lit("%20"))
    for char in _PATH_SAFE_CHARS:
        encoded = replace(encoded, lit(f"%{ord(char):X}"), lit(char))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode percent escapes once as UTF-8. Text with any invalid escape is returned unchanged.

    Spark's decoder is designed for form data: it turns "+" into a space and invalid byte sequences
    into replacement characters. Neither is correct for a URL path.
    """
    escaped = replace(text, lit("+"), lit("%2B"))
    without_replacements = regexp_replace(
        escaped, f"(?i){_REPLACEMENT_CHARACTER}|%EF%BF%BD", "_"
    )
    is_decodable = (
        text.contains("%")
        & ~text.rlike("%(?![0-9A-Fa-f]{2})")
        & ~try_url_decode(without_replacements).contains(_REPLACEMENT_CHARACTER)
    )
    return when(is_decodable, try_url_decode(escaped)).otherwise(text)


def ngrams(text: Column, size: int) -> Column:
    """Return the distinct n-grams of `size` code points; empty if the text is shorter than that."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}})).")))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
