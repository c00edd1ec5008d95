"""Regex matching, normalization and similarity functions for free text."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
    try_divide,
)


def adapt_pattern(pattern: str, ignore_case: bool = False) -> str:
    r"""Adapt a regex for use on crawled text.

    `\s` matches any Unicode whitespace, including no-break spaces, and `.` matches everything but
    a line feed. Digit classes and case folding remain ASCII-only.
    """
    flags = "(?di)" if ignore_case else "(?d)"
    return flags + pattern.replace(r"\s", r"\p{IsWhite_Space}")


def contains_any(text: Column, *patterns: str, ignore_case: bool = False) -> Column:
    """Check whether any of the patterns occurs in the text."""
    return text.rlike(adapt_pattern("|".join(patterns), ignore_case))


def first_match(text: Column, *patterns: str, ignore_case: bool = False) -> Column:
    """Return the leftmost match of any pattern, or null. Ties are resolved by pattern order."""
    return regexp_substr(text, lit(adapt_pattern("|".join(patterns), ignore_case)))


def extract_group(text: Column, pattern: str, group: int) -> Column:
    """Extract a capture group from the first match, or null if it is empty or unmatched."""
    return nullif(regexp_extract(text, adapt_pattern(pattern), group), lit(""))


def count_characters(text: Column, characters: str) -> Column:
    """Count the total occurrences of a small set of ASCII characters."""
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), characters, text)
    return octet_length(text) - octet_length(stripped)


def text_shape(text: Column) -> Column:
    """Mask each run of letters as `a` and each run of digits as `9`, giving e.g. `$9.9a`."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")


def normalize_title(text: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces, and trim."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return trim(regexp_replace(lowercased, adapt_pattern(r"\s+"), " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for under three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return try_divide(
        intersection_size, array_size(left) + array_size(right) - intersection_size
    )
