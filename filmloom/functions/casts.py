"""Strict parsing of CSV fields into numbers and dates.

Spark's built-in casts accept values that are invalid in source data (`1d`, `Infinity`, `2020-1`),
so each field must first match the exact format of its target type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import find_in_set, isnan, isnotnull, isnull, lit, when

# Strings that export tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted format for each type. Leading and trailing spaces are ignored.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}


def is_missing(text: Column) -> Column:
    """Check whether the field is null, empty or a null marker. Whitespace is not trimmed."""
    return isnull(null_if_missing(text))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null markers with null."""
    return when(find_in_set(text, lit(",".join(NULL_MARKERS))) == 0, text)


def try_parse_as(text: Column, type_name: str) -> Column:
    """Parse the field as a bigint, finite double or date, returning null if missing or invalid."""
    value = text.try_cast(type_name)
    is_valid = text.rlike(rf"\A *{TYPE_PATTERNS[type_name]} *\z")
    if type_name == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def field_error(text: Column, type_name: str, required: bool = False) -> Column:
    """Return `missing` for a missing required value, `unreadable` if unparseable, else null."""
    return when(is_missing(text), "missing" if required else None).when(
        isnull(try_parse_as(text, type_name)), "unreadable"
    )


def is_number(value: Column) -> Column:
    """Check whether a floating-point value is neither null nor NaN."""
    return isnotnull(value) & ~isnan(value)
