"""Column helpers for values in semi-structured JSON records.

A record is a `map<string, variant>` and a cell is one of its values. This preserves distinctions
that an inferred struct loses: keys that differ only in case, a string versus a list of strings,
and a key set to JSON null (a variant null) versus a missing key (SQL null).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    reduce,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    variant_get,
    when,
)

RECORD_TYPE = "map<string,variant>"


def cell(record: Column | str, key: str) -> Column:
    """Return the value for `key`, or null if the key is missing."""
    return try_element_at(record, lit(key))


def first_present(record: Column | str, keys: Column) -> Column:
    """Return the value of the first key in `keys` that exists, even if it is JSON null."""
    null_variant = lit(None).cast("variant")
    return reduce(
        keys, null_variant, lambda acc, key: coalesce(acc, try_element_at(record, key))
    )


def has_any_key(record: Column | str, *keys: str) -> Column:
    """Check whether the record contains any of the keys. False for a null record."""
    return isnotnull(coalesce(*(cell(record, key) for key in keys)))


def is_filled(value: Column) -> Column:
    """Check whether the value is neither SQL null nor JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_array(value: Column) -> Column:
    """Check whether the value is a JSON array of any element type."""
    return schema_of_variant(value).startswith("ARRAY")


def is_string_list(value: Column) -> Column:
    """Check whether the value is a JSON array that is empty or contains only strings."""
    return forall(try_variant_get(value, "$", "array<variant>"), is_string)


def classify_cell(value: Column) -> Column:
    """Classify the value as `null` (including a missing key), `string`, `list` or `other`.

    Only arrays of strings count as `list`.
    """
    return (
        when(~is_filled(value), "null")
        .when(is_string(value), "string")
        .when(is_string_list(value), "list")
        .otherwise("other")
    )


def as_string(value: Column) -> Column:
    """Return the value as a string, or null if it is not a JSON string."""
    return when(is_string(value), variant_get(value, "$", "string"))


def as_list(value: Column) -> Column:
    """Return a string list as an array, wrapping a single string. Other types yield null."""
    return when(is_string(value), array(variant_get(value, "$", "string"))).when(
        is_string_list(value), variant_get(value, "$", "array<string>")
    )


def flatten_list(value: Column) -> Column:
    """Join a string list with spaces. Strings pass through unchanged; other types yield null."""
    return array_join(as_list(value), " ")
