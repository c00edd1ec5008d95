"""Helpers for array and map columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, reduce


def collection_literal(value: list | tuple | dict, type_name: str) -> Column:
    """Build a single literal from a list or string-keyed dict, avoiding per-element expressions."""
    return from_json(lit(json.dumps(value)), type_name)


def array_sum(array_col: Column | str, type_name: str = "bigint") -> Column:
    """Sum an array, returning 0 if it is empty. The array must not contain nulls."""
    return reduce(array_col, lit(0).cast(type_name), lambda acc, x: acc + x)
