"""Helpers for column names derived from data, which may contain dots or differ only in case."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Backtick-quote `name` so that a dot, as in `rating_0.5`, is not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote(name))


def number_label(value: float) -> str:
    """Format a number as its shortest decimal string with at least one decimal: 0.5, 3.25, 10.0."""
    return np.format_float_positional(value, trim="0")


def deduplicate_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a case-insensitively unique column name that is not in `taken`.

    The first occurrence keeps its name; later ones get the suffix `__2`, `__3` and so on.
    """
    used_names = {name.upper().lower() for name in taken}
    names_by_key = {}
    for key in keys:
        name, suffix = key, 1
        while not name or name.upper().lower() in used_names:
            suffix += 1
            name = f"{key}__{suffix}"
        used_names.add(name.upper().lower())
        names_by_key[key] = name
    return names_by_key
