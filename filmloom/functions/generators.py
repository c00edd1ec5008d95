"""Generator expressions that produce rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, named_struct


def build_struct(fields: Mapping[str, object]) -> Column:
    """Build a struct from a mapping of field names to Columns or literals."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))


def explode_rows(rows: Sequence[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of column names to Columns or literals."""
    return inline(array(*(build_struct(row) for row in rows)))


def pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. A filter on a generator's output stays above the generator.
    """
    return explode(array(expression))
