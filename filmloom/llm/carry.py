"""Helpers for passing a caller's columns through an operator, regardless of their names.

The columns are packed into one struct to avoid name collisions with the operator's own columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from filmloom.functions.names import column

PASSTHROUGH_COLUMN = "carried"


def pack_passthrough(
    docs: DataFrame, keep: Sequence[str], **named_exprs: Column
) -> DataFrame:
    """Select the `keep` columns as a single struct, followed by the named expressions."""
    aliased_exprs = (expr.alias(name) for name, expr in named_exprs.items())
    return docs.select(
        struct(*map(column, keep)).alias(PASSTHROUGH_COLUMN), *aliased_exprs
    )


def unpack_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the passthrough columns, then `result_cols`, which replace any of the same name."""
    reserved_names = {name.lower() for name in result_cols}
    passthrough_cols = (
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in reserved_names
    )
    return df.select(
        *(col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_cols),
        *result_cols
    )
