"""Row filters with explicit null handling: a null condition does not silently drop a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from filmloom.functions.cells import is_filled, is_string
from filmloom.functions.names import column


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def filter_out_of_domain(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Return rows where `col` is null or not in `allowed`."""
    return drop_where(df, column(col).isin(*allowed))


def filter_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where the two columns differ or at least one is null."""
    return drop_where(df, column(left) == column(right))


def filter_blank(df: DataFrame, col: str) -> DataFrame:
    """Return rows where `col` is null or an empty string. Whitespace is not trimmed."""
    return drop_where(df, column(col) != "")


def filter_non_string(df: DataFrame, col: str) -> DataFrame:
    """Return rows where the JSON cell in `col` is populated but is not a string."""
    return df.filter(is_filled(column(col)) & ~is_string(column(col)))
