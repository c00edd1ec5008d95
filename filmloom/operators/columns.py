"""Operators for selecting, renaming and filling columns.

Spark ignores unknown columns in `drop` and `withColumnsRenamed`. Here they raise an error, so that
a source with a missing column fails fast instead of loading an incomplete table.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, transform, when

from filmloom.errors import SchemaError
from filmloom.functions.names import column, quote

MAX_NULL_FRACTION = Fraction(9, 10)


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing the missing columns. Names are case-sensitive."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")
    return df


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Names may contain dots."""
    return require_columns(df, cols).select([quote(name) for name in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that a new name may be another column's old name."""
    return require_columns(df, mapping).toDF(
        *(mapping.get(name, name) for name in df.columns)
    )


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    return require_columns(df, cols).drop(*cols)


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add `prefix` to every column name not in `exclude`."""
    return rename_columns(
        df, {name: prefix + name for name in df.columns if name not in exclude}
    )


def map_columns(
    df: DataFrame, cols: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply `func` to several columns of the same type. Use when all of them will be read.

    The plan contains the expression once instead of once per column, which keeps analysis fast
    and the generated code small enough for the JVM to compile.
    """
    if not cols:
        return df
    return expand_array_to_columns(df, transform(array(*map(quote, cols)), func), cols)


def expand_array_to_columns(
    df: DataFrame, values: Column, cols: Sequence[str]
) -> DataFrame:
    """Add or replace one column for each element of an array."""
    elements = {name: get("_values", index) for index, name in enumerate(cols)}
    return df.withColumn("_values", values).withColumns(elements).drop("_values")


def fill_nulls(df: DataFrame, value: object, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in the given columns with a constant."""
    filled = {name: coalesce(quote(name), lit(value)) for name in cols}
    return require_columns(df, cols).withColumns(filled)


def replace_sentinel_with_fallback(
    df: DataFrame, fallbacks: Mapping[str, str], sentinel: object = 0
) -> DataFrame:
    """Replace `sentinel` in each column with the value of its fallback column.

    Unlike `coalesce`, nulls stay null, and the sentinel is replaced even if the fallback is null.
    """
    return df.withColumns(
        {
            name: when(column(name) == sentinel, column(fallback)).otherwise(
                column(name)
            )
            for name, fallback in fallbacks.items()
        }
    )


def is_below_null_threshold(
    null_count, row_count, max_null_fraction: Fraction = MAX_NULL_FRACTION
):
    """Check if the null fraction is below the limit, without rounding. Takes numbers or Columns."""
    return (
        null_count * max_null_fraction.denominator
        < row_count * max_null_fraction.numerator
    )


def prune_sparse_columns(
    df: DataFrame, max_null_fraction: Fraction = MAX_NULL_FRACTION
) -> DataFrame:
    """Drop columns that are at least `max_null_fraction` null. An empty table keeps all columns."""
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(quote(name)) for name in df.columns)
    ).first()
    sparse_cols = [
        name
        for name, count in zip(df.columns, non_null_counts, strict=True)
        if row_count
        and not is_below_null_threshold(row_count - count, row_count, max_null_fraction)
    ]
    return drop_columns(df, sparse_cols)
