"""Deduplication, count and pivot operators. Each reduces its rows before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from filmloom.errors import TooManyColumnsError
from filmloom.functions.names import column, quote

PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    out: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1. Null keys form one group.

    Spark plans this as a window group limit: every task keeps only `n` rows per group before the
    shuffle, so even a heavily skewed group shuffles little data.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(out, row_number).filter(F.col(out) <= n)


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by`; `dropDuplicates` would keep an arbitrary row."""
    return top_per_group(df, keys, order_by, 1, out="_place").drop("_place")


def group_count(
    df: DataFrame, keys: Sequence[str], counted: str, out: str
) -> DataFrame:
    """Count the non-null `counted` values per group, excluding rows with a null key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(count(counted).alias(out))


def collect_pivot_values(
    df: DataFrame, col: str, order_by: Sequence[Column | str]
) -> list:
    """Collect the pivot values to the driver, raising if they exceed the session's limit."""
    max_values = int(df.sparkSession.conf.get(PIVOT_MAX_VALUES_KEY))
    rows = df.orderBy(*order_by).limit(max_values + 1).select(quote(col)).collect()
    if len(rows) > max_values:
        raise TooManyColumnsError(
            f"{col} has more than {max_values} values; see {PIVOT_MAX_VALUES_KEY}"
        )
    return [row[0] for row in rows]


def pivot_aggregates(
    col: str, value: Column, labels: Sequence, name: Callable[[object], str] = str
) -> list[Column]:
    """Build one aggregate per label: the sum of `value` where `col` matches, or null if no match.

    These conditional sums need one shuffle, whereas `pivot` needs two.
    """
    pivot_col = column(col)
    return [
        F.sum(when(pivot_col == label, value)).alias(name(label)) for label in labels
    ]


def pivot_wide(
    df: DataFrame,
    index: str,
    col: str,
    value: Column,
    name: Callable[[object], str] = str,
) -> DataFrame:
    """Pivot to one row per `index`, with `pivot_aggregates` for all labels in ascending order."""
    labels = collect_pivot_values(
        df.select(quote(col)).dropna().distinct(), col, [quote(col)]
    )
    if not labels:
        return df.select(index).distinct()
    return df.groupBy(index).agg(*pivot_aggregates(col, value, labels, name))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `updates` into `target`, replacing rows with matching keys and inserting the rest."""
    return updates.unionByName(
        target.join(updates.select(*keys), list(keys), "left_anti")
    )
