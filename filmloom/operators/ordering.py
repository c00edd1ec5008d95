"""Ranks, running totals, exact quantiles and previews.

A plain window sorts a whole group in one task. Here each group is split into ordered slices that
are sorted in parallel, and only one subtotal per slice passes through the group-level window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    floor,
    lit,
    md5,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from filmloom.session import materialize

_GROUP_COL = "_group"
_SLICE_COL = "_slice"


def with_running_totals(
    df: DataFrame,
    group_col: str,
    slice_col: str,
    order_by: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """For each named weight, add its sum over the group's preceding rows and its group total.

    The new columns are `<name>_before` and `<name>_in_all`. Rows are ordered by `slice_col`, then
    by `order_by`. Each slice must fit in one task. `df` is read twice.
    """
    group_window = Window.partitionBy(group_col)
    across_slices = group_window.orderBy(slice_col)
    within_slice = Window.partitionBy(group_col, slice_col).orderBy(*order_by)
    slice_totals = (
        df.groupBy(group_col, slice_col)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            group_col,
            slice_col,
            *(
                _preceding_sum(F.col(name), across_slices).alias(f"{name}_before")
                for name in weights
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in weights
            ),
        )
    )
    return df.join(slice_totals, [group_col, slice_col]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + _preceding_sum(weight, within_slice)
            for name, weight in weights.items()
        }
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    out: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    cumulative = _with_running_counts(df, keys, order_by, lit(1))
    return cumulative.withColumn(out, F.col("_rows_before") + 1).drop(
        "_rows_before", "_rows_in_all"
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    out: str,
) -> DataFrame:
    """Add the sum of `weight` over each group's preceding rows. Scales to groups of any size."""
    cumulative = _with_running_counts(df, keys, order_by, weight)
    return cumulative.withColumnRenamed("_rows_before", out).drop("_rows_in_all")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, ignoring null and NaN values.

    Avoids `percentile`, which holds every distinct value of a group in the memory of one task.
    """
    counts = df.dropna(subset=col).groupBy(*keys, col).count()
    cumulative = _with_running_counts(counts, keys, [col], F.col("count"))

    def value_at(position: Column) -> Column:
        return F.max(when(F.col("_rows_before") <= position, F.col(col)))

    def quantile(probability: float) -> Column:
        position = (F.col("_rows_in_all") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position % 1)
        )

    return cumulative.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def head_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first `n` rows, numbered from 1 in a leading `place` column."""
    first_rows = df.orderBy(*order_by).limit(n)
    return first_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def sample_rows(df: DataFrame, key: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Sample exactly `n` rows by hashing the unique `key`, independent of order or partitioning."""
    key_hash = md5(concat(lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(key_hash, key).limit(n)


def _with_running_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    # Wrapping the keys in a struct makes null keys compare equal and an empty key list one group.
    grouped = df.withColumn(_GROUP_COL, struct(lit(0), *keys))
    # Range bounds come from a sample, so the slices must be materialized before being read twice.
    sliced = materialize(
        grouped.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COL, spark_partition_id()
        )
    )
    return with_running_totals(
        sliced, _GROUP_COL, _SLICE_COL, order_by, _rows=weight
    ).drop(_GROUP_COL, _SLICE_COL)


def _preceding_sum(weight: Column, window: WindowSpec) -> Column:
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
