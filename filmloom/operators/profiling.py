"""Table profiling: counts, frequencies, distributions and coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    desc,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
    xxhash64,
)

from filmloom.functions.casts import is_number
from filmloom.functions.cells import as_list, is_string
from filmloom.functions.generators import explode_rows
from filmloom.functions.names import column, quote
from filmloom.operators.ordering import exact_quantiles, with_rank

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def count_rows(df: DataFrame, **stages: Column) -> DataFrame:
    """Return (`stage`, `row_count`) for several stages in one pass.

    Each stage is a boolean condition or the number of rows that each input row contributes to it.
    """
    totals = [
        coalesce(F.sum(weight.cast("bigint")), lit(0)).alias(stage)
        for stage, weight in stages.items()
    ]
    return df.agg(*totals).unpivot([], list(stages), "stage", "row_count")


def value_counts(
    df: DataFrame, col: str, by: Sequence[str] = (), dropna: bool = True
) -> DataFrame:
    """Return each value's `row_count` and rank (`place`), most frequent first, ties by value."""
    values = df.dropna(subset=col) if dropna else df
    counts = values.groupBy(*by, col).agg(count("*").alias("row_count"))
    return with_rank(counts, by, [desc("row_count"), col])


def value_counts_mixed(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per JSON cell value, parsed as a list with a `kind` of string, list or none.

    Element order matters, and a string is counted separately from a list containing only it.
    """
    cells = df.select(
        *by, is_string(column(col)).alias("single"), as_list(column(col)).alias(col)
    )
    kind = (
        when(isnull(column(col)), "none")
        .when(F.col("single"), "string")
        .otherwise("list")
    )
    return cells.groupBy(*by, kind.alias("kind"), column(col)).agg(
        count("*").alias("row_count")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type, null count and non-null count in one pass. NaN counts as null."""
    non_null_counts = [
        (
            count_if(is_number(column(name)))
            if dtype in ("float", "double")
            else count(quote(name))
        )
        for name, dtype in df.dtypes
    ]
    totals = df.agg(count("*").alias("rows"), array(*non_null_counts).alias("filled"))
    names, dtypes = zip(*df.dtypes, strict=True)
    return totals.select(
        "rows", posexplode("filled").alias("place", "filled_count")
    ).select(
        get(lit(list(names)), "place").alias("column_name"),
        get(lit(list(dtypes)), "place").alias("type_name"),
        (F.col("rows") - F.col("filled_count")).alias("null_count"),
        "filled_count",
    )


def find_constant_columns(df: DataFrame) -> DataFrame:
    """Return whether each column has exactly one distinct value, counting null as a value."""
    # Wrapping values in a struct includes nulls in min and max, which avoids a distinct count.
    structs = {name: F.struct(quote(name)) for name in df.columns}
    constant_flags = df.agg(
        *(
            (F.min(struct) == F.max(struct)).alias(name)
            for name, struct in structs.items()
        )
    )
    return constant_flags.unpivot([], None, "column_name", "is_constant").fillna(False)


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Return one row with count, mean, sample standard deviation, min, exact quartiles and max."""
    values = df.select(column(col).alias("value")).dropna()
    quartiles = (
        exact_quantiles(values, [], "value", QUARTILES).select(F.struct("*")).scalar()
    )
    stats = values.agg(
        count("value").alias("count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return stats.withColumn("quartiles", quartiles).select(
        "count", "mean", "std", "min", "quartiles.*", "max"
    )


def sketch_numeric(
    df: DataFrame, cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return exact counts, min and max, and approximate quantiles and distinct count per column."""

    def summarize(name: str) -> dict[str, Column | str]:
        value = column(name).cast("double")
        sketch = hll_sketch_agg(when(isnotnull(value), xxhash64(value)), SKETCH_BITS)
        approx_quantiles = percentile_approx(value, list(quantiles.values()))
        return {
            "column_name": name,
            "value_count": count(value),
            "zero_count": count_if(value == 0),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "approx_distinct": hll_sketch_estimate(sketch),
        } | {
            label: get(approx_quantiles, index) for index, label in enumerate(quantiles)
        }

    return df.select(explode_rows([summarize(name) for name in cols]))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper bound. A constant column uses a range of width 1 centred on its
    value, and a column with no values produces no bins.
    """
    values = df.select(column(col).cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_index = least(
        floor(bins * (F.col("value") - low) / (high - low)), lit(bins - 1)
    )
    counts = (
        values.select(bin_index.alias("id"), "value")
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy(F.col("id").cast("int").alias("bin_no"))
        .agg(count("value").alias("count"))
    )
    return counts.select(
        "bin_no",
        (low + F.col("bin_no") * (high - low) / bins).alias("bin_start"),
        (low + (F.col("bin_no") + 1) * (high - low) / bins).alias("bin_end"),
        "count",
    )


def compare_columns(
    df: DataFrame, x: str, y: str, bin_width: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return a 2D histogram for scatter plots: the `count` in each non-empty (`x`, `y`) bin."""
    bin_indices = [floor(column(name) / bin_width).alias(name) for name in (x, y)]
    return df.groupBy(*by, *bin_indices).count()
