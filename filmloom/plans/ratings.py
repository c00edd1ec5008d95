"""Aggregate individual ratings into per-film counts for each rating value.

Ratings are by far the largest source and can be heavily skewed toward a single film, so they are
only ever aggregated, which benefits from map-side partial aggregation, and never joined row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit

from filmloom.functions.arrays import array_sum
from filmloom.functions.names import column, number_label, quote
from filmloom.operators.aggregates import group_count, pivot_aggregates, pivot_wide
from filmloom.operators.columns import prefix_columns, rename_columns
from filmloom.session import materialize

HALF_STEP_RATINGS = tuple(step / 2 for step in range(1, 11))

RATING_COLUMN_PREFIX = "rating_"

# Name of the key column in the stored ratings table.
STORED_KEY_COL = "movieId"


def stored_column_name(rating: float) -> str:
    """Return the column name for a rating in the stored tables, e.g. `rating_0.5`."""
    return RATING_COLUMN_PREFIX + number_label(rating)


def report_name(rating: float) -> str:
    """Return the report column name for a rating, which needs no quoting, e.g. `rating_0_5`."""
    return stored_column_name(rating).replace(".", "_")


HALF_STEP_COLUMNS = tuple(report_name(rating) for rating in HALF_STEP_RATINGS)


def is_valid_rating() -> Column:
    """Return a predicate that is true for ratings between 0.5 and 5.0, inclusive."""
    return col("rating").between(HALF_STEP_RATINGS[0], HALF_STEP_RATINGS[-1])


def count_by_value(ratings: DataFrame) -> DataFrame:
    """Count ratings by `movie_id` and `rating` into `rating_count`.

    Rows with a null `user_id` still produce a group but are not counted.
    """
    return group_count(
        ratings, ["movie_id", "rating"], counted="user_id", out="rating_count"
    )


def rating_counts(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot ratings into one row per film with a count column for each half-step rating.

    A count is null if the film never received that rating. `extra_aggs` are additional aggregates
    to compute in the same pass.
    """
    counts = pivot_aggregates(
        "rating", isnotnull("user_id").cast("bigint"), HALF_STEP_RATINGS, report_name
    )
    return (
        ratings.dropna(subset=["movie_id", "rating"])
        .groupBy("movie_id")
        .agg(*counts, *extra_aggs)
    )


def build_ratings_table(ratings: DataFrame) -> DataFrame:
    """Build the stored ratings table, with a count column per observed value, even if off-scale."""
    counts = materialize(count_by_value(ratings))
    pivoted_df = pivot_wide(
        counts, "movie_id", "rating", col("rating_count"), name=number_label
    )
    return rename_columns(
        prefix_columns(pivoted_df, RATING_COLUMN_PREFIX, ["movie_id"]),
        {"movie_id": STORED_KEY_COL},
    )


def get_rating_columns(df: DataFrame) -> list[str]:
    """Return the names of the rating columns in a stored table."""
    return [name for name in df.columns if name.startswith(RATING_COLUMN_PREFIX)]


def sum_ratings_tables(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Sum the counts of two ratings tables per film, keeping the rating columns of both."""
    combined_df = stored_df.unionByName(new_df, allowMissingColumns=True)
    rating_cols = sorted(
        get_rating_columns(combined_df),
        key=lambda name: float(name.removeprefix(RATING_COLUMN_PREFIX)),
    )
    if not rating_cols:
        return stored_df
    return combined_df.groupBy(STORED_KEY_COL).agg(
        *(F.sum(quote(name)).alias(name) for name in rating_cols)
    )


def total_count(columns: Sequence[str] = HALF_STEP_COLUMNS) -> Column:
    """Return the row-wise sum of the count columns, which must not contain nulls."""
    return array_sum(array(*map(quote, columns)).cast("array<bigint>"))


def to_half_step_columns(stored_df: DataFrame) -> DataFrame:
    """Replace a stored table's rating columns with the ten report columns, using 0 if missing."""
    existing_cols = get_rating_columns(stored_df)
    counts = {
        report_name(rating): (
            column(stored_column_name(rating))
            if stored_column_name(rating) in existing_cols
            else lit(0).cast("bigint")
        )
        for rating in HALF_STEP_RATINGS
    }
    return stored_df.withColumns(counts).drop(*existing_cols)
