"""Clean the raw catalog: filter out adult films and cast string columns to their types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    transform,
)

from filmloom.functions.casts import field_error
from filmloom.operators.columns import require_columns
from filmloom.operators.normalize import (
    cast_lenient,
    nullify_missing_values,
    cast_failures,
)
from filmloom.sources.tables import CATALOG_COLUMNS

COLUMN_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}
TEXT_COLUMNS = tuple(name for name in CATALOG_COLUMNS if name not in COLUMN_TYPES)

# An invalid value in a critical column quarantines the row; in other columns it becomes null.
CRITICAL_COLUMNS = ("budget", "id", "popularity", "release_date")
REQUIRED_COLUMNS = ("budget",)

FLAG_VALUES = ("True", "False")

# Matches a name in a stringified nested field such as [{'id': 501, 'name': 'Drama'}].
NESTED_NAME_PATTERN = r"'name': '([^']+)'"


def is_non_adult() -> Column:
    """Check that `adult` is exactly "False", which also excludes rows with misaligned columns."""
    return col("adult") == "False"


def is_castable() -> Column:
    """Check that all critical columns can be cast and no required column is missing."""
    errors = [
        field_error(col(name), COLUMN_TYPES[name], name in REQUIRED_COLUMNS)
        for name in CRITICAL_COLUMNS
    ]
    return isnull(coalesce(*errors))


def cast_failure_reason() -> Column:
    """Describe a row's critical cast failures, e.g. `budget missing, id unreadable`; empty if none."""
    failures = cast_failures(
        {name: COLUMN_TYPES[name] for name in CRITICAL_COLUMNS}, REQUIRED_COLUMNS
    )
    messages = transform(
        failures,
        lambda failure: concat_ws(" ", failure["column_name"], failure["problem"]),
    )
    return array_join(messages, ", ")


def genre_names() -> Column:
    """Extract the distinct genre names from the `genres` column."""
    genres_text = coalesce("genres", lit(""))
    return array_distinct(regexp_extract_all(genres_text, lit(NESTED_NAME_PATTERN), 1))


def cast_catalog_columns(df: DataFrame) -> DataFrame:
    """Cast the catalog columns to their types, setting missing or invalid values to null.

    `video` is set to `True` for every row; no output table uses it.
    """
    return cast_lenient(
        nullify_missing_values(df, TEXT_COLUMNS), COLUMN_TYPES
    ).withColumn("video", lit("True"))


def clean_catalog(df: DataFrame) -> DataFrame:
    """Return the non-adult rows cast to their types, preserving duplicates and extra columns.

    Rows that fail critical column validation are excluded; see `get_quarantined_rows`.
    """
    require_columns(df, CATALOG_COLUMNS, source="the catalogue")
    return cast_catalog_columns(df.filter(is_non_adult() & is_castable()))


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the raw non-adult rows that `clean_catalog` rejects, with a `reason` column."""
    return df.filter(is_non_adult() & ~is_castable()).withColumn(
        "reason", cast_failure_reason()
    )


def find_invalid_fields(df: DataFrame) -> DataFrame:
    """Return one row per cast failure in non-adult rows, with `fatal` set for critical columns."""
    failures = df.filter(is_non_adult()).select(
        "row_no", inline(cast_failures(COLUMN_TYPES, REQUIRED_COLUMNS))
    )
    return failures.withColumn("fatal", col("column_name").isin(*CRITICAL_COLUMNS))


def raise_on_fatal_fields(df: DataFrame) -> None:
    """Raise a ValueError with the row and column of the first fatal cast failure, if any."""
    first_failure = (
        find_invalid_fields(df).filter("fatal").orderBy("row_no", "column_name").first()
    )
    if first_failure:
        raise ValueError(
            f"catalogue row {first_failure.row_no}: {first_failure.column_name} is {first_failure.problem}"
            f" ({first_failure.raw_text!r})"
        )
