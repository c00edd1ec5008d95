"""Parse free-text and CSV columns into typed columns without dropping rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from filmloom.functions.casts import (
    field_error,
    is_missing,
    null_if_missing,
    try_parse_as,
)
from filmloom.functions.cells import flatten_list, is_filled
from filmloom.functions.dates import parse_extracted_date, extract_date
from filmloom.functions.durations import parse_duration_minutes
from filmloom.functions.generators import pushdown_barrier, build_struct
from filmloom.functions.money import parse_dollars, extract_money
from filmloom.functions.names import column


def normalize_money(
    df: DataFrame, col: str, *, ignore_case: bool = False, citations: bool = False
) -> DataFrame:
    """Parse JSON cells of money text into dollars, or null if no known format matches."""
    amount = extract_money(
        flatten_list(column(col)), ignore_case=ignore_case, citations=citations
    )
    return df.withColumn(col, amount).withColumn(col, parse_dollars(column(col)))


def normalize_dates(df: DataFrame, col: str) -> DataFrame:
    """Parse JSON cells of date text into dates, or null if no valid date is found."""
    date_text = extract_date(flatten_list(column(col)))
    return df.withColumn(col, date_text).withColumn(
        col, parse_extracted_date(column(col))
    )


def normalize_durations(df: DataFrame, col: str) -> DataFrame:
    """Parse JSON cells into minutes: 0 if the value has no duration, null if it is missing."""
    text = when(is_filled(column(col)), coalesce(flatten_list(column(col)), lit("")))
    minutes = when(isnotnull(column(col)), parse_duration_minutes(column(col)))
    return df.withColumn(col, text).withColumn(col, minutes)


def nullify_missing_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace empty fields and missing-value markers with null."""
    return df.withColumns({name: null_if_missing(column(name)) for name in cols})


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Missing or malformed values become null."""
    return df.withColumns(
        {name: try_parse_as(column(name), dtype) for name, dtype in types.items()}
    )


def cast_strict(df: DataFrame, types: Mapping[str, str], source: Column) -> DataFrame:
    """Cast string columns to the given types. Missing values become null.

    A malformed value fails the query with an error naming its column and `source`, regardless of
    which of the cast columns the query reads.
    """
    typed = build_struct(
        {name: try_parse_as(column(name), dtype) for name, dtype in types.items()}
    )
    values = {name: F.col("_typed")[name] for name in types}

    def raise_if_malformed(name: str) -> Column:
        message = f"%s: column {name} holds '%s', which is no {types[name]}"
        is_malformed = isnull(values[name]) & ~is_missing(column(name))
        return when(
            is_malformed, raise_error(format_string(message, source, column(name)))
        )

    is_valid = isnull(coalesce(*map(raise_if_malformed, types)))
    validated = {name: when(is_valid, value) for name, value in values.items()}
    return (
        df.withColumn("_typed", pushdown_barrier(typed))
        .withColumns(validated)
        .drop("_typed")
    )


def cast_failures(types: Mapping[str, str], required: Collection[str] = ()) -> Column:
    """Return a row's invalid fields as an array of (`column_name`, `problem`, `raw_text`)."""
    checks = [
        build_struct(
            {
                "column_name": name,
                "problem": field_error(column(name), dtype, name in required),
                "raw_text": column(name),
            }
        )
        for name, dtype in types.items()
    ]
    return F.filter(array(*checks), lambda check: isnotnull(check["problem"]))
