"""Measure how well the known formats cover the free-text money, date and running time fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    try_divide,
)

from filmloom.functions.cells import as_list, classify_cell, flatten_list
from filmloom.functions.dates import parse_extracted_date, extract_date
from filmloom.functions.durations import LEADING_MINUTES_PATTERN, parse_duration_minutes
from filmloom.functions.generators import explode_rows
from filmloom.functions.money import parse_dollars, extract_money
from filmloom.functions.text import contains_any, text_shape
from filmloom.operators.aggregates import dedupe_keep_first
from filmloom.operators.filters import filter_non_string
from filmloom.plans.infoboxes import (
    FREE_TEXT_FIELDS,
    MONEY_RULES,
    extract_raw_fields,
    film_records,
    deduplicate_films,
)
from filmloom.plans.queries import read_records

# The known formats were chosen because they match more than this percentage of values.
EXPECTED_COVERAGE_PERCENT = 95


def has_known_format(field: str) -> Column:
    """Check whether a field matches a known format. Money is matched case-insensitively here."""
    text = col(field)
    if field in MONEY_RULES:
        return isnotnull(
            extract_money(text, **MONEY_RULES[field] | {"ignore_case": True})
        )
    if field == "release_date":
        return isnotnull(extract_date(text))
    return contains_any(text, LEADING_MINUTES_PATTERN, ignore_case=True)


def is_parseable(field: str) -> Column:
    """Check whether the cleaning step can parse a value from a field's text."""
    text = col(field)
    if field in MONEY_RULES:
        return isnotnull(parse_dollars(extract_money(text, **MONEY_RULES[field])))
    if field == "release_date":
        return isnotnull(parse_extracted_date(extract_date(text)))
    return parse_duration_minutes(text) > 0


def extract_free_text_fields(records_df: DataFrame) -> DataFrame:
    """Replace the record column with one string column per free-text field."""
    raw_df = extract_raw_fields(records_df, FREE_TEXT_FIELDS)
    return raw_df.withColumns(
        {field: flatten_list(col(field)) for field in FREE_TEXT_FIELDS}
    )


def read_film_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the free-text fields of each landed film's earliest record."""
    return deduplicate_films(
        extract_free_text_fields(film_records(read_records(spark, data_dir)))
    )


def filter_unmatched(texts_df: DataFrame) -> DataFrame:
    """Return one row per value that matches no known format, with `field_name` and `raw_text`."""
    fields = [
        {"field_name": field, "raw_text": col(field), "known": has_known_format(field)}
        for field in FREE_TEXT_FIELDS
    ]
    exploded_df = texts_df.select("*", explode_rows(fields))
    return exploded_df.filter(isnotnull("raw_text") & ~col("known")).drop(
        *FREE_TEXT_FIELDS, "known"
    )


def pattern_coverage(texts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the non-null, known-format and parseable values per group and field."""
    counts = [
        {
            "field_name": field,
            "text_count": count(field),
            "known_count": count_if(has_known_format(field)),
            "parsed_count": count_if(is_parseable(field)),
        }
        for field in FREE_TEXT_FIELDS
    ]
    coverage_cols = {
        "known_share": try_divide("known_count", "text_count"),
        "covered": 100 * col("known_count")
        > EXPECTED_COVERAGE_PERCENT * col("text_count"),
    }
    return texts_df.groupBy(*by).agg(explode_rows(counts)).withColumns(coverage_cols)


def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List free-text film values that are not plain strings, with their flattened text."""
    raw_df = extract_raw_fields(
        film_records(read_records(spark, data_dir)), FREE_TEXT_FIELDS
    )
    fields = [
        {"key_name": key, "cell": col(field)} for field, key in FREE_TEXT_FIELDS.items()
    ]
    values_df = deduplicate_films(raw_df).select("record_no", explode_rows(fields))
    value = col("cell")
    return filter_non_string(values_df, "cell").select(
        "record_no",
        "key_name",
        classify_cell(value).alias("kind"),
        array_size(as_list(value)).alias("item_count"),
        flatten_list(value).alias("flat_text"),
    )


def unmatched_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films' money, date and duration values that match no known format."""
    return filter_unmatched(read_film_texts(spark, data_dir)).drop("imdb_id")


def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the known formats still cover over 95% of each free-text film field."""
    return pattern_coverage(read_film_texts(spark, data_dir))


def format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report format coverage per upload, with the most common text shape among unmatched values."""
    texts_df = extract_free_text_fields(
        read_records(spark, data_dir, "infobox_uploads")
    )
    group_cols = ["upload_no", "field_name"]
    shape_counts_df = (
        filter_unmatched(texts_df)
        .groupBy(*group_cols, text_shape(col("raw_text")).alias("top_shape"))
        .agg(count("*").alias("top_shape_count"))
    )
    top_shapes_df = dedupe_keep_first(
        shape_counts_df, group_cols, [desc("top_shape_count"), "top_shape"]
    )
    return (
        pattern_coverage(texts_df, by=["upload_no"])
        .select(*group_cols, "text_count", "known_count", "covered")
        .join(top_shapes_df, group_cols, "left")
        .fillna(0, subset="top_shape_count")
    )


QUERIES = (non_string_values, unmatched_texts, format_coverage, format_drift)
