"""Derive source precedence for overlapping fields from data completeness instead of fixed rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, isnotnull, lit, when
from pyspark.sql.types import ArrayType, NumericType, StringType

from filmloom.functions.generators import explode_rows
from filmloom.plans.movies import (
    AMOUNT_COLUMN_PAIRS,
    COMPARED_FIELDS,
    OVERLAPPING_FIELDS,
)
from filmloom.plans.queries import match_sources

# Fields for which either source can be a fallback for the other. Languages and companies are
# excluded because the two sources format them differently.
INTERCHANGEABLE_FIELDS = ("title", *AMOUNT_COLUMN_PAIRS, "release_date")

_INFOBOX_FIELDS = (*COMPARED_FIELDS, "languages", "companies")


def is_usable(df: DataFrame, col_name: str) -> Column:
    """Check that a value is not null, zero, empty or the string "[]"."""
    value = col(col_name)
    match df.schema[col_name].dataType:
        case NumericType():
            is_empty = value == 0
        case StringType():
            is_empty = value.isin("", "[]")
        case ArrayType():
            is_empty = array_size(value) == 0
        case _:
            is_empty = lit(False)
    return isnotnull(value) & ~is_empty


def compute_source_precedence(joined_df: DataFrame) -> DataFrame:
    """Count usable values by source for each overlapping field and choose the `winner`.

    The catalog takes precedence unless `infobox_only` exceeds `catalog_only`.
    """

    def build_coverage_aggs(field: str) -> dict[str, Column | str]:
        in_infobox, in_catalog = (
            is_usable(joined_df, name) for name in OVERLAPPING_FIELDS[field]
        )
        return {
            "field_name": field,
            "both_count": count_if(in_infobox & in_catalog),
            "infobox_only": count_if(in_infobox & ~in_catalog),
            "catalog_only": count_if(~in_infobox & in_catalog),
            "neither_count": count_if(~in_infobox & ~in_catalog),
        }

    preferred_source = when(
        col("infobox_only") > col("catalog_only"), "infobox"
    ).otherwise("catalog")
    return joined_df.select(
        explode_rows(list(map(build_coverage_aggs, OVERLAPPING_FIELDS)))
    ).withColumn("winner", preferred_source)


def resolve_fields(
    joined_df: DataFrame, preferred_sources: Mapping[str, str]
) -> DataFrame:
    """Resolve each interchangeable field and record its provenance in `<field>_source`.

    Use the preferred source's value if usable, then the other source's if usable, otherwise null.
    """
    resolved_cols = []
    for field in INTERCHANGEABLE_FIELDS:
        sources = list(
            zip(("infobox", "catalog"), OVERLAPPING_FIELDS[field], strict=True)
        )
        (primary_source, primary_col), (fallback_source, fallback_col) = (
            sources if preferred_sources[field] == "infobox" else sources[::-1]
        )
        has_primary = is_usable(joined_df, primary_col)
        has_fallback = is_usable(joined_df, fallback_col)
        resolved_cols += [
            when(has_primary, col(primary_col))
            .when(has_fallback, col(fallback_col))
            .alias(field),
            when(has_primary, primary_source)
            .when(has_fallback, fallback_source)
            .alias(f"{field}_source"),
        ]
    return joined_df.select("row_no", "imdb_id", *resolved_cols)


def choose_source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source is more complete for each overlapping field."""
    return compute_source_precedence(match_sources(spark, data_dir, _INFOBOX_FIELDS))


def resolve_competing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each film's title, amounts and release date using data-driven source precedence."""
    joined_df = match_sources(spark, data_dir, _INFOBOX_FIELDS)
    precedence_df = compute_source_precedence(joined_df).select("field_name", "winner")
    return resolve_fields(joined_df, dict(precedence_df.collect()))


QUERIES = (choose_source_precedence, resolve_competing_fields)
