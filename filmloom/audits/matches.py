"""Compare infobox and catalogue values for matched films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, year

from filmloom.functions.generators import explode_rows
from filmloom.operators.columns import drop_columns, fill_nulls, rename_columns
from filmloom.operators.filters import filter_blank, filter_mismatches
from filmloom.operators.ordering import head_rows, sample_rows
from filmloom.operators.profiling import (
    compare_columns,
    find_constant_columns,
    value_counts_mixed,
)
from filmloom.plans import infoboxes, movies
from filmloom.plans.queries import match_sources, read_catalog, read_records

PAIR_KEYS = ("row_no", "record_no", "imdb_id")
TITLE_COLUMNS = movies.OVERLAPPING_FIELDS["title"]
DATE_COLUMNS = movies.OVERLAPPING_FIELDS["release_date"]

BIN_WIDTHS = {"runtime": 10.0, "budget": 10e6, "revenue": 50e6}

# Exclude the few box office outliers at or above this bound, which would dominate the scale.
BOX_OFFICE_BOUND = 1e9


def head_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five matched pairs in source order."""
    return head_rows(_read_pair_previews(spark, data_dir), ["record_no", "row_no"])


def sample_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five matched pairs for spot checks."""
    return sample_rows(_read_pair_previews(spark, data_dir), "row_no")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are constant across matched pairs and so carry no information."""
    pairs_df = match_sources(spark, data_dir)
    return find_constant_columns(drop_columns(pairs_df, ["record_no", "row_no"]))


def title_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matched pairs whose titles are missing or not identical."""
    pairs_df = filter_mismatches(
        match_sources(spark, data_dir, ["title"]), *TITLE_COLUMNS
    )
    return pairs_df.select("row_no", "imdb_id", *TITLE_COLUMNS)


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matched pairs whose output title would be blank, with possible fallback titles."""
    pairs_df = filter_blank(match_sources(spark, data_dir, ["title"]), "title_kaggle")
    return pairs_df.select("row_no", "imdb_id", "id", "title_wiki", "original_title")


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List false matches in which a recent infobox links to a much older catalogue film."""
    pairs_df = match_sources(spark, data_dir, ["title", "release_date"])
    return pairs_df.filter(movies.has_date_conflict()).select(
        *PAIR_KEYS, *TITLE_COLUMNS, *DATE_COLUMNS
    )


def compare_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint histograms of both sources' runtimes, budgets and revenues, with nulls as 0."""
    bin_cols = ["infobox_bin", "catalog_bin"]
    measures = [
        {
            "measure_name": measure,
            "infobox_bin": col(infobox_col),
            "catalog_bin": col(catalog_col).cast("double"),
            "width": BIN_WIDTHS[measure],
        }
        for measure, (infobox_col, catalog_col) in movies.AMOUNT_COLUMN_PAIRS.items()
    ]
    amounts_df = (
        match_sources(spark, data_dir, movies.AMOUNT_FIELDS)
        .select(explode_rows(measures))
        .filter(
            (col("measure_name") != "revenue") | (col("infobox_bin") < BOX_OFFICE_BOUND)
        )
    )
    counts_df = compare_columns(
        fill_nulls(amounts_df, 0.0, bin_cols), *bin_cols, col("width"), ["measure_name"]
    )
    return rename_columns(counts_df, {"count": "pair_count"})


def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched pairs and exact date matches by infobox and catalogue release year."""
    infobox_date, catalog_date = (col(name) for name in DATE_COLUMNS)
    return (
        match_sources(spark, data_dir, ["release_date"])
        .dropna(subset=DATE_COLUMNS)
        .groupBy(
            year(infobox_date).alias("infobox_year"),
            year(catalog_date).alias("catalog_year"),
        )
        .agg(
            count("*").alias("pair_count"),
            count_if(infobox_date == catalog_date).alias("same_day_count"),
        )
    )


def compare_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List both sources' production companies and the infobox names missing from the catalogue."""
    catalog_companies = coalesce("production_companies", lit(""))
    infobox_only = F.filter("companies", lambda name: ~catalog_companies.contains(name))
    return match_sources(spark, data_dir, ["companies"]).select(
        "row_no",
        "imdb_id",
        "companies",
        "production_companies",
        infobox_only.alias("unconfirmed"),
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched pairs by source and language or list of languages."""
    records_df = infoboxes.film_records(read_records(spark, data_dir))
    films_df = infoboxes.deduplicate_films(
        infoboxes.extract_raw_fields(records_df, ["languages"])
    )
    source_rows = [
        {"source_name": "infobox", "languages": col("languages")},
        {
            "source_name": "catalog",
            "languages": col("original_language").cast("variant"),
        },
    ]
    languages_df = movies.join_sources(films_df, read_catalog(spark, data_dir)).select(
        explode_rows(source_rows)
    )
    counts_df = value_counts_mixed(languages_df, "languages", by=["source_name"])
    return rename_columns(counts_df, {"row_count": "pair_count"})


def zero_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each catalogue zero replaced during reconciliation, with its replacement value."""
    amounts = [
        {
            "field_name": field,
            "filled_value": col(infobox_col),
            "is_zero": col(catalog_col) == 0,
        }
        for field, (infobox_col, catalog_col) in movies.AMOUNT_COLUMN_PAIRS.items()
    ]
    filled_value = col("filled_value")
    outcome = (
        when(filled_value == 0, "still_zero")
        .when(filled_value != 0, "filled")
        .otherwise("now_null")
    )
    return (
        match_sources(spark, data_dir, movies.AMOUNT_FIELDS)
        .select(*PAIR_KEYS, explode_rows(amounts))
        .filter("is_zero")
        .select(
            "row_no",
            "field_name",
            "record_no",
            "imdb_id",
            filled_value,
            outcome.alias("outcome"),
        )
    )


def _read_pair_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    amount_cols = [
        name for pair in movies.AMOUNT_COLUMN_PAIRS.values() for name in pair
    ]
    pairs_df = match_sources(spark, data_dir, movies.COMPARED_FIELDS)
    return pairs_df.select(*PAIR_KEYS, *TITLE_COLUMNS, *amount_cols, *DATE_COLUMNS)


QUERIES = (
    head_matches,
    sample_matches,
    constant_columns,
    title_disagreements,
    blank_titles,
    date_conflicts,
    compare_amounts,
    compare_release_years,
    compare_companies,
    language_counts,
    zero_fill_report,
)
