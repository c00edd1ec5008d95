"""Cleaning and reconciliation steps, each exposed as a query over a directory of landing tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    size,
    struct,
    variant_get,
)

from filmloom.functions.cells import (
    RECORD_TYPE,
    as_list,
    as_string,
    cell,
    classify_cell,
    flatten_list,
)
from filmloom.functions.dates import (
    parse_extracted_date,
    date_pattern_index,
    epoch_to_timestamp,
    extract_date,
)
from filmloom.functions.durations import extract_hours, extract_minutes
from filmloom.functions.money import parse_dollars, extract_money
from filmloom.operators.normalize import normalize_durations
from filmloom.operators.records import (
    RECORD_COL,
    drop_redundant_synonyms,
    explode_keys,
    filter_by_keys,
    parse_records,
    canonical_key,
)
from filmloom.plans import catalog, infoboxes, movies, ratings
from filmloom.session import run_in_parallel, create_scratch_dir
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import read_table


def read_records(
    spark: SparkSession, data_dir: str, table: str = "infoboxes"
) -> DataFrame:
    """Read a landing table of infobox JSON and parse it into a record DataFrame."""
    return parse_records(read_table(spark, data_dir, table))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the initial catalog load without writing a quarantine table."""
    return catalog.clean_catalog(read_table(spark, data_dir, "film_catalog"))


def read_history(
    spark: SparkSession, data_dir: str, initial_table: str, uploads_table: str
) -> DataFrame:
    """Union a source's incremental uploads with its initial load, which gets a null `upload_no`."""
    uploads_df = read_table(spark, data_dir, uploads_table)
    return uploads_df.unionByName(
        read_table(spark, data_dir, initial_table), allowMissingColumns=True
    )


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as a film, series or other page based on its keys."""
    return read_records(spark, data_dir).select(
        "record_no",
        infoboxes.classify_record().alias("verdict"),
        coalesce(array_size(map_keys(RECORD_COL)), lit(0)).alias("key_count"),
    )


def unify_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and canonical key, with the source key that supplied the value."""
    records = drop_redundant_synonyms(read_records(spark, data_dir), infoboxes.SYNONYMS)
    return explode_keys(records).select(
        "record_no",
        canonical_key(col("key_name"), infoboxes.SYNONYMS).alias("key_name"),
        col("key_name").alias("source_key"),
        classify_cell(col("cell")).alias("kind"),
        as_list(col("cell")).alias("texts"),
    )


def alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alternate title entry, with the record's key count after nesting."""
    records_with_titles = filter_by_keys(
        read_records(spark, data_dir), any_of=infoboxes.ALTERNATE_TITLE_KEYS
    )
    titles = variant_get(
        cell(RECORD_COL, infoboxes.ALTERNATE_TITLES_KEY), "$", RECORD_TYPE
    )
    entries = infoboxes.nest_alternate_titles(records_with_titles).select(
        "record_no",
        explode(titles).alias("title_key", "titles"),
        size(RECORD_COL).alias("keys_left"),
    )
    return entries.withColumn("titles", as_list(col("titles")))


def first_record_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each `imdb_id` and the number of times it was crawled."""
    return (
        infoboxes.film_records(read_records(spark, data_dir))
        .select(
            "imdb_id", "record_no", as_string(cell(RECORD_COL, "title")).alias("title")
        )
        .groupBy("imdb_id")
        .agg(
            F.min(struct("record_no", "title")).alias("first"),
            count("*").alias("copies"),
        )
        .select("first.record_no", "imdb_id", "first.title", "copies")
    )


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw box office text, the extracted amount and its value in dollars."""
    return _parse_money(spark, data_dir, "box_office")


def parse_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw budget, extracted amount and dollar value, ignoring case and citations."""
    return _parse_money(spark, data_dir, "budget")


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw release date text, the matched pattern index and the parsed date."""
    texts = _read_raw_texts(spark, data_dir, "release_date")
    return texts.withColumn("found", extract_date(col("raw_text"))).select(
        "record_no",
        "raw_text",
        date_pattern_index(col("found")).alias("form_no"),
        parse_extracted_date(col("found")).alias("release_date"),
    )


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw running time text, the extracted hours and minutes, and total minutes."""
    return normalize_durations(
        _read_raw_texts(spark, data_dir, "running_time"), "running_time"
    ).select(
        "record_no",
        "raw_text",
        extract_hours(col("raw_text")).alias("hour_value"),
        extract_minutes(col("raw_text")).alias("minute_value"),
        "running_time",
    )


def clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film from the Wikipedia infoboxes."""
    return infoboxes.clean_infoboxes(read_records(spark, data_dir))


def clean_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the typed, non-adult catalog and write rejected rows to `catalog_quarantine`."""
    raw_catalog = read_table(spark, data_dir, "film_catalog")
    store = ParquetStore(spark, target or create_scratch_dir(spark, "catalog"))
    store.replace("catalog_quarantine", catalog.get_quarantined_rows(raw_catalog))
    return catalog.clean_catalog(raw_catalog)


def rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with a UTC `rated_at` timestamp, which is null for invalid epoch seconds."""
    rated_at = epoch_to_timestamp(col("rated_epoch"))
    return read_table(spark, data_dir, "film_ratings").withColumn("rated_at", rated_at)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's ratings for each of the ten half-star values."""
    return ratings.rating_counts(read_table(spark, data_dir, "film_ratings"))


def match_sources(
    spark: SparkSession, data_dir: str, fields: Collection[str] = infoboxes.FIELDS
) -> DataFrame:
    """Join each film's infobox, optionally limited to `fields`, to its catalog row."""
    raw_catalog = read_table(spark, data_dir, "film_catalog")
    joined_df = movies.clean_and_join_sources(
        read_records(spark, data_dir), raw_catalog, fields
    )
    return joined_df.select(
        "row_no", *(name for name in joined_df.columns if name != "row_no")
    )


def reconcile_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table from both sources, filling unknown catalog amounts from the infobox."""
    return movies.reconcile_movies(
        match_sources(spark, data_dir, movies.RECONCILED_FIELDS)
    )


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table with each film's rating count for every half-star value."""
    joined_df, counts_df, salting = run_in_parallel(
        spark,
        lambda: match_sources(spark, data_dir, movies.RECONCILED_FIELDS),
        lambda: rating_counts(spark, data_dir),
        lambda: movies.build_kaggle_id_salting(
            read_table(spark, data_dir, "film_catalog")
        ),
    )
    return movies.movies_with_ratings(joined_df, counts_df, salting)


def _read_raw_texts(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    raw_df = infoboxes.extract_raw_fields(read_records(spark, data_dir), [field])
    return raw_df.withColumn("raw_text", flatten_list(col(field)))


def _parse_money(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    amount = extract_money(col("raw_text"), **infoboxes.MONEY_RULES[field])
    return (
        _read_raw_texts(spark, data_dir, field)
        .select("record_no", "raw_text", amount.alias("amount_text"))
        .withColumn(field, parse_dollars(col("amount_text")))
    )


QUERIES = (
    select_film_records,
    unify_synonym_keys,
    alternate_titles,
    first_record_per_film,
    parse_box_office,
    parse_budgets,
    parse_release_dates,
    parse_running_times,
    clean_infoboxes,
    clean_catalog,
    rating_times,
    rating_counts,
    match_sources,
    reconcile_movies,
    movies_with_ratings,
)
