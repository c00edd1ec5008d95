"""Wide tables with a data-dependent schema: one column per key or per rating value.

Each job discovers its column names in a first pass, writes the table to `target` (a scratch
directory by default), and returns a fixed-schema view of the stored data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, isnotnull, posexplode

from filmloom.functions.arrays import collection_literal
from filmloom.functions.names import quote
from filmloom.operators.columns import select_columns
from filmloom.operators.records import (
    get_key_column_mapping,
    collect_distinct_keys,
    records_to_table,
)
from filmloom.plans import infoboxes, movies, ratings
from filmloom.plans.queries import read_catalog, read_records
from filmloom.session import materialize, create_scratch_dir
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import read_table

DISCARDED_COLUMNS = tuple(
    infobox_col for infobox_col, _ in movies.OVERLAPPING_FIELDS.values()
)


def tabulate_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw infoboxes to `infobox_table`, one column per key, and return column stats."""
    records = read_records(spark, data_dir)
    table = records_to_table(records, collect_distinct_keys(records, "record_no"))
    stored = _store(table, "infobox_table", target)
    key_to_column = get_key_column_mapping(stored)
    non_null_counts = array(
        *(count(quote(name)) for name in key_to_column.values())
    ).cast("array<bigint>")
    column_counts = stored.agg(non_null_counts.alias("counts")).select(
        posexplode("counts")
    )
    return column_counts.select(
        _name_at(list(key_to_column), "pos").alias("key_name"),
        (col("pos") + 1).alias("column_no"),
        _name_at(list(key_to_column.values()), "pos").alias("column_name"),
        col("col").alias("filled_count"),
    )


def prune_sparse_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `film_table` without keys missing from 90% of films and return every key's density."""
    films = materialize(
        infoboxes.normalize_film_records(read_records(spark, data_dir)).drop("imdb_id")
    )
    density = infoboxes.compute_key_density(films)
    _store(
        records_to_table(films, infoboxes.get_retained_keys(density)),
        "film_table",
        target,
    )
    return density


def pivot_observed_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `ratings`, one count column per observed rating, and return its non-null cells."""
    table = ratings.build_ratings_table(read_table(spark, data_dir, "film_ratings"))
    stored = _store(table, "ratings", target)
    rating_cols = ratings.get_rating_columns(stored)
    counts = array(*map(quote, rating_cols)).cast("array<bigint>")
    return (
        stored.select(ratings.STORED_KEY_COL, posexplode(counts))
        .filter(isnotnull("col"))
        .select(
            col(ratings.STORED_KEY_COL).alias("movie_id"),
            _name_at(rating_cols, "pos").alias("column_name"),
            (col("pos") + 1).alias("column_no"),
            col("col").alias("rating_count"),
        )
    )


def movies_all_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `movies_wide`: the movies table plus every cleaned value it omits.

    In the result, `extra_keys` lists the keys of each row's non-null dynamic columns.
    """
    normalized = materialize(
        infoboxes.normalize_film_records(read_records(spark, data_dir))
    )
    retained_keys = infoboxes.get_retained_keys(
        infoboxes.compute_key_density(normalized)
    )
    extra_keys = sorted(set(retained_keys) - {"imdb_id", *infoboxes.FIELDS.values()})
    sparse_fields = [
        name for name, key in infoboxes.FIELDS.items() if key not in retained_keys
    ]

    catalog = read_catalog(spark, data_dir)
    fixed_cols = ["row_no", *movies.MOVIE_COLUMNS, *DISCARDED_COLUMNS]
    reserved_cols = [
        *fixed_cols,
        *catalog.columns,
        *(name for _, name in movies.OVERLAPPING_FIELDS.values()),
    ]
    pivoted = records_to_table(
        infoboxes.with_raw_fields(normalized), extra_keys, reserved=reserved_cols
    )
    films = infoboxes.nullify_sparse_fields(
        infoboxes.parse_fields(pivoted), sparse_fields
    )
    extra_cols = list(get_key_column_mapping(pivoted).values())
    wide_df = select_columns(
        movies.reconcile(movies.join_sources(films, catalog)), fixed_cols + extra_cols
    )

    is_non_null = array(*(isnotnull(quote(name)) for name in extra_cols)).cast(
        "array<boolean>"
    )
    non_null_keys = F.filter(
        collection_literal(extra_keys, "array<string>"),
        lambda _, i: get(is_non_null, i),
    )
    return _store(wide_df, "movies_wide", target).select(
        *fixed_cols, non_null_keys.alias("extra_keys")
    )


def _store(df: DataFrame, table_name: str, target: str | None) -> DataFrame:
    spark = df.sparkSession
    store = ParquetStore(spark, target or create_scratch_dir(spark, "wide"))
    store.replace(table_name, df)
    return store.read(table_name)


def _name_at(names: list[str], index_col: str) -> Column:
    return get(collection_literal(names, "array<string>"), index_col)


QUERIES = (
    tabulate_records,
    prune_sparse_keys,
    pivot_observed_ratings,
    movies_all_columns,
)
